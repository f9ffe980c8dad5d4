SELECT circuit_id, circuit_name, latitude, longitude, locality, country_name,
       ingestion_timestamp, source_file
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY circuit_id
      ORDER BY circuit_name NULLS LAST, latitude NULLS LAST, longitude NULLS LAST,
               locality NULLS LAST, country_name NULLS LAST, source_file NULLS LAST) AS rn
  FROM (
    SELECT circuitId AS circuit_id,
           array_to_string(list_transform(string_split(circuitName, ' '), lambda w: concat(upper(w[1]), lower(w[2:]))), ' ') AS circuit_name,
           lat AS latitude, long AS longitude,
           array_to_string(list_transform(string_split(locality, ' '), lambda w: concat(upper(w[1]), lower(w[2:]))), ' ') AS locality,
           country AS country_name,
           CAST(NULL AS TIMESTAMP) AS ingestion_timestamp, 'circuits.csv' AS source_file
    FROM circuits
    WHERE circuitId IS NOT NULL
  ) s
) d
WHERE rn = 1
