SELECT season, round, url, race_name, date, circuit_id, ingestion_timestamp, source_file
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY season, round
      ORDER BY url NULLS LAST, race_name NULLS LAST, date NULLS LAST,
               circuit_id NULLS LAST, source_file NULLS LAST) AS rn
  FROM (
    SELECT season, round, url,
           array_to_string(list_transform(string_split(raceName, ' '), lambda w: concat(upper(w[1]), lower(w[2:]))), ' ') AS race_name,
           date, circuitId AS circuit_id,
           CAST(NULL AS TIMESTAMP) AS ingestion_timestamp, 'races.csv' AS source_file
    FROM races
  ) s
) d
WHERE rn = 1
