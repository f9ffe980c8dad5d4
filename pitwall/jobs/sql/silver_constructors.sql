SELECT constructor_id, constructor_name, nationality, ingestion_timestamp, source_file
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY constructor_id
      ORDER BY constructor_name NULLS LAST, nationality NULLS LAST, source_file NULLS LAST) AS rn
  FROM (
    SELECT constructorId AS constructor_id, name AS constructor_name,
           array_to_string(list_transform(string_split(nationality, ' '), lambda w: concat(upper(w[1]), lower(w[2:]))), ' ') AS nationality,
           CAST(NULL AS TIMESTAMP) AS ingestion_timestamp, 'constructors.json' AS source_file
    FROM constructors
  ) s
) d
WHERE rn = 1
