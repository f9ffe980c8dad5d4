SELECT date_of_birth, driver_id, name, nationality, ingestion_timestamp, source_file, driver_name
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY driver_id
      ORDER BY date_of_birth NULLS LAST, name.givenName NULLS LAST, name.familyName NULLS LAST,
               nationality NULLS LAST, source_file NULLS LAST) AS rn
  FROM (
    SELECT dateOfBirth AS date_of_birth, driverId AS driver_id, name,
           array_to_string(list_transform(string_split(nationality, ' '), lambda w: concat(upper(w[1]), lower(w[2:]))), ' ') AS nationality,
           CAST(NULL AS TIMESTAMP) AS ingestion_timestamp, 'drivers.json' AS source_file,
           array_to_string(list_transform(string_split(concat_ws(' ', name.givenName, name.familyName), ' '), lambda w: concat(upper(w[1]), lower(w[2:]))), ' ') AS driver_name
    FROM drivers
  ) s
) d
WHERE rn = 1
