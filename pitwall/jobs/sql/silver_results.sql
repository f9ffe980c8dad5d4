SELECT constructor_id, race_date, driver_id, grid_position, completed_laps, car_number, points,
       finish_position, finish_position_text, race_name, round, season, status,
       ingestion_timestamp, source_file
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY season, round, driver_id, constructor_id
      ORDER BY finish_position NULLS LAST, points DESC NULLS LAST, race_date NULLS LAST,
               grid_position NULLS LAST, completed_laps NULLS LAST, car_number NULLS LAST,
               finish_position_text NULLS LAST, race_name NULLS LAST, status NULLS LAST,
               source_file NULLS LAST) AS rn
  FROM (
    SELECT constructorId AS constructor_id, date AS race_date, driverId AS driver_id,
           grid AS grid_position, laps AS completed_laps, number AS car_number, points,
           position AS finish_position, positionText AS finish_position_text,
           array_to_string(list_transform(string_split(raceName, ' '), lambda w: concat(upper(w[1]), lower(w[2:]))), ' ') AS race_name,
           round, season, status,
           CAST(NULL AS TIMESTAMP) AS ingestion_timestamp, file_name AS source_file
    FROM results
    WHERE season IS NOT NULL AND round IS NOT NULL AND driverId IS NOT NULL AND constructorId IS NOT NULL
  ) s
) d
WHERE rn = 1
