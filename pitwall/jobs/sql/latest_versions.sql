SELECT session_type, season, round, driverId AS driver_id, constructorId AS constructor_id, position, CAST(points AS DOUBLE) AS points
FROM (
  SELECT *, row_number() OVER (PARTITION BY session_type, season, round, driverId, constructorId
                               ORDER BY file_time DESC, position NULLS LAST, points DESC NULLS LAST) AS place
  FROM (
    SELECT 'RACE' AS session_type, season, round, driverId, constructorId, position, points, file_time FROM results
    UNION ALL
    SELECT 'SPRINT', season, round, driverId, constructorId, position, points, file_time FROM sprints
  ) entries
  WHERE season IS NOT NULL AND round IS NOT NULL AND driverId IS NOT NULL AND constructorId IS NOT NULL
) numbered
WHERE place = 1
