SELECT season, round, driverId AS driver_id, constructorId AS constructor_id,
       CAST(count(DISTINCT file_name) AS BIGINT) AS files,
       CAST(count(DISTINCT (points, position, status)) AS BIGINT) AS versions,
       min(file_time) AS first_arrival, max(file_time) AS last_arrival
FROM results
WHERE season IS NOT NULL AND round IS NOT NULL AND driverId IS NOT NULL AND constructorId IS NOT NULL
GROUP BY season, round, driverId, constructorId
HAVING count(DISTINCT (points, position, status)) > 1
