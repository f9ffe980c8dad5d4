SELECT driverId AS driver_id, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS versions,
       CAST(count(DISTINCT nationality) AS BIGINT) AS nationalities
FROM (
  SELECT driverId, name, nationality, dateOfBirth, constructorId, url, count(*) AS n
  FROM drivers WHERE driverId IS NOT NULL
  GROUP BY driverId, name, nationality, dateOfBirth, constructorId, url
) v
GROUP BY driverId HAVING count(*) > 1
