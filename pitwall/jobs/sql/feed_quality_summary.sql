SELECT 'circuits' AS feed, CAST(count(*) AS BIGINT) AS rows, CAST(0 AS BIGINT) AS corrupt_rows,
       CAST(count(*) FILTER (WHERE circuitId IS NULL) AS BIGINT) AS null_key_rows,
       CAST(count(*) FILTER (WHERE circuitId IS NOT NULL) - count(DISTINCT circuitId) AS BIGINT) AS extra_key_rows
FROM circuits
UNION ALL
SELECT 'races', count(*), 0,
       count(*) FILTER (WHERE season IS NULL OR round IS NULL),
       count(*) FILTER (WHERE season IS NOT NULL AND round IS NOT NULL)
         - (SELECT count(*) FROM (SELECT DISTINCT season, round FROM races WHERE season IS NOT NULL AND round IS NOT NULL))
FROM races
UNION ALL
SELECT 'constructors', count(*), count(bad_line),
       count(*) FILTER (WHERE constructorId IS NULL),
       count(*) FILTER (WHERE constructorId IS NOT NULL) - count(DISTINCT constructorId)
FROM constructors
UNION ALL
SELECT 'drivers', count(*), 0,
       count(*) FILTER (WHERE driverId IS NULL),
       count(*) FILTER (WHERE driverId IS NOT NULL) - count(DISTINCT driverId)
FROM drivers
UNION ALL
SELECT 'results', count(*), 0,
       count(*) FILTER (WHERE season IS NULL OR round IS NULL OR driverId IS NULL OR constructorId IS NULL),
       count(*) FILTER (WHERE NOT (season IS NULL OR round IS NULL OR driverId IS NULL OR constructorId IS NULL))
         - (SELECT count(*) FROM (SELECT DISTINCT season, round, driverId, constructorId FROM results
            WHERE season IS NOT NULL AND round IS NOT NULL AND driverId IS NOT NULL AND constructorId IS NOT NULL))
FROM results
UNION ALL
SELECT 'sprints', count(*), 0,
       count(*) FILTER (WHERE season IS NULL OR round IS NULL OR driverId IS NULL OR constructorId IS NULL),
       count(*) FILTER (WHERE NOT (season IS NULL OR round IS NULL OR driverId IS NULL OR constructorId IS NULL))
         - (SELECT count(*) FROM (SELECT DISTINCT season, round, driverId, constructorId FROM sprints
            WHERE season IS NOT NULL AND round IS NOT NULL AND driverId IS NOT NULL AND constructorId IS NOT NULL))
FROM sprints
