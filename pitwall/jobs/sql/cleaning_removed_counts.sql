SELECT feed, rows_before, rows_after, rows_before - rows_after AS removed FROM (
  SELECT 'circuits' AS feed, (SELECT count(*) FROM circuits) AS rows_before,
         (SELECT count(DISTINCT circuitId) FROM circuits) AS rows_after
  UNION ALL
  SELECT 'races', (SELECT count(*) FROM races),
         (SELECT count(*) FROM (SELECT DISTINCT season, round FROM races))
  UNION ALL
  SELECT 'constructors', (SELECT count(*) FROM constructors),
         (SELECT count(*) FROM (SELECT DISTINCT constructorId FROM constructors))
  UNION ALL
  SELECT 'drivers', (SELECT count(*) FROM drivers),
         (SELECT count(*) FROM (SELECT DISTINCT driverId FROM drivers))
  UNION ALL
  SELECT 'results', (SELECT count(*) FROM results),
         (SELECT count(*) FROM (SELECT DISTINCT season, round, driverId, constructorId FROM results
          WHERE season IS NOT NULL AND round IS NOT NULL AND driverId IS NOT NULL AND constructorId IS NOT NULL))
  UNION ALL
  SELECT 'sprints', (SELECT count(*) FROM sprints),
         (SELECT count(*) FROM (SELECT DISTINCT season, round, driverId, constructorId FROM sprints
          WHERE season IS NOT NULL AND round IS NOT NULL AND driverId IS NOT NULL AND constructorId IS NOT NULL))
) t
