SELECT feed, key_text, rows, has_null FROM (
  SELECT 'circuits' AS feed, coalesce(circuitId, '\N') AS key_text, count(*) AS rows,
         circuitId IS NULL AS has_null
  FROM circuits GROUP BY circuitId
  UNION ALL
  SELECT 'races', concat_ws('|', coalesce(season, '\N'), coalesce(CAST(round AS VARCHAR), '\N')),
         count(*), season IS NULL OR round IS NULL
  FROM races GROUP BY season, round
  UNION ALL
  SELECT 'constructors', coalesce(constructorId, '\N'), count(*), constructorId IS NULL
  FROM constructors GROUP BY constructorId
  UNION ALL
  SELECT 'drivers', coalesce(driverId, '\N'), count(*), driverId IS NULL
  FROM drivers GROUP BY driverId
  UNION ALL
  SELECT 'results', concat_ws('|', coalesce(CAST(season AS VARCHAR), '\N'), coalesce(CAST(round AS VARCHAR), '\N'),
                              coalesce(driverId, '\N'), coalesce(constructorId, '\N')),
         count(*), season IS NULL OR round IS NULL OR driverId IS NULL OR constructorId IS NULL
  FROM results GROUP BY season, round, driverId, constructorId
  UNION ALL
  SELECT 'sprints', concat_ws('|', coalesce(CAST(season AS VARCHAR), '\N'), coalesce(CAST(round AS VARCHAR), '\N'),
                              coalesce(driverId, '\N'), coalesce(constructorId, '\N')),
         count(*), season IS NULL OR round IS NULL OR driverId IS NULL OR constructorId IS NULL
  FROM sprints GROUP BY season, round, driverId, constructorId
) t
WHERE rows > 1 OR has_null
