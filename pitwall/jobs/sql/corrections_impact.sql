WITH entries AS (
  SELECT 'RACE' AS session, season, round, driverId, constructorId, position, points, file_time FROM results
  UNION ALL
  SELECT 'SPRINT', season, round, driverId, constructorId, position, points, file_time FROM sprints
), numbered AS (
  SELECT *,
         row_number() OVER (PARTITION BY session, season, round, driverId, constructorId
                            ORDER BY file_time, position NULLS LAST, points DESC NULLS LAST) AS from_first,
         row_number() OVER (PARTITION BY session, season, round, driverId, constructorId
                            ORDER BY file_time DESC, position NULLS LAST, points DESC NULLS LAST) AS from_last
  FROM entries
  WHERE season IS NOT NULL AND round IS NOT NULL AND driverId IS NOT NULL AND constructorId IS NOT NULL
), totals AS (
  SELECT a.season, a.driverId AS driver_id,
         round(sum(CAST(a.points AS DOUBLE)), 4) AS first_points, round(sum(CAST(b.points AS DOUBLE)), 4) AS final_points,
         count(*) FILTER (a.position = 1) AS first_wins, count(*) FILTER (b.position = 1) AS final_wins,
         count(*) FILTER (a.points IS DISTINCT FROM b.points OR a.position IS DISTINCT FROM b.position) AS results_changed
  FROM (SELECT * FROM numbered WHERE from_first = 1) a
  JOIN (SELECT * FROM numbered WHERE from_last = 1) b USING (session, season, round, driverId, constructorId)
  GROUP BY a.season, a.driverId
)
SELECT season, driver_id, first_points, final_points,
       CAST(rank() OVER (PARTITION BY season ORDER BY first_points DESC NULLS LAST, first_wins DESC) AS INTEGER) AS first_standing,
       CAST(rank() OVER (PARTITION BY season ORDER BY final_points DESC NULLS LAST, final_wins DESC) AS INTEGER) AS final_standing,
       results_changed
FROM totals
