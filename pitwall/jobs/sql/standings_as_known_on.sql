WITH days AS (
  SELECT unnest([DATE '2025-03-31', DATE '2025-06-30', DATE '2025-09-30', DATE '2025-12-31',
                 DATE '2026-03-31', DATE '2026-06-30', DATE '2026-09-30', DATE '2026-12-31']) AS as_of
), entries AS (
  SELECT 'RACE' AS session_type, season, round, driverId, constructorId, position, points, file_time FROM results
  UNION ALL
  SELECT 'SPRINT', season, round, driverId, constructorId, position, points, file_time FROM sprints
), known AS (
  SELECT as_of, entries.*,
         row_number() OVER (PARTITION BY as_of, session_type, season, round, driverId, constructorId
                            ORDER BY file_time DESC, position NULLS LAST, points DESC NULLS LAST) AS place
  FROM days JOIN entries ON epoch_us(file_time) < epoch_us(CAST(as_of + INTERVAL 1 DAY AS TIMESTAMP))
  WHERE season IS NOT NULL AND round IS NOT NULL AND driverId IS NOT NULL AND constructorId IS NOT NULL
), totals AS (
  SELECT as_of, season, driverId AS driver_id, count(*) AS race_starts, round(sum(CAST(points AS DOUBLE)), 4) AS total_points,
         count(*) FILTER (position = 1) AS number_of_wins, count(*) FILTER (position BETWEEN 1 AND 3) AS number_of_podiums
  FROM known WHERE place = 1 GROUP BY ALL
)
SELECT as_of, season, driver_id,
       CAST(rank() OVER (PARTITION BY as_of, season ORDER BY total_points DESC NULLS LAST, number_of_wins DESC) AS INTEGER) AS standing,
       race_starts, total_points, number_of_wins, number_of_podiums
FROM totals
