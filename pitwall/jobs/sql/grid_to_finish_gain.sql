-- requires: fact_results
SELECT season, driver_id, CAST(count(*) AS BIGINT) AS races_counted,
       avg(CAST(grid_position - finish_position AS DOUBLE)) AS avg_gain,
       CAST(max(grid_position - finish_position) AS INTEGER) AS best_gain
FROM fact_results
WHERE session_type = 'RACE' AND grid_position > 0 AND finish_position IS NOT NULL
GROUP BY season, driver_id
