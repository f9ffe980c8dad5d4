-- requires: fact_results
SELECT season, driver_id, race_points, sprint_points,
       CASE WHEN race_points + sprint_points <> 0
            THEN sprint_points / (race_points + sprint_points) END AS sprint_share
FROM (
  SELECT season, driver_id,
         coalesce(sum(CASE WHEN session_type = 'RACE' THEN CAST(points AS DOUBLE) END), 0.0) AS race_points,
         coalesce(sum(CASE WHEN session_type = 'SPRINT' THEN CAST(points AS DOUBLE) END), 0.0) AS sprint_points
  FROM fact_results GROUP BY season, driver_id
) s
