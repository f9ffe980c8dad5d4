-- requires: fact_results
SELECT season, constructor_id, driver_id, points, team_points,
       CASE WHEN team_points <> 0 THEN points / team_points END AS share
FROM (
  SELECT season, constructor_id, driver_id, points,
         sum(points) OVER (PARTITION BY season, constructor_id) AS team_points
  FROM (
    SELECT season, constructor_id, driver_id, sum(CAST(points AS DOUBLE)) AS points
    FROM fact_results GROUP BY season, constructor_id, driver_id
  ) d
) t
