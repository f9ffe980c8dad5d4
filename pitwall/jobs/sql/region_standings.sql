-- requires: fact_results, dim_drivers
SELECT f.season, d.nationality_region,
       CAST(count(DISTINCT f.driver_id) AS BIGINT) AS drivers,
       CAST(count(*) AS BIGINT) AS entries,
       sum(CAST(f.points AS DOUBLE)) AS total_points,
       CAST(count(*) FILTER (WHERE f.is_win) AS BIGINT) AS wins
FROM fact_results f JOIN dim_drivers d ON f.driver_id = d.driver_id
GROUP BY f.season, d.nationality_region
