-- requires: fact_results, dim_drivers
SELECT season, driver_id, driver_name, nationality,
       CAST(rank() OVER (PARTITION BY season
                         ORDER BY total_points DESC NULLS LAST, number_of_wins DESC NULLS LAST) AS INTEGER) AS standing,
       race_starts, total_points, number_of_wins, number_of_podiums
FROM (
  SELECT f.season, d.driver_id, d.driver_name, d.nationality,
         CAST(count(*) AS BIGINT) AS race_starts,
         sum(CAST(f.points AS DOUBLE)) AS total_points,
         CAST(count(*) FILTER (WHERE f.is_win) AS BIGINT) AS number_of_wins,
         CAST(count(*) FILTER (WHERE f.is_podium) AS BIGINT) AS number_of_podiums
  FROM fact_results f JOIN dim_drivers d ON f.driver_id = d.driver_id
  WHERE f.season = 2024 AND (f.season, f.round) IN (
    SELECT TRY_CAST(trim(season) AS INTEGER), round FROM races
    WHERE TRY_CAST(trim(season) AS INTEGER) = 2024
    GROUP BY 1, 2 HAVING max(date) <= DATE '2024-07-01'
  )
  GROUP BY f.season, d.driver_id, d.driver_name, d.nationality
) s
