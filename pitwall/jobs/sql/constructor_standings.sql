-- requires: fact_results, dim_constructors
SELECT season, constructor_id, constructor_name, nationality,
       CAST(rank() OVER (PARTITION BY season
                         ORDER BY total_points DESC NULLS LAST, number_of_wins DESC NULLS LAST) AS INTEGER) AS standing,
       race_starts, total_points, number_of_wins, number_of_podiums
FROM (
  SELECT f.season, d.constructor_id, d.constructor_name, d.nationality,
         CAST(count(*) AS BIGINT) AS race_starts,
         sum(CAST(f.points AS DOUBLE)) AS total_points,
         CAST(count(*) FILTER (WHERE f.is_win) AS BIGINT) AS number_of_wins,
         CAST(count(*) FILTER (WHERE f.is_podium) AS BIGINT) AS number_of_podiums
  FROM fact_results f JOIN dim_constructors d ON f.constructor_id = d.constructor_id
  GROUP BY f.season, d.constructor_id, d.constructor_name, d.nationality
) s
