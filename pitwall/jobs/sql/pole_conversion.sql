-- requires: fact_results
SELECT season, CAST(count(*) AS BIGINT) AS poles,
       CAST(count(*) FILTER (WHERE is_win) AS BIGINT) AS converted,
       CAST(count(*) FILTER (WHERE is_win) AS DOUBLE) / count(*) AS conversion_rate
FROM fact_results WHERE session_type = 'RACE' AND grid_position = 1 GROUP BY season
