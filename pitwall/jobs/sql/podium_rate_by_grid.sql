-- requires: fact_results
SELECT CAST(floor(season / 10) * 10 AS INTEGER) AS decade, grid_position,
       CAST(count(*) AS BIGINT) AS starts,
       CAST(count(*) FILTER (WHERE is_podium) AS BIGINT) AS podiums,
       CAST(count(*) FILTER (WHERE is_win) AS BIGINT) AS wins,
       CAST(count(*) FILTER (WHERE is_podium) AS DOUBLE) / count(*) AS podium_rate,
       CAST(count(*) FILTER (WHERE is_win) AS DOUBLE) / count(*) AS win_rate
FROM fact_results WHERE session_type = 'RACE' AND grid_position IS NOT NULL
GROUP BY 1, 2
