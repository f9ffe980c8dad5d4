-- requires: fact_results, dim_races
SELECT r.circuit_name, f.driver_id, CAST(count(*) AS BIGINT) AS wins,
       min(f.season) AS first_season, max(f.season) AS last_season
FROM fact_results f
JOIN dim_races r ON f.season = TRY_CAST(trim(r.season) AS INTEGER) AND f.round = r.round
WHERE f.session_type = 'RACE' AND f.is_win
GROUP BY r.circuit_name, f.driver_id
