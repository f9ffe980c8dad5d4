-- requires: fact_results, dim_races
WITH wins AS (
  SELECT r.circuit_name, CAST(floor(f.season / 10) * 10 AS INTEGER) AS decade, f.driver_id, f.constructor_id
  FROM fact_results f
  JOIN dim_races r ON f.season = TRY_CAST(trim(r.season) AS INTEGER) AND f.round = r.round
  WHERE f.session_type = 'RACE' AND f.is_win
), counts AS (
  SELECT circuit_name, decade, 'driver' AS entity, driver_id AS id, CAST(count(*) AS BIGINT) AS wins
  FROM wins GROUP BY circuit_name, decade, driver_id
  UNION ALL
  SELECT circuit_name, decade, 'constructor', constructor_id, CAST(count(*) AS BIGINT)
  FROM wins GROUP BY circuit_name, decade, constructor_id
)
SELECT circuit_name, decade, entity, id, wins FROM (
  SELECT *, rank() OVER (PARTITION BY circuit_name, decade, entity ORDER BY wins DESC) AS rk FROM counts
) x WHERE rk = 1
