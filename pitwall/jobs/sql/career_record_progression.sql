-- requires: silver_results
WITH counted AS (
  SELECT record, season, round, driver_id, count(*) AS n
  FROM silver_results JOIN (VALUES ('wins', 1), ('podiums', 3)) AS r(record, worst) ON finish_position BETWEEN 1 AND worst
  GROUP BY ALL
), careers AS (
  SELECT record, season, round, driver_id,
         CAST(sum(n) OVER (PARTITION BY record, driver_id ORDER BY season, round) AS BIGINT) AS value
  FROM counted
), compared AS (
  SELECT *, coalesce(max(value) OVER (PARTITION BY record ORDER BY season * 1000 + round RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS previous_value,
         max(value) OVER (PARTITION BY record, season, round) AS highest
  FROM careers
)
SELECT record, season, round, driver_id, value, previous_value FROM compared WHERE value = highest AND value > previous_value
