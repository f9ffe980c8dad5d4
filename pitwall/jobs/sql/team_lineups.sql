-- requires: fact_results
SELECT season, constructor_id, driver_id, CAST(count(*) AS BIGINT) AS starts,
       min(round) AS first_round, max(round) AS last_round, sum(CAST(points AS DOUBLE)) AS points
FROM fact_results GROUP BY season, constructor_id, driver_id
