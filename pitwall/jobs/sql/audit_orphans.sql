-- requires: silver_races, silver_circuits, fact_results, dim_drivers, dim_constructors
SELECT 'race_circuit' AS check_name, circuit_id AS orphan_key, CAST(count(*) AS BIGINT) AS rows
FROM silver_races r
WHERE NOT EXISTS (SELECT 1 FROM silver_circuits c WHERE c.circuit_id = r.circuit_id)
GROUP BY circuit_id
UNION ALL
SELECT 'fact_driver', driver_id, CAST(count(*) AS BIGINT)
FROM fact_results f
WHERE NOT EXISTS (SELECT 1 FROM dim_drivers d WHERE d.driver_id = f.driver_id)
GROUP BY driver_id
UNION ALL
SELECT 'fact_constructor', constructor_id, CAST(count(*) AS BIGINT)
FROM fact_results f
WHERE NOT EXISTS (SELECT 1 FROM dim_constructors d WHERE d.constructor_id = f.constructor_id)
GROUP BY constructor_id
