-- requires: fact_results, silver_drivers, silver_constructors
WITH known AS (
  SELECT 'driver' AS entity, driver_id AS id FROM silver_drivers WHERE driver_id IS NOT NULL
  UNION ALL
  SELECT 'constructor', constructor_id FROM silver_constructors WHERE constructor_id IS NOT NULL
), used AS (
  SELECT 'driver' AS entity, driver_id AS id, count(*) AS entries FROM fact_results GROUP BY ALL
  UNION ALL
  SELECT 'constructor', constructor_id, count(*) FROM fact_results GROUP BY ALL
)
SELECT u.entity, u.id AS orphan_id, CASE WHEN count(k.id) = 1 THEN min(k.id) END AS matched_id,
       count(k.id) AS candidates, u.entries
FROM used u LEFT JOIN known k ON k.entity = u.entity AND lower(trim(k.id)) = lower(trim(u.id))
WHERE NOT EXISTS (SELECT 1 FROM known e WHERE e.entity = u.entity AND e.id = u.id)
GROUP BY u.entity, u.id, u.entries
