-- requires: silver_drivers, silver_constructors
SELECT 'driver' AS source, nationality, CAST(count(*) AS BIGINT) AS entities
FROM silver_drivers d
WHERE NOT EXISTS (SELECT 1 FROM nationality_regions l WHERE l.nationality = d.nationality)
GROUP BY nationality
UNION ALL
SELECT 'constructor', nationality, CAST(count(*) AS BIGINT)
FROM silver_constructors c
WHERE NOT EXISTS (SELECT 1 FROM nationality_regions l WHERE l.nationality = c.nationality)
GROUP BY nationality
