SELECT nationality, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT region) AS BIGINT) AS regions,
       count(DISTINCT region) > 1 AS conflicting
FROM nationality_regions GROUP BY nationality HAVING count(*) > 1
