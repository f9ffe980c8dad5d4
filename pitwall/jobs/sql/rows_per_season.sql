SELECT 'results' AS feed, season, CAST(count(*) AS BIGINT) AS rows FROM results GROUP BY season
UNION ALL
SELECT 'sprints', season, CAST(count(*) AS BIGINT) FROM sprints GROUP BY season
ORDER BY feed, season NULLS FIRST
