SELECT table_name, rows, distinct_rows, rows - distinct_rows AS repeated FROM (
  SELECT 'circuits' AS table_name, (SELECT count(*) FROM circuits) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM circuits)) AS distinct_rows
  UNION ALL
  SELECT 'races' AS table_name, (SELECT count(*) FROM races) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM races)) AS distinct_rows
  UNION ALL
  SELECT 'nationality_regions' AS table_name, (SELECT count(*) FROM nationality_regions) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM nationality_regions)) AS distinct_rows
  UNION ALL
  SELECT 'constructors' AS table_name, (SELECT count(*) FROM constructors) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM constructors)) AS distinct_rows
  UNION ALL
  SELECT 'drivers' AS table_name, (SELECT count(*) FROM drivers) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM drivers)) AS distinct_rows
  UNION ALL
  SELECT 'results' AS table_name, (SELECT count(*) FROM results) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM results)) AS distinct_rows
  UNION ALL
  SELECT 'sprints' AS table_name, (SELECT count(*) FROM sprints) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM sprints)) AS distinct_rows
) t
