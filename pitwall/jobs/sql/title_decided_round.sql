-- requires: latest_versions
WITH taken AS (
  SELECT entity, season, round, entrant, sum(coalesce(CAST(points AS DECIMAL(28, 12)), 0)) AS points
  FROM (
    SELECT 'driver' AS entity, season, round, driver_id AS entrant, points FROM latest_versions
    UNION ALL
    SELECT 'constructor', season, round, constructor_id, points FROM latest_versions
  ) entries
  GROUP BY ALL
), rounds AS (
  SELECT entity, season, round, max(points) AS most FROM taken GROUP BY ALL
), calendar AS (
  SELECT *, coalesce(sum(most) OVER later, 0) AS still_open, count(*) OVER later AS rounds_left
  FROM rounds
  WINDOW later AS (PARTITION BY entity, season ORDER BY round ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
), totals AS (
  SELECT c.entity, c.season, c.round, still_open, rounds_left, t.entrant, sum(CASE WHEN t.round <= c.round THEN points ELSE 0 END) AS total
  FROM calendar c JOIN taken t ON c.entity = t.entity AND c.season = t.season
  GROUP BY ALL
), leads AS (
  SELECT *, total - lead(total) OVER (PARTITION BY entity, season, round ORDER BY total DESC, entrant) AS gap,
         row_number() OVER (PARTITION BY entity, season, round ORDER BY total DESC, entrant) AS place
  FROM totals
), decided AS (
  SELECT *, row_number() OVER (PARTITION BY entity, season ORDER BY round) AS nth
  FROM leads WHERE place = 1 AND (gap IS NULL OR gap > still_open)
)
SELECT s.entity, s.season, CAST(d.round AS INTEGER) AS decided_round, d.entrant AS champion_id,
       CAST(d.rounds_left AS INTEGER) AS rounds_left, CAST(d.gap AS DOUBLE) AS lead
FROM (SELECT DISTINCT entity, season FROM rounds) s
LEFT JOIN decided d ON s.entity = d.entity AND s.season = d.season AND d.nth = 1
