-- requires: latest_versions
WITH calendar AS (
  SELECT TRY_CAST(trim(season) AS INTEGER) AS season, round, max(date) AS race_date FROM races GROUP BY ALL
), entered AS (
  SELECT driver_id, v.season, v.round, race_date, coalesce(sum(points), 0) AS points, count(*) FILTER (position = 1) AS wins
  FROM latest_versions v JOIN calendar c ON v.season = c.season AND v.round = c.round
  WHERE race_date IS NOT NULL
  GROUP BY ALL
)
SELECT a.driver_id, a.season, a.round, a.race_date, count(*) AS races, sum(b.points) AS points, CAST(sum(b.wins) AS BIGINT) AS wins
FROM entered a JOIN entered b ON a.driver_id = b.driver_id AND b.race_date > a.race_date - 365 AND b.race_date <= a.race_date
GROUP BY ALL
