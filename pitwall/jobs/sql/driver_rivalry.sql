-- requires: fact_results
WITH top AS (
  SELECT driver_id, row_number() OVER (ORDER BY count(*) DESC, driver_id) AS k
  FROM fact_results WHERE session_type = 'RACE' AND is_win
  GROUP BY driver_id
), pair AS (
  SELECT max(CASE WHEN k = 1 THEN driver_id END) AS a, max(CASE WHEN k = 2 THEN driver_id END) AS b
  FROM top WHERE k <= 2
), per_race AS (
  SELECT f.season, f.round, f.driver_id, min(f.finish_position) AS place,
         sum(CAST(f.points AS DOUBLE)) AS pts
  FROM fact_results f, pair
  WHERE f.session_type = 'RACE' AND f.driver_id IN (pair.a, pair.b)
  GROUP BY f.season, f.round, f.driver_id
)
SELECT x.season, pair.a AS driver_a, pair.b AS driver_b,
       CAST(count(*) AS BIGINT) AS races_together,
       CAST(count(*) FILTER (WHERE x.place < y.place) AS BIGINT) AS a_ahead,
       CAST(count(*) FILTER (WHERE y.place < x.place) AS BIGINT) AS b_ahead,
       sum(x.pts) AS a_points, sum(y.pts) AS b_points
FROM pair
JOIN per_race x ON x.driver_id = pair.a
JOIN per_race y ON y.driver_id = pair.b AND y.season = x.season AND y.round = x.round
GROUP BY x.season, pair.a, pair.b
