-- requires: fact_results
WITH races AS (
  SELECT driver_id, season, round, bool_or(coalesce(is_win, false)) AS won
  FROM fact_results WHERE session_type = 'RACE' GROUP BY driver_id, season, round
), islands AS (
  SELECT *, sum(CASE WHEN won THEN 0 ELSE 1 END) OVER (
      PARTITION BY driver_id ORDER BY season, round
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
  FROM races
), runs AS (
  SELECT driver_id, island, count(*) AS len,
         arg_min(season, season * 1000 + round) AS start_season,
         arg_min(round, season * 1000 + round) AS start_round
  FROM islands WHERE won GROUP BY driver_id, island
)
SELECT driver_id, CAST(len AS INTEGER) AS longest_streak,
       start_season AS streak_start_season, start_round AS streak_start_round
FROM (
  SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY len DESC, start_season, start_round) AS rn
  FROM runs
) r WHERE rn = 1
