-- requires: silver_results, silver_drivers
WITH race_days AS (
  SELECT season, round,
         min(CASE WHEN regexp_matches(race_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN CAST(try_strptime(substr(race_date, 1, 10), '%Y-%m-%d') AS DATE) END) AS race_day
  FROM silver_results GROUP BY season, round
), firsts AS (
  SELECT driver_id, arg_min(season, season * 1000 + round) AS first_win_season,
         arg_min(round, season * 1000 + round) AS first_win_round
  FROM silver_results WHERE finish_position = 1 GROUP BY driver_id
), born AS (
  SELECT driver_id,
         CASE WHEN regexp_matches(date_of_birth, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN CAST(try_strptime(date_of_birth, '%Y-%m-%d') AS DATE) END AS born
  FROM silver_drivers
)
SELECT f.driver_id, f.first_win_season, f.first_win_round,
       CAST(date_diff('day', b.born, r.race_day) AS INTEGER) AS age_days
FROM firsts f
LEFT JOIN race_days r ON f.first_win_season = r.season AND f.first_win_round = r.round
LEFT JOIN born b ON f.driver_id = b.driver_id
