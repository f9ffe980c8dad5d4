-- requires: silver_results, silver_sprints
SELECT constructor_id, driver_id, grid_position, completed_laps, car_number, points,
       finish_position, finish_position_text, round, season, status, session_type,
       finish_position = 1 AS is_win,
       finish_position BETWEEN 1 AND 3 AS is_podium,
       points > 0 AS has_points
FROM (
  SELECT constructor_id, driver_id, grid_position, completed_laps, car_number, points,
         finish_position, finish_position_text, round, season, status, 'RACE' AS session_type
  FROM silver_results
  UNION ALL
  SELECT constructor_id, driver_id, grid_position, completed_laps, car_number, points,
         finish_position, finish_position_text, round, season, CAST(NULL AS VARCHAR), 'SPRINT'
  FROM silver_sprints
) u
