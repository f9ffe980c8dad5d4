-- requires: fact_results, dim_drivers, dim_constructors
SELECT f.driver_id, d.driver_name, f.constructor_id, c.constructor_name,
       f.finish_position, f.finish_position_text, f.grid_position, f.completed_laps,
       f.points, f.status
FROM fact_results f
LEFT JOIN (SELECT DISTINCT driver_id, driver_name FROM dim_drivers) d ON f.driver_id = d.driver_id
LEFT JOIN (SELECT DISTINCT constructor_id, constructor_name FROM dim_constructors) c
       ON f.constructor_id = c.constructor_id
WHERE f.session_type = 'RACE' AND f.season = 2024 AND f.round = 1
