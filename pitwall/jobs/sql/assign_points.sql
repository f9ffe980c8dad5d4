-- requires: fact_results
SELECT f.season, f.round, f.driver_id, f.constructor_id, f.session_type, f.finish_position,
       f.points AS feed_points, coalesce(s.points, 0.0) AS assigned_points
FROM fact_results f
LEFT JOIN (VALUES
  ('RACE', 1, 25.0), ('RACE', 2, 18.0), ('RACE', 3, 15.0), ('RACE', 4, 12.0), ('RACE', 5, 10.0),
  ('RACE', 6, 8.0), ('RACE', 7, 6.0), ('RACE', 8, 4.0), ('RACE', 9, 2.0), ('RACE', 10, 1.0),
  ('SPRINT', 1, 8.0), ('SPRINT', 2, 7.0), ('SPRINT', 3, 6.0), ('SPRINT', 4, 5.0),
  ('SPRINT', 5, 4.0), ('SPRINT', 6, 3.0), ('SPRINT', 7, 2.0), ('SPRINT', 8, 1.0)
) s(session_type, finish_position, points)
  ON f.session_type = s.session_type AND f.finish_position = s.finish_position
