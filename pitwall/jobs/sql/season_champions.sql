-- requires: driver_standings, constructor_standings
SELECT season, 'driver' AS entity, driver_id AS id, driver_name AS name, total_points, number_of_wins
FROM driver_standings WHERE standing = 1
UNION ALL
SELECT season, 'constructor', constructor_id, constructor_name, total_points, number_of_wins
FROM constructor_standings WHERE standing = 1
