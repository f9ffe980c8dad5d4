-- requires: driver_standings
SELECT * FROM driver_standings WHERE season = 2024
