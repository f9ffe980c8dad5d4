-- requires: driver_standings
SELECT * FROM driver_standings WHERE standing <= 10
