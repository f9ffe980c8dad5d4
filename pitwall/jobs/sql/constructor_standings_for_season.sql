-- requires: constructor_standings
SELECT * FROM constructor_standings WHERE season = 2024
