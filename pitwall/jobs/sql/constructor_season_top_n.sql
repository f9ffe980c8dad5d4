-- requires: constructor_standings
SELECT * FROM constructor_standings WHERE standing <= 10
