-- requires: silver_races, silver_circuits
SELECT r.season, r.round, r.race_name, r.date, c.circuit_name, c.locality, c.country_name
FROM silver_races r JOIN silver_circuits c ON r.circuit_id = c.circuit_id
