-- requires: fact_results
SELECT * FROM fact_results
ORDER BY season DESC, round DESC, session_type, driver_id, constructor_id
LIMIT 20
