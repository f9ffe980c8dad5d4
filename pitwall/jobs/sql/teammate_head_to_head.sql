-- requires: fact_results
SELECT a.season, a.driver_id, a.constructor_id,
       CAST(count(DISTINCT a.round) AS BIGINT) AS races,
       CAST(count(b.driver_id) FILTER (WHERE a.finish_position IS NOT NULL AND b.finish_position IS NOT NULL) AS BIGINT) AS teammates_faced,
       CAST(count(b.driver_id) FILTER (WHERE b.finish_position > a.finish_position) AS BIGINT) AS teammates_beaten
FROM (SELECT * FROM fact_results WHERE session_type = 'RACE') a
LEFT JOIN (SELECT * FROM fact_results WHERE session_type = 'RACE') b
  ON a.season = b.season AND a.round = b.round AND a.constructor_id = b.constructor_id
 AND a.driver_id <> b.driver_id
GROUP BY a.season, a.driver_id, a.constructor_id
