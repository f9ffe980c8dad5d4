-- requires: fact_results
SELECT season, constructor_id, CAST(count(*) AS BIGINT) AS starts,
       CAST(count(finish_position) AS BIGINT) AS finishes,
       1.0 - CAST(count(finish_position) AS DOUBLE) / count(*) AS dnf_rate
FROM fact_results WHERE session_type = 'RACE' GROUP BY season, constructor_id
