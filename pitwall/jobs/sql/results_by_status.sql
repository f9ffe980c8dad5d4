-- requires: fact_results
SELECT season, status, entries,
       CAST(entries AS DOUBLE) / sum(entries) OVER (PARTITION BY season) AS share
FROM (
  SELECT season, status, CAST(count(*) AS BIGINT) AS entries
  FROM fact_results WHERE session_type = 'RACE' GROUP BY season, status
) s
