-- requires: fact_results, silver_drivers
SELECT season, nationality, entries, wins,
       CAST(entries AS DOUBLE) / sum(entries) OVER (PARTITION BY season) AS entry_share
FROM (
  SELECT f.season, d.nationality, CAST(count(*) AS BIGINT) AS entries,
         CAST(count(*) FILTER (WHERE f.is_win) AS BIGINT) AS wins
  FROM fact_results f JOIN silver_drivers d ON f.driver_id = d.driver_id
  WHERE f.session_type = 'RACE'
  GROUP BY f.season, d.nationality
) s
