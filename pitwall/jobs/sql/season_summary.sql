-- requires: fact_results
SELECT season,
       CAST(count(DISTINCT CASE WHEN session_type = 'RACE' THEN round END) AS BIGINT) AS races,
       CAST(count(DISTINCT CASE WHEN session_type = 'SPRINT' THEN round END) AS BIGINT) AS sprints,
       CAST(count(*) AS BIGINT) AS entries,
       CAST(count(DISTINCT driver_id) AS BIGINT) AS drivers,
       CAST(count(DISTINCT constructor_id) AS BIGINT) AS constructors,
       sum(CAST(points AS DOUBLE)) AS total_points
FROM fact_results GROUP BY season
