-- requires: driver_standings
SELECT driver_id, season,
       sum(total_points) OVER w AS career_points,
       CAST(sum(number_of_wins) OVER w AS BIGINT) AS career_wins,
       CAST(sum(number_of_podiums) OVER w AS BIGINT) AS career_podiums,
       CAST(sum(CASE WHEN standing = 1 THEN 1 ELSE 0 END) OVER w AS BIGINT) AS career_titles,
       CAST(count(*) OVER w AS BIGINT) AS seasons_entered
FROM driver_standings
WINDOW w AS (PARTITION BY driver_id ORDER BY season ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
