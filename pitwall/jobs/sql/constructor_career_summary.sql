-- requires: constructor_standings
SELECT constructor_id, min(constructor_name) AS constructor_name, min(season) AS first_season,
       max(season) AS last_season, CAST(count(*) AS BIGINT) AS seasons,
       CAST(sum(race_starts) AS BIGINT) AS race_starts, sum(total_points) AS total_points,
       CAST(sum(number_of_wins) AS BIGINT) AS wins, CAST(sum(number_of_podiums) AS BIGINT) AS podiums,
       CAST(count(*) FILTER (WHERE standing = 1) AS BIGINT) AS titles
FROM constructor_standings GROUP BY constructor_id
