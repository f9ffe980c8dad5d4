-- requires: constructor_standings
SELECT s.season, s.constructor_id, s.total_points, s.number_of_wins, s.number_of_podiums, s.standing,
       p.season AS prev_season, s.total_points - p.total_points AS points_change, p.standing - s.standing AS standing_change,
       (SELECT sum(e.total_points) FROM constructor_standings e WHERE e.constructor_id = s.constructor_id AND e.season <= s.season) AS career_points,
       (SELECT CAST(sum(e.number_of_wins) AS BIGINT) FROM constructor_standings e WHERE e.constructor_id = s.constructor_id AND e.season <= s.season) AS career_wins,
       (SELECT CAST(sum(e.number_of_podiums) AS BIGINT) FROM constructor_standings e WHERE e.constructor_id = s.constructor_id AND e.season <= s.season) AS career_podiums,
       (SELECT count(*) FROM constructor_standings e WHERE e.constructor_id = s.constructor_id AND e.season <= s.season AND e.standing = 1) AS career_titles,
       (SELECT count(*) FROM constructor_standings e WHERE e.constructor_id = s.constructor_id AND e.season <= s.season) AS seasons_entered
FROM constructor_standings s
LEFT JOIN constructor_standings p ON p.constructor_id = s.constructor_id
  AND p.season = (SELECT max(e.season) FROM constructor_standings e WHERE e.constructor_id = s.constructor_id AND e.season < s.season)
