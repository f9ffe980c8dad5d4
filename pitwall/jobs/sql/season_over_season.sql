-- requires: driver_standings
SELECT driver_id, season, total_points, standing,
       lag(season) OVER w AS prev_season,
       total_points - lag(total_points) OVER w AS points_change,
       CAST(lag(standing) OVER w - standing AS INTEGER) AS standing_change
FROM driver_standings
WINDOW w AS (PARTITION BY driver_id ORDER BY season)
