-- requires: assign_points
SELECT season, driver_id, sum(CAST(feed_points AS DOUBLE)) AS feed_total,
       sum(CAST(assigned_points AS DOUBLE)) AS assigned_total,
       CAST(count(*) FILTER (WHERE feed_points IS NULL OR CAST(feed_points AS DOUBLE) <> assigned_points) AS BIGINT) AS rows_differing
FROM assign_points GROUP BY season, driver_id
