-- requires: constructor_standings
SELECT season, constructor_id, total_points,
       CASE WHEN sum(total_points) OVER (PARTITION BY season) <> 0
            THEN total_points / sum(total_points) OVER (PARTITION BY season) END AS points_share,
       max(total_points) OVER (PARTITION BY season) - total_points AS gap_to_leader
FROM constructor_standings
