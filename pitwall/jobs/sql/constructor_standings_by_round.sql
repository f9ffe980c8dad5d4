-- requires: fact_results
SELECT season, round, constructor_id, cum_points, cum_wins,
       CAST(rank() OVER (PARTITION BY season, round
                         ORDER BY cum_points DESC NULLS LAST, cum_wins DESC NULLS LAST) AS INTEGER) AS rank_after_round
FROM (
  SELECT season, round, constructor_id,
         sum(p) OVER w AS cum_points,
         CAST(sum(wins) OVER w AS BIGINT) AS cum_wins
  FROM (
    SELECT season, round, constructor_id, sum(CAST(points AS DOUBLE)) AS p,
           count(*) FILTER (WHERE is_win) AS wins
    FROM fact_results GROUP BY season, round, constructor_id
  ) r
  WINDOW w AS (PARTITION BY season, constructor_id ORDER BY round ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
) c
