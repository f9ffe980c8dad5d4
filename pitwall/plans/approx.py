"""Approximate dashboard statistics that stay cheap at any scale.

* Distinct entrants use Apache DataSketches HLL sketches: each map task
  builds a fixed-size sketch per group and only sketches are shuffled and
  merged. Small groups stay in the sketch's exact list mode, so counts under
  a few hundred are exact; larger ones carry about 0.8% relative error at
  ``lg_k = 14``.
* Quantiles use Spark's mergeable Greenwald-Khanna summaries
  (``percentile_approx``); with accuracy A the rank error is at most n / A.
* Heavy-hitter teams are counted exactly: grouping by (season, team) is
  combined map-side, so the shuffle carries one row per team per task and a
  team holding a third of all entries costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HLL sketch size: 2^14 buckets, about 0.8% relative standard error.
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000
# Share of a season's race entries that makes a team a top team.
TOP_SHARE = 0.01


def approx_distinct_entrants(fact: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct drivers per season and team."""
    return fact.groupBy("season", "constructor_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("driver_id", lg_k)).alias("est_drivers")
    )


def approx_points_quantiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact entry count and approximate median and 90th percentile of race points."""
    rows = fact.where((F.col("session_type") == "RACE") & F.col("points").isNotNull())
    q = F.percentile_approx(F.col("points").cast("double"), [0.5, 0.9], accuracy)
    return rows.groupBy("season").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "season", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def approx_top_constructors(fact: DataFrame, share: float = TOP_SHARE) -> DataFrame:
    """Teams holding at least ``share`` of a season's race entries."""
    races = fact.where(F.col("session_type") == "RACE")
    per_team = races.groupBy("season", "constructor_id").agg(
        F.count(F.lit(1)).alias("est_entries")
    )
    per_season = per_team.groupBy("season").agg(F.sum("est_entries").alias("season_entries"))
    return (
        per_team.join(per_season, "season")
        .where(F.col("est_entries") >= F.lit(share) * F.col("season_entries"))
        .select("season", "constructor_id", "est_entries", "season_entries")
    )
