"""When championships were decided."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _decided(versions: DataFrame, entity: str) -> DataFrame:
    entrant = F.col(f"{entity}_id").alias("entrant")
    points = F.sum(F.coalesce(F.col("points").cast("double").cast("decimal(28,12)"), F.lit(0))).alias("points")
    taken = versions.groupBy("season", "round", entrant).agg(points)

    # A season has a few dozen rounds at most, so these rows are few whatever the number of results.
    later = Window.partitionBy("season").orderBy("round").rowsBetween(1, Window.unboundedFollowing)
    calendar = taken.groupBy("season", "round").agg(F.max("points").alias("most")).select(
        "season", "round", F.coalesce(F.sum("most").over(later), F.lit(0)).alias("open"), F.count("*").over(later).cast("int").alias("rounds_left"))
    rounds = calendar.groupBy("season").agg(F.sort_array(F.collect_list("round")).alias("rounds"))

    # Every entrant's total after every round, also those that it missed.
    entrants = taken.groupBy("season", "entrant").agg(F.collect_list(F.struct("round", "points")).alias("taken")).join(rounds, "season")
    nothing = F.lit(0).cast("decimal(38,12)")
    total = F.aggregate(F.filter("taken", lambda t: t["round"] <= F.col("round")), nothing, lambda sum_, t: (sum_ + t["points"]).cast("decimal(38,12)"))
    totals = entrants.withColumn("round", F.explode("rounds")).select("season", "round", "entrant", total.alias("total"))

    # Spark keeps two rows a round in every task before it sends them on.
    place = F.row_number().over(Window.partitionBy("season", "round").orderBy(F.desc("total"), "entrant"))
    best = totals.withColumn("place", place).where(F.col("place") <= 2)
    leads = best.groupBy("season", "round").agg(
        F.max_by("entrant", -F.col("place")).alias("champion_id"), F.when(F.count("*") > 1, F.max("total") - F.min("total")).alias("lead"))
    settled = F.col("lead").isNull() | (F.col("lead") > F.col("open"))
    first = F.min(F.when(settled, F.struct(F.col("round").alias("decided_round"), "champion_id", "rounds_left", F.col("lead").cast("double").alias("lead"))))
    return leads.join(calendar, ["season", "round"]).groupBy("season").agg(first.alias("first")).select(F.lit(entity).alias("entity"), "season", "first.*")


def title_decided_round(versions: DataFrame) -> DataFrame:
    """The first round after which a season's leading driver, and team, could not be caught any more.

    ``versions`` holds each result's counting version. What is still open after a round is
    the most points that any entrant took in each later one. Without another entrant the
    lead is NULL; a season whose best totals end equal has no deciding round.
    """
    return _decided(versions, "driver").unionByName(_decided(versions, "constructor"))
