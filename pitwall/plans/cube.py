"""Totals for every combination of season, region, team and session."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions import title_case

DIMENSIONS = ["season", "region", "constructor_id", "session_type"]


def driver_regions(drivers: DataFrame, lookup: DataFrame) -> DataFrame:
    """The region of each driver whose records all point to the same one.

    ``lookup`` gives each nationality, in title case, one region at most.
    """
    named = drivers.select(F.col("driverId").alias("driver_id"), title_case(F.trim("nationality")).alias("nationality")).distinct()
    found = named.join(lookup, "nationality").groupBy("driver_id").agg(F.min("region").alias("region"), F.max("region").alias("other"))
    return found.where(F.col("region") == F.col("other")).select("driver_id", "region")


def season_cube(versions: DataFrame, regions: DataFrame) -> DataFrame:
    """Entries, drivers, points and wins for all selections of ``DIMENSIONS``, from none to all four.

    A dimension that isn't selected is NULL. ``versions`` holds each result's counting
    version. Results are summed by driver first: every selection then starts from those
    sums, and counts its drivers as rows instead of comparing them.
    """
    points = F.col("points").cast("double").cast("decimal(28,12)")
    by_driver = versions.groupBy("season", "constructor_id", "session_type", "driver_id").agg(
        F.count("*").alias("entries"), F.sum(points).alias("points"), F.count_if(F.col("position") == 1).alias("wins"))
    by_driver = by_driver.join(regions, "driver_id", "left").fillna("Unknown", ["region"])
    selections = [[*chosen, "driver_id"] for n in range(len(DIMENSIONS) + 1) for chosen in combinations(DIMENSIONS, n)]
    sums = [F.sum(name).alias(name) for name in ("entries", "points", "wins")]
    selected = by_driver.groupingSets(selections, *DIMENSIONS, "driver_id").agg(*sums)
    return selected.groupBy(*DIMENSIONS).agg(
        F.sum("entries").alias("entries"), F.count("*").alias("drivers"), F.sum("points").cast("double").alias("total_points"), F.sum("wins").alias("wins"))
