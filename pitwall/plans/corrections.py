"""What corrected results changed: standings as first and as last delivered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions import sum_points
from pitwall.operators.keys import require_keys
from pitwall.operators.ranking import rank_within

_KEY = ["season", "round", "driverId", "constructorId"]


def version_by(arrival: Column) -> Column:
    """The delivered outcome with the least ``arrival``; of several the best place, then the most points."""
    place, points = F.col("position"), F.col("points")
    return F.min(
        F.struct(
            arrival.alias("arrival"),
            place.isNull().alias("unplaced"),
            place.alias("position"),
            points.isNull().alias("unscored"),
            (-points).alias("minus_points"),
        )
    )


def result_versions(feed: DataFrame) -> DataFrame:
    """One row per result of a feed table with its ``first`` and ``final`` delivered outcome.

    A result is a (season, round, driver, constructor); rows without one of them are left out.
    """
    arrival = F.unix_micros("file_time")
    return (
        require_keys(feed, _KEY)
        .groupBy(*_KEY)
        .agg(version_by(arrival).alias("first"), version_by(-arrival).alias("final"))
    )


def corrections_impact(results: DataFrame, sprints: DataFrame) -> DataFrame:
    """Each driver's season points and standing as first and as last delivered, and how many results changed."""
    versions = result_versions(results).unionByName(result_versions(sprints))
    same = F.lit(True)
    for field in ("position", "minus_points"):
        same = same & F.col(f"first.{field}").eqNullSafe(F.col(f"final.{field}"))
    measures = []
    for version in ("first", "final"):
        total = F.round(sum_points(-F.col(f"{version}.minus_points")), 4)
        measures += [
            total.alias(f"{version}_points"),
            F.count_if(F.col(f"{version}.position") == 1).alias(f"{version}_wins"),
        ]
    seasons = versions.groupBy("season", F.col("driverId").alias("driver_id")).agg(
        *measures, F.count_if(~same).alias("results_changed")
    )
    for version in ("first", "final"):
        order = [f"{version}_points", f"{version}_wins"]
        seasons = rank_within(seasons, ["season"], order, f"{version}_standing", null_groups=False)
    return seasons.select(
        "season",
        "driver_id",
        "first_points",
        "final_points",
        "first_standing",
        "final_standing",
        "results_changed",
    )
