"""Drivers' recent form by date, across seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import season_number


def form_by_date(versions: DataFrame, races: DataFrame, days: int = 365) -> DataFrame:
    """Each driver's races, points and wins in the ``days`` up to and including each race day it entered.

    ``versions`` holds each result's counting version, sprints included, which count on the
    day of their race. ``races`` is the calendar: a race listed with several dates was
    postponed, so its latest counts, and races without a date are left out. A driver's
    races are bounded by its career, so its days can be summed in one task.
    """
    calendar = races.select(season_number("season").alias("season"), "round", "date").groupBy("season", "round").agg(F.max("date").alias("race_date"))
    points = F.col("points").cast("double").cast("decimal(28,12)")
    entered = versions.groupBy("driver_id", "season", "round").agg(
        F.coalesce(F.sum(points), F.lit(0)).alias("points"), F.count_if(F.col("position") == 1).alias("wins"))
    entered = entered.join(calendar.where(F.col("race_date").isNotNull()), ["season", "round"])
    recent = Window.partitionBy("driver_id").orderBy(F.unix_date("race_date")).rangeBetween(1 - days, 0)
    return entered.select(
        "driver_id", "season", "round", "race_date", F.count("*").over(recent).alias("races"),
        F.sum("points").over(recent).cast("double").alias("points"), F.sum("wins").over(recent).alias("wins"))
