"""Chains of teammates between drivers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.keys import require_keys
from pitwall.session import stored


def driver_connections(results: DataFrame, driver: str | None = None) -> DataFrame:
    """The fewest links from ``driver`` to every other, and the driver before each on such a chain.

    Two drivers are linked if they drove for the same team in the same race. Without a
    given driver the one with the most wins is taken, the smallest id among equals.

    The search widens by one link at a time, from drivers to the crews they drove in and
    from those to their other drivers, so it never lists the pairs of a crew. Each step is
    stored: a lost executor repeats only the last one, and Spark, which then knows the
    step's size, can split the drivers of a large crew over several tasks.
    """
    crew = F.struct("season", "round", "constructorId").alias("crew")
    entries = require_keys(results, ["season", "round", "driverId", "constructorId"])
    drove = entries.groupBy(crew, F.col("driverId").alias("driver_id")).agg(F.coalesce(F.max(F.col("position") == 1), F.lit(False)).alias("won"))
    drove = stored(drove, "crews")
    drivers = drove.groupBy("driver_id").agg(F.count_if("won").alias("wins"))
    if driver is None:
        first = drivers.orderBy(F.desc("wins"), "driver_id").first()
        driver = first.driver_id if first else ""

    start = drivers.where(F.col("driver_id") == driver).select("driver_id", F.lit(0).alias("steps"), F.lit(None).cast("string").alias("via"))
    reached = [stored(start, "reached")]
    while not reached[-1].isEmpty():
        crews = drove.join(reached[-1], "driver_id").groupBy("crew").agg(F.min("driver_id").alias("via"))
        mates = drove.join(stored(crews, "crews"), "crew").groupBy("driver_id").agg(F.min("via").alias("via"))
        for known in reached[-2:]:  # teammates are at most one link nearer to the start than each other
            mates = mates.join(known, "driver_id", "left_anti")
        reached.append(stored(mates.select("driver_id", F.lit(len(reached)).alias("steps"), "via"), "reached"))
    return drivers.select("driver_id").join(reduce(DataFrame.union, reached), "driver_id", "left")
