"""Results as the landing files delivered them: which version counts, and since when.

A result is a (season, round, driver, team) of a race or a sprint. Files deliver it once or
more often, with corrections; its latest version counts. Measures over results can be kept
current by signed changes: a new version adds its own measures and takes back the old ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.keys import require_keys
from pitwall.operators.ranking import rank_within
from pitwall.plans.corrections import version_by
from pitwall.session import stored
from pitwall.sources import sinks

RESULT = ["session_type", "season", "round", "driver_id", "constructor_id"]
#: What standings add up for each result. ``scored`` tells results without points from those with 0.
MEASURES = ["race_starts", "scored", "total_points", "number_of_wins", "number_of_podiums"]
STANDINGS = [name for name in MEASURES if name != "scored"]
PREVIOUS = dict(zip(STANDINGS, ["previous_starts", "previous_points", "previous_wins", "previous_podiums"]))


def version_columns() -> list[Column]:
    """Arrival, place and points of the column ``version``."""
    return [(-F.col("version.arrival")).alias("arrival"), F.col("version.position").alias("position"), (-F.col("version.minus_points")).alias("points")]


def latest_versions(results: DataFrame, sprints: DataFrame, *since: Column) -> DataFrame:
    """The version that counts of every result, with its ``arrival`` (microseconds), ``position`` and ``points``.

    That is the one of the latest file; of several in one file the best place, then the
    most points. Rows without a full key are left out. ``since``, if given, are further
    columns to keep one version for each value of.
    """
    found = []
    for feed, session in ((results, "RACE"), (sprints, "SPRINT")):
        rows = require_keys(feed, ["season", "round", "driverId", "constructorId"])
        key = [F.lit(session).alias("session_type"), "season", "round", F.col("driverId").alias("driver_id"), F.col("constructorId").alias("constructor_id")]
        found.append(rows.groupBy(*key, *since).agg(version_by(-F.unix_micros("file_time")).alias("version")))
    return reduce(DataFrame.unionByName, found).select("*", *version_columns()).drop("version")


def with_measures(versions: DataFrame) -> DataFrame:
    """Add what each result counts for in the standings; points as exact decimals."""
    place, points = F.col("position"), F.col("points").cast("double").cast("decimal(28,12)")
    values = [F.lit(1), points.isNotNull().cast("int"), F.coalesce(points, F.lit(0)), F.coalesce(place == 1, F.lit(False)).cast("int"), F.coalesce(place.between(1, 3), F.lit(False)).cast("int")]
    return versions.withColumns({name: value if name == "total_points" else value.cast("long") for name, value in zip(MEASURES, values)})


def shown(measure: str) -> Column:
    """A summed measure as the standings show it: points rounded, and none without any scored result."""
    if measure == "total_points":
        return F.when(F.col("scored") > 0, F.round(F.col(measure).cast("double"), 4)).alias(measure)
    return F.col(measure)


def standings_as_known_on(results: DataFrame, sprints: DataFrame, days: Sequence[date]) -> DataFrame:
    """Every season's driver standings by the files that had arrived by the end of each of ``days`` (UTC).

    Each result's versions are reduced to one for each day that changed it. The changes
    are added up by driver, so that a day costs no pass over the results of its own.
    """
    days = sorted(set(days))
    ends = [datetime.combine(day + timedelta(days=1), time(), timezone.utc) for day in days]
    passed = F.filter(F.array(*[F.lit(int(end.timestamp()) * 1_000_000) for end in ends]), lambda end: end <= F.unix_micros("file_time"))
    versions = with_measures(latest_versions(results, sprints, F.size(passed).alias("day"))).where(F.col("day") < len(days))

    before = Window.partitionBy(*RESULT).orderBy("day")
    changes = versions.select("season", "driver_id", "day", *[(F.col(m) - F.coalesce(F.lag(m).over(before), F.lit(0))).alias(m) for m in MEASURES])
    changes = changes.groupBy("season", "driver_id", "day").agg(*[F.sum(m).alias(m) for m in MEASURES])

    of_driver = Window.partitionBy("season", "driver_id").orderBy("day")
    until = F.coalesce(F.lead("day").over(of_driver), F.lit(len(days))) - 1
    totals = changes.select("season", "driver_id", F.sequence("day", until).alias("days"), *[F.sum(m).over(of_driver).alias(m) for m in MEASURES])
    as_of = F.get(F.array(*[F.lit(day) for day in days]), F.col("day")).alias("as_of")
    known = totals.withColumn("day", F.explode("days")).select(as_of, "season", "driver_id", *[shown(m) for m in STANDINGS])
    ranked = rank_within(stored(known, "standings"), ["as_of", "season"], ["total_points", "number_of_wins"], "standing", null_groups=False)
    return ranked.select("as_of", "season", "driver_id", "standing", *STANDINGS)


def season_totals(versions: DataFrame) -> DataFrame:
    """Standings measures of every season and driver over the counting versions of results."""
    sums = with_measures(versions).groupBy("season", "driver_id").agg(*[F.sum(m).alias(m) for m in MEASURES])
    return sums.select("season", "driver_id", *[shown(m) for m in STANDINGS])


def store_standings(results: DataFrame, sprints: DataFrame, standings: str, versions: str, warehouse: str) -> None:
    """Write table ``standings`` anew, and with it ``versions``: the version that counts of every result."""
    found = latest_versions(results, sprints)
    sinks.write_overwrite(found, versions, warehouse, partition_by=["season"])
    totals = season_totals(found.sparkSession.table(versions))
    sinks.write_overwrite(totals, standings, warehouse, partition_by=["season"])


def take_in(results: DataFrame, sprints: DataFrame, standings: str, versions: str) -> DataFrame:
    """Bring the stored standings up to date from newly arrived files alone.

    Returns the standings rows that are new or changed, with their measures before. Earlier
    files aren't read: of each result the stored version and the arrived ones are compared,
    so a file taken in twice, or late, changes nothing that a later file has put right. Only
    the seasons that the new files touch are read and written. Both tables are written from
    stored copies; a run that stopped anywhere is completed by running it again.
    """
    spark = results.sparkSession
    arrived = stored(latest_versions(results, sprints), "arrived")
    touched = F.col("season").isin([season for (season,) in arrived.select("season").distinct().collect()])  # bounded by the calendar
    known = spark.table(versions).where(touched).select(arrived.columns)
    merged = known.unionByName(arrived).groupBy(*RESULT).agg(version_by(-F.col("arrival")).alias("version"))
    merged = stored(merged.select(*RESULT, *version_columns()), "versions")
    before = spark.table(standings).where(touched).withColumnsRenamed(PREVIOUS)
    totals = stored(season_totals(merged), "standings")
    same = reduce(Column.__and__, [F.col(new).eqNullSafe(F.col(old)) for new, old in PREVIOUS.items()])
    changed = stored(totals.join(before, ["season", "driver_id"], "left").where(~same), "changes")
    sinks.replace_partitions(merged.hint("rebalance", "season"), versions, "season")
    sinks.replace_partitions(totals.hint("rebalance", "season"), standings, "season")
    return changed.select("season", "driver_id", *PREVIOUS, *PREVIOUS.values())
