"""Data-quality audits, returned as DataFrames instead of printed previews.

Every audit is an aggregate over the feeds, so it runs distributed and its
result is small; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions import key_text
from pitwall.operators.joins import orphans
from pitwall.operators.keys import audit_keys as keyed_audit
from pitwall.operators.keys import distinct_rows, null_key_condition, row_digest
from pitwall.sources.schemas import FEED_KEYS, feed_columns


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def rows_per_season(results: DataFrame, sprints: DataFrame) -> DataFrame:
    """Loaded rows per feed and season, NULL season first, as a load check."""
    frames = [
        df.groupBy("season").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(feed).alias("feed"), "season", "rows"
        )
        for feed, df in (("results", results), ("sprints", sprints))
    ]
    return _union(frames).orderBy("feed", F.col("season").asc_nulls_first())


def audit_keys(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """NULL and repeated business keys of each bronze feed, with row counts."""
    frames = []
    for feed, df in bronze.items():
        keys = FEED_KEYS[feed]
        frames.append(
            keyed_audit(df, keys).select(
                F.lit(feed).alias("feed"),
                key_text(*keys).alias("key_text"),
                "rows",
                "has_null",
            )
        )
    return _union(frames)


def audit_orphans(
    races: DataFrame,
    circuits: DataFrame,
    fact: DataFrame,
    dim_drivers: DataFrame,
    dim_constructors: DataFrame,
) -> DataFrame:
    """Child keys without a parent, which the inner joins of the model drop."""
    checks = [
        ("race_circuit", orphans(races, circuits, "circuit_id")),
        ("fact_driver", orphans(fact, dim_drivers, "driver_id")),
        ("fact_constructor", orphans(fact, dim_constructors, "constructor_id")),
    ]
    return _union(
        [df.select(F.lit(name).alias("check_name"), "orphan_key", "rows") for name, df in checks]
    )


def exact_duplicate_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and repeated rows of each table, over all columns."""
    frames = []
    for name, df in tables.items():
        # Digests are a fraction of the rows to keep in memory and to shuffle.
        groups = distinct_rows(df.select(row_digest(df).alias("_row")), count_as="_n")
        frames.append(
            groups.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
            ).select(
                F.lit(name).alias("table_name"),
                "rows",
                "distinct_rows",
                (F.col("rows") - F.col("distinct_rows")).alias("repeated"),
            )
        )
    return _union(frames)


# Feeds whose silver table drops rows with a NULL key part.
KEY_REQUIRED = {"circuits", "results", "sprints"}


def cleaning_removed_counts(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Rows each silver table's key filter and deduplication removed.

    The silver row count is the number of distinct keys left after the key
    filter, so the survivors need not be computed to count them.
    """
    frames = []
    for feed, df in bronze.items():
        keys = FEED_KEYS[feed]
        per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        kept = ~null_key_condition(keys) if feed in KEY_REQUIRED else F.lit(True)
        frames.append(
            per_key.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows_before"),
                F.count_if(kept).alias("rows_after"),
            ).select(
                F.lit(feed).alias("feed"),
                "rows_before",
                "rows_after",
                (F.col("rows_before") - F.col("rows_after")).alias("removed"),
            )
        )
    return _union(frames)


def feed_quality_summary(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Per feed: rows, corrupt lines, rows with a NULL key part, surplus key rows."""
    frames = []
    for feed, df in bronze.items():
        keys = FEED_KEYS[feed]
        corrupt = (
            F.col("_corrupt_record").isNotNull() if "_corrupt_record" in df.columns else F.lit(False)
        )
        per_key = df.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("_n"),
            F.count_if(corrupt).alias("_corrupt"),
        )
        has_null = null_key_condition(keys)
        frames.append(
            per_key.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
                F.coalesce(F.sum("_corrupt"), F.lit(0)).cast("bigint").alias("corrupt_rows"),
                F.coalesce(F.sum(F.when(has_null, F.col("_n"))), F.lit(0))
                .cast("bigint")
                .alias("null_key_rows"),
                F.coalesce(F.sum(F.when(~has_null, F.col("_n") - 1)), F.lit(0))
                .cast("bigint")
                .alias("extra_key_rows"),
            ).select(F.lit(feed).alias("feed"), "*")
        )
    return _union(frames)


def lookup_key_conflicts(lookup: DataFrame) -> DataFrame:
    """Nationalities listed more than once in the lookup."""
    return (
        lookup.groupBy("nationality")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("region").alias("regions"),
        )
        .where(F.col("rows") > 1)
        .withColumn("conflicting", F.col("regions") > 1)
    )


def unmatched_nationalities(
    drivers: DataFrame, constructors: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Driver and constructor nationalities with no exactly equal lookup key."""
    keys = lookup.select(F.col("nationality").alias("_key")).distinct()
    frames = []
    for source, df in (("driver", drivers), ("constructor", constructors)):
        per_value = df.groupBy("nationality").agg(F.count(F.lit(1)).alias("entities"))
        unmatched = per_value.join(keys, per_value["nationality"] == keys["_key"], "left_anti")
        frames.append(unmatched.select(F.lit(source).alias("source"), "nationality", "entities"))
    return _union(frames)


def conflicting_driver_records(bronze_drivers: DataFrame) -> DataFrame:
    """Driver ids delivered more than once with different details."""
    fields = [c for c in feed_columns("drivers") if c != "_corrupt_record"]
    versions = (
        bronze_drivers.where(F.col("driverId").isNotNull())
        .groupBy(*fields)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        versions.groupBy(F.col("driverId").alias("driver_id"))
        .agg(
            F.sum("_n").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
            F.count_distinct("nationality").alias("nationalities"),
        )
        .where(F.col("versions") > 1)
    )


def result_revisions(results: DataFrame) -> DataFrame:
    """Result keys whose (points, position, status) differ across rows or files."""
    key = ["season", "round", "driverId", "constructorId"]
    # A result comes in few files and versions. Sets of them spare the copies of every row that
    # two distinct counts need. Adding 0 makes -0.0, which equals 0.0, the same value.
    outcome = F.struct((F.col("points") + F.lit(0).cast("float")).alias("points"), "position", "status")
    revised = (
        results.where(~null_key_condition(key))
        .groupBy(*key)
        .agg(
            F.size(F.collect_set("file_name")).cast("bigint").alias("files"),
            F.size(F.collect_set(outcome)).cast("bigint").alias("versions"),
            F.min("file_time").alias("first_arrival"),
            F.max("file_time").alias("last_arrival"),
        )
        .where(F.col("versions") > 1)
    )
    return revised.select(
        "season",
        "round",
        F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"),
        "files",
        "versions",
        "first_arrival",
        "last_arrival",
    )


# A file landing more than this long after its race's first file is late.
LATE_AFTER_HOURS = 168


def late_arrivals(results: DataFrame) -> DataFrame:
    """Result files that landed more than a week after their race's first file."""
    raced = results.where(F.col("season").isNotNull() & F.col("round").isNotNull())
    per_file = raced.groupBy("file_name", "season", "round").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("file_time").alias("_file_time"),
    )
    first = per_file.groupBy("season", "round").agg(F.min("_file_time").alias("_first"))
    seconds = F.unix_seconds(F.col("_file_time")) - F.unix_seconds(F.col("_first"))
    return (
        per_file.join(first, ["season", "round"])
        .where(seconds > LATE_AFTER_HOURS * 3600)
        .select(
            "file_name",
            "season",
            "round",
            "rows",
            F.floor(seconds / 3600).cast("bigint").alias("delay_hours"),
        )
    )


QUARANTINE_KEY = ["season", "round", "driverId", "constructorId"]


def quarantine_reason() -> F.Column:
    """Names of the NULL key parts, in key order, joined by ','; NULL if none."""
    parts = [F.when(F.col(k).isNull(), F.lit(k)) for k in QUARANTINE_KEY]
    text = F.concat_ws(",", *parts)
    return F.when(text != "", text)


def split_quarantine(bronze_results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined): quarantined rows lack a key part and carry a reason."""
    tagged = bronze_results.withColumn("reason", quarantine_reason())
    accepted = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull())
    return accepted, quarantined
