"""The results fact laid out by season, and its refresh season by season."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.keys import require_keys
from pitwall.plans import gold, silver
from pitwall.sources import sinks
from pitwall.sources.tables import bronze_from_table

_KEY = ["season", "round", "driverId", "constructorId"]


def _fact(results: DataFrame, sprints: DataFrame) -> DataFrame:
    """The fact of two feed tables, with each season in few tasks."""
    return gold.fact_results(
        silver.silver_results(silver.by_season(bronze_from_table(results, "results")), silver.WITHOUT_LINEAGE),
        silver.silver_sprints(silver.by_season(bronze_from_table(sprints, "sprints")), silver.WITHOUT_LINEAGE),
    )


def write_fact_by_season(results: DataFrame, sprints: DataFrame, name: str, warehouse: str) -> int:
    """Write the fact of the feed tables as table ``name``, a folder per season; return its row count."""
    return sinks.write_overwrite(_fact(results, sprints), name, warehouse, partition_by=["season"], as_they_lie=True)


def refresh_seasons(
    spark: SparkSession, results: DataFrame, sprints: DataFrame, name: str, since: datetime
) -> list[int]:
    """Rebuild the seasons of table ``name`` that files arrived after ``since`` touch; return them.

    The feed tables hold all files. Other seasons' data stay as they are. A
    stopped run is completed by running it again with the same ``since``.
    """
    arrived = [require_keys(feed, _KEY).where(F.col("file_time") > since).select("season") for feed in (results, sprints)]
    # Seasons are bounded by the calendar.
    touched = sorted(season for (season,) in arrived[0].union(arrived[1]).distinct().collect())
    if touched:
        of_these = F.col("season").isin(touched)
        sinks.replace_partitions(_fact(results.where(of_these), sprints.where(of_these)), name, "season")
    return touched
