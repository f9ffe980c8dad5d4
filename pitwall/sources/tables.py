"""The stored feed tables: one Parquet table per feed under a root folder.

A feed table holds exactly what a landing file delivers, plus how it arrived:
``results`` and ``sprints`` carry the landing ``file_name`` and its
``file_time``, and ``constructors`` carries unparseable landing lines in
``bad_line``. Reading them as Parquet lets Spark prune columns and push
filters into the scan, which is why every downstream job starts here rather
than re-parsing text files.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.sources import schemas

TABLES = [
    "circuits",
    "races",
    "nationality_regions",
    "constructors",
    "drivers",
    "results",
    "sprints",
]

# Landing file (or folder) of each single-file feed, relative to the landing root.
LANDING_FILES = {
    "circuits": "circuits.csv",
    "races": "races.csv",
    "constructors": "constructors.json",
    "drivers": "drivers.json",
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the stored table ``name`` below ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def landing_path_of(feed: str) -> Column:
    """Path of each row's landing file, relative to the landing root."""
    if feed in ("results", "sprints"):
        return F.col("file_name")
    return F.lit(LANDING_FILES[feed])


def feed_rows(table: DataFrame, feed: str) -> DataFrame:
    """Project a stored feed table onto the feed's declared layout.

    Columns come out in declared order and type. ``constructors``' bad lines
    become the ``_corrupt_record`` a permissive reader would give; strictly
    read ``drivers`` has an always-NULL ``_corrupt_record``.
    """
    return table.select(*_feed_exprs(feed))


def bronze_from_table(
    table: DataFrame,
    feed: str,
    load_time: datetime | None = None,
    source_prefix: str = "",
) -> DataFrame:
    """A bronze view of a stored feed table: the feed's fields plus lineage.

    ``source_file`` is the row's landing path (``source_prefix`` + relative
    path) and ``ingestion_timestamp`` one instant for the whole load.
    """
    lineage = [
        (F.lit(load_time).cast("timestamp") if load_time else F.current_timestamp()).alias(
            "ingestion_timestamp"
        ),
        F.concat(F.lit(source_prefix), landing_path_of(feed)).alias("source_file"),
    ]
    return table.select(*_feed_exprs(feed), *lineage)


def _feed_exprs(feed: str) -> list[Column]:
    exprs = []
    for field in schemas.FEED_SCHEMAS[feed].fields:
        if field.name == "_corrupt_record":
            src = F.col("bad_line") if feed == "constructors" else F.lit(None)
        else:
            src = F.col(field.name)
        exprs.append(src.cast(field.dataType).alias(field.name))
    return exprs


class FeedTables:
    """The stored feed tables below one root, read lazily on demand."""

    def __init__(self, spark: SparkSession, root: str, load_time: datetime | None = None):
        self.spark = spark
        self.root = root
        self.load_time = load_time

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def bronze(self, feed: str) -> DataFrame:
        return bronze_from_table(self.table(feed), feed, self.load_time)

    def lookup(self) -> DataFrame:
        return self.table("nationality_regions").select(
            *[F.col(f.name).cast(f.dataType) for f in schemas.LOOKUP.fields]
        )
