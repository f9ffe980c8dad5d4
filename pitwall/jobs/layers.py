"""The bronze, silver and gold layers over the stored feed tables, built lazily.

``Layers`` wires the plan functions together without writing anything: each
property is a DataFrame whose plan reaches back to the Parquet feed tables,
so a report that needs two columns of the fact reads two columns.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.plans import gold, silver, standings
from pitwall.sources.tables import FeedTables


class Layers:
    """All layers derived from the feed tables below ``tables_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        load_time: datetime | None = None,
        on_duplicate: str = "keep",
    ):
        self.spark = spark
        self.feeds = FeedTables(spark, tables_dir, load_time)
        self.on_duplicate = on_duplicate

    def bronze(self, feed: str) -> DataFrame:
        return self.feeds.bronze(feed)

    def silver(self, feed: str) -> DataFrame:
        if feed in ("results", "sprints"):
            return silver.SILVER_BUILDERS[feed](self.bronze(feed), silver.FEW_COLUMNS)
        return silver.SILVER_BUILDERS[feed](self.bronze(feed))

    @cached_property
    def lookup(self) -> DataFrame:
        return gold.ref_nationality_region(self.feeds.lookup())

    @cached_property
    def dim_races(self) -> DataFrame:
        return gold.dim_races(self.silver("races"), self.silver("circuits"))

    @cached_property
    def dim_drivers(self) -> DataFrame:
        return gold.dim_drivers(self.silver("drivers"), self.lookup, self.on_duplicate)

    @cached_property
    def dim_constructors(self) -> DataFrame:
        return gold.dim_constructors(
            self.silver("constructors"), self.lookup, self.on_duplicate
        )

    @cached_property
    def fact(self) -> DataFrame:
        return gold.fact_results(self.silver("results"), self.silver("sprints"))

    @cached_property
    def wins(self) -> DataFrame:
        """The fact's wins. A result's best place counts, so rows with another place can't change them."""
        won = [self.bronze(feed).where(F.col("position") == 1) for feed in ("results", "sprints")]
        return gold.fact_results(
            silver.silver_results(won[0], silver.FEW_COLUMNS), silver.silver_sprints(won[1], silver.FEW_COLUMNS)
        )

    @cached_property
    def whole_fact(self) -> DataFrame:
        """The same fact, for readers of all its columns; each season lies in few tasks."""
        return gold.fact_results(
            silver.silver_results(silver.by_season(self.bronze("results")), silver.WITHOUT_LINEAGE),
            silver.silver_sprints(silver.by_season(self.bronze("sprints")), silver.WITHOUT_LINEAGE),
        )

    @cached_property
    def driver_standings(self) -> DataFrame:
        return standings.driver_standings(self.fact, self.dim_drivers)

    @cached_property
    def constructor_standings(self) -> DataFrame:
        return standings.constructor_standings(self.fact, self.dim_constructors)


class CatalogLayers:
    """The same layers read from the tables and views a refresh wrote.

    Reports take their inputs from these properties exactly as from
    :class:`Layers`, so a dashboard can run any report over the stored gold
    tables instead of recomputing them from the feeds.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def bronze(self, feed: str) -> DataFrame:
        return self.spark.table(f"bronze.{feed}")

    def silver(self, feed: str) -> DataFrame:
        return self.spark.table(f"silver.{feed}")

    @property
    def lookup(self) -> DataFrame:
        return self.spark.table("gold.ref_nationality_region")

    @property
    def dim_races(self) -> DataFrame:
        return self.spark.table("gold.dim_races")

    @property
    def dim_drivers(self) -> DataFrame:
        return self.spark.table("gold.dim_drivers")

    @property
    def dim_constructors(self) -> DataFrame:
        return self.spark.table("gold.dim_constructors")

    @property
    def fact(self) -> DataFrame:
        return self.spark.table("gold.fact_results").select(gold.FACT_COLUMNS)

    @property
    def driver_standings(self) -> DataFrame:
        return self.spark.table("gold.v_driver_standings")

    @property
    def constructor_standings(self) -> DataFrame:
        return self.spark.table("gold.v_constructor_standings")
