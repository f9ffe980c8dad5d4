"""Jobs for the silver and gold tables and the standings views.

Each job takes a Spark session and the folder holding the feed tables, writes
one table or publishes one view in the session's catalog, and returns it. The
full refresh in :mod:`pitwall.jobs.ingest` writes them all.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timezone
from zlib import crc32

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pitwall.jobs.layers import Layers
from pitwall.plans import cube, deliveries, nationalities, orphans, seasons, standings
from pitwall.plans.gold import FACT_COLUMNS
from pitwall.plans.refresh import CONSTRUCTOR_STANDINGS_VIEW, DRIVER_STANDINGS_VIEW, PARTITIONS
from pitwall.plans.silver import SILVER_BUILDERS, laid_out
from pitwall.session import hadoop_fs, state_of, stored, tables_root, warehouse_root
from pitwall.sources import sinks
from pitwall.sources.tables import FeedTables, bronze_from_table

# The season a dashboard opens on when none is chosen.
DEFAULT_SEASON = 2024
# The date a historical standings page opens on when none is chosen.
DEFAULT_AS_OF = date(2024, 7, 1)
# Landing files that arrived later than this are new to the fact by season.
DEFAULT_SINCE = datetime(2026, 7, 1, tzinfo=timezone.utc)


def _table(df: DataFrame, name: str, partition_by: Sequence[str] = (), as_they_lie: bool = False) -> DataFrame:
    """Write ``df`` as table ``name``, replacing it, and return the table."""
    spark = df.sparkSession
    sinks.write_overwrite(df, name, tables_root(spark), partition_by=partition_by, as_they_lie=as_they_lie)
    return spark.table(name).select(df.columns)


def _silver_table(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    """Write ``silver.<feed>``; its property ``rows_removed`` tells how many bronze rows cleaning left out."""
    loaded = Observation(f"bronze_{feed}")
    tables = FeedTables(spark, tables_dir)
    bronze = bronze_from_table(tables.table(feed), feed, source_prefix=f"{tables_dir.rstrip('/')}/")
    bronze = laid_out(feed, bronze).observe(loaded, F.count(F.lit(1)).alias("rows"))
    kept = sinks.write_overwrite(SILVER_BUILDERS[feed](bronze), f"silver.{feed}", tables_root(spark))
    spark.sql(f"ALTER TABLE silver.{feed} SET TBLPROPERTIES ('rows_removed' = '{loaded.get['rows'] - kept}')")
    return spark.table(f"silver.{feed}")


def silver_circuits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Circuits cleaned: renamed, id required, one row per id, names title-cased."""
    return _silver_table(spark, tables_dir, "circuits")


def silver_races(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Races cleaned: one row per (season, round), race names title-cased."""
    return _silver_table(spark, tables_dir, "races")


def silver_constructors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constructors cleaned: one row per id, nationality title-cased."""
    return _silver_table(spark, tables_dir, "constructors")


def silver_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivers cleaned: display name built, one row per id."""
    return _silver_table(spark, tables_dir, "drivers")


def silver_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results cleaned: NULL key parts removed, one row per result key."""
    return _silver_table(spark, tables_dir, "results")


def silver_sprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sprints cleaned like results, without status."""
    return _silver_table(spark, tables_dir, "sprints")


def ref_nationality_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nationality-to-region lookup as given."""
    return _table(Layers(spark, tables_dir).lookup, "gold.ref_nationality_region")


def dim_races(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Races with their circuit's name, locality and country."""
    return _table(Layers(spark, tables_dir).dim_races, "gold.dim_races")


def dim_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivers with the region of their nationality."""
    return _table(Layers(spark, tables_dir).dim_drivers, "gold.dim_drivers")


def dim_constructors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constructors with the region of their nationality."""
    return _table(Layers(spark, tables_dir).dim_constructors, "gold.dim_constructors")


def fact_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Race and sprint entries stacked, tagged and flagged, with a folder for each season."""
    state = _state_of_results(spark, tables_dir)
    fact = _table(Layers(spark, tables_dir).whole_fact, "gold.fact_results", PARTITIONS["gold.fact_results"], as_they_lie=True)
    spark.sql(f"ALTER TABLE gold.fact_results SET TBLPROPERTIES ('built_from' = '{state}')")
    return fact


def _state_of_results(spark: SparkSession, tables_dir: str) -> str:
    return state_of(spark, *[f"{tables_dir.rstrip('/')}/{feed}.parquet" for feed in ("results", "sprints")]).replace("'", " ")


def _current_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored fact; it is built only if the results changed since, or are others."""
    if spark.catalog.tableExists("gold.fact_results"):
        built = spark.sql("SHOW TBLPROPERTIES gold.fact_results").where("key = 'built_from'").first()
        if built and built["value"] == _state_of_results(spark, tables_dir):
            return spark.table("gold.fact_results").select(FACT_COLUMNS)
    return fact_results(spark, tables_dir)


def default_nationality_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A nationality-to-region lookup with unique keys for every driver and team."""
    feeds = FeedTables(spark, tables_dir)
    lookup = nationalities.unique_lookup(feeds.lookup(), feeds.table("drivers"), feeds.table("constructors"))
    return _table(lookup, "gold.default_nationality_region")


def orphan_id_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of the fact that the master data lack, and those they stand for.

    Writes the list as ``gold.orphan_ids`` and the fact with repaired ids as
    ``gold.fact_results_repaired``.
    """
    layers = Layers(spark, tables_dir)
    # A copy of its own: another job may replace the stored fact while this one reads it.
    fact = stored(layers.whole_fact, "fact")
    found = orphans.orphan_ids(fact, layers.silver("drivers"), "driver").unionByName(
        orphans.orphan_ids(fact, layers.silver("constructors"), "constructor")
    )
    found = _table(found, "gold.orphan_ids")
    _table(orphans.repair_ids(fact, found), "gold.fact_results_repaired", PARTITIONS["gold.fact_results"])
    return found


def refresh_changed_seasons(
    spark: SparkSession, tables_dir: str, since: datetime = DEFAULT_SINCE
) -> DataFrame:
    """Take files that arrived after ``since`` into the fact by season, rebuilding only their seasons.

    The first run for a folder and ``since`` lays out ``gold.fact_results_by_season``
    from the files up to then. Returns each season's rows and whether it was rebuilt.
    """
    name, start = "gold.fact_results_by_season", f"{tables_dir} {since.isoformat()}"
    feeds = FeedTables(spark, tables_dir)
    results, sprints = feeds.table("results"), feeds.table("sprints")
    known = spark.catalog.tableExists(name) and spark.sql(f"SHOW TBLPROPERTIES {name}").where("key = 'start'").first()
    if not known or known["value"] != start:
        before = F.col("file_time") <= since
        seasons.write_fact_by_season(results.where(before), sprints.where(before), name, tables_root(spark))
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('start' = '{start}')")
    rebuilt = seasons.refresh_seasons(spark, results, sprints, name, since)
    rows = spark.table(name).groupBy("season").agg(F.count(F.lit(1)).alias("fact_rows"))
    return rows.withColumn("rebuilt", F.col("season").isin(rebuilt))


def season_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals for every combination of season, region, team and session."""
    feeds = FeedTables(spark, tables_dir)
    lookup = nationalities.unique_lookup(feeds.lookup(), feeds.table("drivers"), feeds.table("constructors"))
    versions = deliveries.latest_versions(feeds.table("results"), feeds.table("sprints"))
    return _table(cube.season_cube(versions, cube.driver_regions(feeds.table("drivers"), lookup)), "gold.season_cube")


def standings_from_changes(spark: SparkSession, tables_dir: str, since: datetime = DEFAULT_SINCE) -> DataFrame:
    """Store the standings of the files up to ``since``, take in the later ones, and return whose record changed."""
    feeds = FeedTables(spark, tables_dir)
    results, sprints = feeds.table("results"), feeds.table("sprints")
    before, names = F.col("file_time") <= since, ("gold.driver_totals", "gold.result_versions")
    deliveries.store_standings(results.where(before), sprints.where(before), *names, tables_root(spark))
    return deliveries.take_in(results.where(~before), sprints.where(~before), *names)


def driver_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season driver standings, ranked by points then wins, as the view over the gold tables gives them."""
    _current_fact(spark, tables_dir)
    dim_drivers(spark, tables_dir)
    sinks.publish_view(spark, "gold.v_driver_standings", DRIVER_STANDINGS_VIEW)
    return spark.table("gold.v_driver_standings")


def constructor_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season constructor standings, ranked by points then wins, as the view over the gold tables gives them."""
    _current_fact(spark, tables_dir)
    dim_constructors(spark, tables_dir)
    sinks.publish_view(spark, "gold.v_constructor_standings", CONSTRUCTOR_STANDINGS_VIEW)
    return spark.table("gold.v_constructor_standings")


def driver_standings_for_season(
    spark: SparkSession, tables_dir: str, season: int = DEFAULT_SEASON
) -> DataFrame:
    """One season's driver standings, as a dashboard reads them."""
    layers = Layers(spark, tables_dir)
    return standings.driver_standings(
        standings.season_facts(layers.fact, season), layers.dim_drivers
    )


def constructor_standings_for_season(
    spark: SparkSession, tables_dir: str, season: int = DEFAULT_SEASON
) -> DataFrame:
    """One season's constructor standings, as a dashboard reads them."""
    layers = Layers(spark, tables_dir)
    return standings.constructor_standings(
        standings.season_facts(layers.fact, season), layers.dim_constructors
    )


def archived_standings(spark: SparkSession, tables_dir: str, season: int = DEFAULT_SEASON) -> DataFrame:
    """A season's driver standings as first archived; later corrections don't change them.

    Each folder of feed tables has an archive table of its own for a season. It is only
    ever created, never replaced.
    """
    name, root = f"gold.archived_standings_{season}_{crc32(tables_dir.encode()):08x}", warehouse_root(spark)
    if not spark.catalog.tableExists(name):
        fs, complete = hadoop_fs(spark, f"{sinks.table_path(root, name)}/_SUCCESS")
        if fs.exists(complete):  # by a session with another catalog
            sinks.register_table(spark, name, sinks.table_path(root, name))
        else:
            sinks.write_create_only(driver_standings_for_season(spark, tables_dir, season), name, root)
    return spark.table(name)


def standings_as_of_date(
    spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Driver standings of the season in progress on ``as_of``, from races run by then."""
    layers = Layers(spark, tables_dir)
    facts = standings.facts_as_of(layers.fact, layers.bronze("races"), as_of)
    return standings.driver_standings(facts, layers.dim_drivers)
