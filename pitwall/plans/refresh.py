"""Full refresh: landing files to bronze, silver and gold tables and two views.

Tables are rebuilt whole, in dependency order, each one read back from its
written upstream table rather than recomputed from the landing files. Every
write replaces its table, so running the refresh again, or after a stop at
any point, ends with the same tables.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pitwall.plans import bronze, gold, silver
from pitwall.plans.quality import split_quarantine
from pitwall.sources import sinks
from pitwall.sources.schemas import FEEDS, LOOKUP

# Standings views: the fact is aggregated per season and entity before it
# meets the dimension (a repeated dimension row multiplies the measures, as
# a join before aggregating would), and the season rank is read from a
# histogram of distinct scores rather than by sorting each season's rows.
_STANDINGS_VIEW = """
WITH measures AS (
  SELECT season, {key}, count(1) AS race_starts,
         CAST(sum(CAST(CAST(points AS DOUBLE) AS DECIMAL(28, 12))) AS DOUBLE) AS total_points,
         count_if(is_win) AS number_of_wins,
         count_if(is_podium) AS number_of_podiums
  FROM gold.fact_results
  GROUP BY season, {key}
), copies AS (
  SELECT {key}, {name}, nationality, count(1) AS copies
  FROM gold.{dim}
  GROUP BY {key}, {name}, nationality
), summary AS (
  SELECT m.season, c.{key}, c.{name}, c.nationality,
         m.race_starts * c.copies AS race_starts,
         m.total_points * c.copies AS total_points,
         m.number_of_wins * c.copies AS number_of_wins,
         m.number_of_podiums * c.copies AS number_of_podiums
  FROM measures m JOIN copies c ON m.{key} = c.{key}
), scores AS (
  SELECT season, total_points, number_of_wins, count(1) AS holders
  FROM summary
  GROUP BY season, total_points, number_of_wins
), ranks AS (
  SELECT season, total_points AS r_points, number_of_wins AS r_wins,
         CAST(coalesce(sum(holders) OVER (
             PARTITION BY season
             ORDER BY total_points DESC NULLS LAST, number_of_wins DESC NULLS LAST
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + 1 AS INT) AS standing
  FROM scores
)
SELECT s.season, s.{key}, s.{name}, s.nationality, r.standing, s.race_starts,
       s.total_points, s.number_of_wins, s.number_of_podiums
FROM summary s
JOIN ranks r
  ON s.season = r.season AND s.total_points <=> r.r_points AND s.number_of_wins <=> r.r_wins
"""

DRIVER_STANDINGS_VIEW = _STANDINGS_VIEW.format(key="driver_id", name="driver_name", dim="dim_drivers")
CONSTRUCTOR_STANDINGS_VIEW = _STANDINGS_VIEW.format(
    key="constructor_id", name="constructor_name", dim="dim_constructors"
)

BRONZE_TABLES = {feed: f"bronze.{feed}" for feed in FEEDS}
SILVER_TABLES = {feed: f"silver.{feed}" for feed in FEEDS}
# Dashboards read one season, so the fact has a folder for each.
PARTITIONS = {"gold.fact_results": ["season"]}


def _read(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)


# Tables of one layer are independent of each other; their writes are
# submitted together so that small tables do not leave the cluster idle.
PARALLEL_WRITES = 6


def refresh(
    spark: SparkSession,
    landing_root: str,
    lookup: DataFrame,
    warehouse: str,
    load_time: datetime | None = None,
    fmt: str = "parquet",
) -> list[tuple[str, int]]:
    """Rebuild every table and view; return (table_name, row_count) in build order.

    ``lookup`` is the nationality-to-region table published as
    ``gold.ref_nationality_region``. Layers are built in order (bronze,
    silver, gold, views), each table read back from its written upstream;
    the tables within a layer are written concurrently.
    """
    for namespace in ("bronze", "silver", "gold"):
        sinks.ensure_namespace(spark, namespace, f"{warehouse.rstrip('/')}/{namespace}")
    counts: list[tuple[str, int]] = []

    def write_layer(builds: list[tuple[str, Callable[[], DataFrame]]]) -> None:
        def one(item: tuple[str, Callable[[], DataFrame]]) -> tuple[str, int]:
            name, build = item
            # The silver tables that the fact stacks have each season in few files already.
            return name, sinks.write_overwrite(build(), name, warehouse, fmt, PARTITIONS.get(name, ()), as_they_lie=True)

        with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
            counts.extend(pool.map(one, builds))

    write_layer(
        [
            (BRONZE_TABLES[feed], lambda feed=feed: bronze.read_bronze(spark, landing_root, feed, load_time))
            for feed in FEEDS
        ]
    )
    write_layer(
        [
            (
                SILVER_TABLES[feed],
                lambda feed=feed: silver.SILVER_BUILDERS[feed](silver.laid_out(feed, _read(spark, BRONZE_TABLES[feed]))),
            )
            for feed in FEEDS
        ]
    )
    write_layer(
        [
            (
                "gold.ref_nationality_region",
                lambda: gold.ref_nationality_region(lookup.select(*LOOKUP.fieldNames())),
            ),
            (
                "gold.dim_races",
                lambda: gold.dim_races(_read(spark, "silver.races"), _read(spark, "silver.circuits")),
            ),
            (
                "gold.fact_results",
                lambda: gold.fact_results(
                    _read(spark, "silver.results"), _read(spark, "silver.sprints")
                ),
            ),
        ]
    )
    ref = _read(spark, "gold.ref_nationality_region")
    write_layer(
        [
            ("gold.dim_drivers", lambda: gold.dim_drivers(_read(spark, "silver.drivers"), ref)),
            (
                "gold.dim_constructors",
                lambda: gold.dim_constructors(_read(spark, "silver.constructors"), ref),
            ),
        ]
    )

    for view, query in (
        ("gold.v_driver_standings", DRIVER_STANDINGS_VIEW),
        ("gold.v_constructor_standings", CONSTRUCTOR_STANDINGS_VIEW),
    ):
        sinks.publish_view(spark, view, query)
    with ThreadPoolExecutor(max_workers=2) as pool:
        counts.extend(
            pool.map(
                lambda v: (v, spark.table(v).count()),
                ["gold.v_driver_standings", "gold.v_constructor_standings"],
            )
        )
    return counts


def write_quarantine(
    spark: SparkSession, bronze_results: DataFrame, warehouse: str, fmt: str = "parquet"
) -> tuple[DataFrame, int]:
    """Write rows lacking a key part to ``quarantine.results``.

    Returns the accepted rows (which go on to silver unchanged) and the
    number of quarantined rows.
    """
    accepted, quarantined = split_quarantine(bronze_results)
    n = sinks.write_overwrite(quarantined, "quarantine.results", warehouse, fmt)
    return accepted, n
