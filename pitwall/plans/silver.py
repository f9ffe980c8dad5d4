"""Silver layer: conformed names, required keys, one row per business key.

Each function takes its bronze DataFrame (feed fields plus lineage) and
returns the silver DataFrame; nothing is written or collected here.

Which row survives for a repeated key is made deterministic: results and
sprints prefer the best place, then the most points; every feed then orders
by its remaining output columns and finally the source file, NULLs last.
Repeating a load therefore reproduces the same silver table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions import join_name, title_case
from pitwall.operators.keys import dedupe_by_key, require_keys
from pitwall.sources.schemas import LINEAGE

RESULT_KEY = ["season", "round", "driver_id", "constructor_id"]

# What readers of results and sprints take besides the key, as leading columns of the survivor order:
# all but lineage, or, where few columns are read, also place and points, or these and the grid.
WITHOUT_LINEAGE = (-1,)
FEW_COLUMNS = (2, 4, -1)

RESULT_RENAMES = {
    "constructorId": "constructor_id",
    "date": "race_date",
    "driverId": "driver_id",
    "grid": "grid_position",
    "laps": "completed_laps",
    "number": "car_number",
    "points": "points",
    "position": "finish_position",
    "positionText": "finish_position_text",
    "raceName": "race_name",
    "round": "round",
    "season": "season",
    "status": "status",
}


def _lineage():
    return [F.col(c) for c in LINEAGE]


def _ascending(cols):
    return [(c, True) for c in cols]


def silver_circuits(bronze: DataFrame) -> DataFrame:
    """Circuits: renamed, id required, one row per id, name and locality title-cased."""
    df = bronze.select(
        F.col("circuitId").alias("circuit_id"),
        title_case("circuitName").alias("circuit_name"),
        F.col("lat").alias("latitude"),
        F.col("long").alias("longitude"),
        title_case("locality").alias("locality"),
        F.col("country").alias("country_name"),
        *_lineage(),
    )
    df = require_keys(df, ["circuit_id"])
    order = _ascending(
        ["circuit_name", "latitude", "longitude", "locality", "country_name", "source_file"]
    )
    return dedupe_by_key(df, ["circuit_id"], order)


def silver_races(bronze: DataFrame) -> DataFrame:
    """Races: one row per (season, round) as given, NULL parts forming keys too."""
    df = bronze.select(
        F.col("season"),
        F.col("round"),
        F.col("url"),
        title_case("raceName").alias("race_name"),
        F.col("date"),
        F.col("circuitId").alias("circuit_id"),
        *_lineage(),
    )
    order = _ascending(["url", "race_name", "date", "circuit_id", "source_file"])
    return dedupe_by_key(df, ["season", "round"], order)


def silver_constructors(bronze: DataFrame) -> DataFrame:
    """Constructors: id, name, title-cased nationality; one row per id (NULL included)."""
    df = bronze.select(
        F.col("constructorId").alias("constructor_id"),
        F.col("name").alias("constructor_name"),
        title_case("nationality").alias("nationality"),
        *_lineage(),
    )
    order = _ascending(["constructor_name", "nationality", "source_file"])
    return dedupe_by_key(df, ["constructor_id"], order)


def silver_drivers(bronze: DataFrame) -> DataFrame:
    """Drivers: display name built and title-cased; one row per id (NULL included)."""
    df = bronze.select(
        F.col("dateOfBirth").alias("date_of_birth"),
        F.col("driverId").alias("driver_id"),
        F.col("name"),
        title_case("nationality").alias("nationality"),
        *_lineage(),
        title_case(join_name("name.givenName", "name.familyName")).alias("driver_name"),
    )
    order = [
        ("date_of_birth", True),
        (F.col("name.givenName"), True),
        (F.col("name.familyName"), True),
        ("nationality", True),
        ("source_file", True),
    ]
    return dedupe_by_key(df, ["driver_id"], order)


def _silver_entries(bronze: DataFrame, keep_status: bool, read_apart: Sequence[int]) -> DataFrame:
    renames = dict(RESULT_RENAMES)
    if not keep_status:
        renames.pop("status")
    df = bronze.select(
        *[
            title_case(src).alias(dst) if dst == "race_name" else F.col(src).alias(dst)
            for src, dst in renames.items()
        ],
        *_lineage(),
    )
    df = require_keys(df, RESULT_KEY)
    rest = [
        "race_date",
        "grid_position",
        "completed_laps",
        "car_number",
        "finish_position_text",
        "race_name",
    ] + (["status"] if keep_status else [])
    order = [("finish_position", True), ("points", False)] + _ascending(rest + ["source_file"])
    return dedupe_by_key(df, RESULT_KEY, order, read_apart)


def by_season(bronze: DataFrame) -> DataFrame:
    """Rows of results or sprints dealt out by ranges of seasons, and of drivers within one.

    All rows of a key lie together, so that choosing its survivor moves none, and a table with a
    folder for each season can be written as they lie. A result's deliveries are too few to
    burden a task; where one key may hold a large share of the rows, leave this out. The page
    address, which no cleaned result has, stays behind.
    """
    return bronze.drop("url").repartitionByRange("season", "driverId", "round")


def laid_out(feed: str, bronze: DataFrame) -> DataFrame:
    """A feed's rows as they should lie where all columns of its silver table are stored.

    Results and sprints are dealt out by season first. Choosing one row per key before that would
    sort whole splits of the bronze table, which are written to disk where they outgrow a task's
    memory, and would remove few rows.
    """
    return by_season(bronze) if feed in ("results", "sprints") else bronze


def silver_results(bronze: DataFrame, read_apart: Sequence[int] = ()) -> DataFrame:
    """Results: renamed, NULL key parts removed, one row per
    (season, round, driver, constructor), race names title-cased."""
    return _silver_entries(bronze, keep_status=True, read_apart=read_apart)


def silver_sprints(bronze: DataFrame, read_apart: Sequence[int] = ()) -> DataFrame:
    """Sprints: cleaned like results, without the status column."""
    return _silver_entries(bronze, keep_status=False, read_apart=read_apart)


SILVER_BUILDERS = {
    "circuits": silver_circuits,
    "races": silver_races,
    "constructors": silver_constructors,
    "drivers": silver_drivers,
    "results": silver_results,
    "sprints": silver_sprints,
}
