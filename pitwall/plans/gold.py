"""Gold layer: the nationality lookup, three dimensions and the results fact.

Dimensions keep natural keys and no history. The lookup join keeps repeated
lookup keys by default, so an entity whose nationality is listed twice gets
two dimension rows; ``on_duplicate="resolve"`` reduces the lookup to one row
per key first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions import flag_podium, flag_points, flag_win
from pitwall.operators.joins import join_lookup, join_parent

FACT_COLUMNS = [
    "constructor_id",
    "driver_id",
    "grid_position",
    "completed_laps",
    "car_number",
    "points",
    "finish_position",
    "finish_position_text",
    "round",
    "season",
    "status",
    "session_type",
    "is_win",
    "is_podium",
    "has_points",
]


def ref_nationality_region(lookup: DataFrame) -> DataFrame:
    """The lookup as given: repeated rows and keys kept, text unchanged."""
    return lookup.select("nationality", "region")


def dim_races(races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Each silver race with its circuit's name, locality and country.

    Races whose circuit is NULL or unknown are dropped (inner join).
    """
    parent = circuits.select("circuit_id", "circuit_name", "locality", "country_name")
    return join_parent(races, parent, "circuit_id").select(
        "season", "round", "race_name", "date", "circuit_name", "locality", "country_name"
    )


def dim_drivers(drivers: DataFrame, lookup: DataFrame, on_duplicate: str = "keep") -> DataFrame:
    """Each silver driver with the region of its nationality (NULL if unmatched)."""
    base = drivers.select("driver_id", "driver_name", "date_of_birth", "nationality")
    regions = lookup.select("nationality", F.col("region").alias("nationality_region"))
    return join_lookup(base, regions, "nationality", on_duplicate).select(
        "driver_id", "driver_name", "date_of_birth", "nationality", "nationality_region"
    )


def dim_constructors(
    constructors: DataFrame, lookup: DataFrame, on_duplicate: str = "keep"
) -> DataFrame:
    """Each silver constructor with the region of its nationality (NULL if unmatched)."""
    base = constructors.select("constructor_id", "constructor_name", "nationality")
    regions = lookup.select("nationality", "region")
    return join_lookup(base, regions, "nationality", on_duplicate).select(
        "constructor_id", "constructor_name", "nationality", "region"
    )


def fact_results(results: DataFrame, sprints: DataFrame) -> DataFrame:
    """Silver results and sprints stacked by name, tagged and flagged.

    Race name, race date and lineage are dropped; sprints get a NULL status.
    Stacking is a plain union: no shuffle, and the key stays unique because
    the session type is part of it.
    """
    drop = ["race_name", "race_date", "ingestion_timestamp", "source_file"]
    races = results.drop(*drop).withColumn("session_type", F.lit("RACE"))
    sprint = sprints.drop(*drop).withColumn("session_type", F.lit("SPRINT"))
    stacked = races.unionByName(sprint, allowMissingColumns=True)
    return stacked.withColumns(
        {
            "is_win": flag_win("finish_position"),
            "is_podium": flag_podium("finish_position"),
            "has_points": flag_points("points"),
        }
    ).select(*FACT_COLUMNS)
