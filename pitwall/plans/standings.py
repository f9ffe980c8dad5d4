"""Season standings for drivers and constructors.

The standings count a start per fact row, sum points, count wins and
podiums, and rank each season by points then wins. The fact is aggregated
per (season, entity) *before* it meets the dimension: the join then sees one
row per season and entity instead of one per race entry. A dimension row is
counted as many times as the entity appears in the dimension, which is what
joining first and aggregating afterwards gives, so a nationality listed twice
in the lookup doubles that entity's measures exactly as a plain join would.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions import season_number, sum_points
from pitwall.operators.ranking import rank_within

DRIVER_COLUMNS = [
    "season",
    "driver_id",
    "driver_name",
    "nationality",
    "standing",
    "race_starts",
    "total_points",
    "number_of_wins",
    "number_of_podiums",
]
CONSTRUCTOR_COLUMNS = [c.replace("driver", "constructor") for c in DRIVER_COLUMNS]


def season_measures(fact: DataFrame, entity_key: str) -> DataFrame:
    """Starts, points, wins and podiums per (season, entity) of the fact."""
    return fact.groupBy("season", entity_key).agg(
        F.count(F.lit(1)).alias("race_starts"),
        sum_points("points").alias("total_points"),
        F.count_if(F.col("is_win")).alias("number_of_wins"),
        F.count_if(F.col("is_podium")).alias("number_of_podiums"),
    )


def _standings(fact: DataFrame, dim: DataFrame, key: str, name: str) -> DataFrame:
    measures = season_measures(fact, key)
    copies = dim.groupBy(key, name, "nationality").agg(F.count(F.lit(1)).alias("_copies"))
    joined = measures.join(copies, key, "inner").select(
        "season",
        key,
        name,
        "nationality",
        (F.col("race_starts") * F.col("_copies")).alias("race_starts"),
        (F.col("total_points") * F.col("_copies")).alias("total_points"),
        (F.col("number_of_wins") * F.col("_copies")).alias("number_of_wins"),
        (F.col("number_of_podiums") * F.col("_copies")).alias("number_of_podiums"),
    )
    # Facts never have a NULL season (it is part of the required key).
    ranked = rank_within(
        joined, ["season"], ["total_points", "number_of_wins"], "standing", null_groups=False
    )
    cols = DRIVER_COLUMNS if key == "driver_id" else CONSTRUCTOR_COLUMNS
    return ranked.select(*cols)


def driver_standings(fact: DataFrame, dim_drivers: DataFrame) -> DataFrame:
    """Per season and driver, summed across teams and sessions, ranked."""
    return _standings(fact, dim_drivers, "driver_id", "driver_name")


def constructor_standings(fact: DataFrame, dim_constructors: DataFrame) -> DataFrame:
    """Per season and team, summed across its drivers and sessions, ranked."""
    return _standings(fact, dim_constructors, "constructor_id", "constructor_name")


def season_facts(fact: DataFrame, season: int) -> DataFrame:
    """The fact rows of one season.

    A season's standings depend only on that season's facts, so filtering
    the fact first gives exactly the season's rows of the full standings,
    with the filter pushed into the fact scan on every branch of the plan.
    """
    return fact.where(F.col("season") == F.lit(season))


def facts_as_of(fact: DataFrame, races: DataFrame, as_of: date) -> DataFrame:
    """Facts of ``as_of``'s season from races dated on or before ``as_of``.

    ``races`` is the calendar as delivered. A race listed with several dates was
    postponed, so its latest date counts; races without a date are left out.
    The calendar is small and
    fixed in size, so the semi-join is broadcast by adaptive execution.
    """
    dated = (
        races.select(
            season_number("season").alias("season"), "round", F.col("date").alias("_date")
        )
        .where(F.col("season") == F.lit(as_of.year))
        .groupBy("season", "round")
        .agg(F.max("_date").alias("_date"))
        .where(F.col("_date") <= F.lit(as_of))
        .select("season", "round")
    )
    return season_facts(fact, as_of.year).join(dated, ["season", "round"], "left_semi")
