"""Repair of driver and team ids that the master data spells differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.operators.keys import dedupe_by_key
from pitwall.plans.gold import FACT_COLUMNS
from pitwall.plans.silver import RESULT_KEY


def _folded(id_: str) -> Column:
    return F.lower(F.trim(id_))


def orphan_ids(fact: DataFrame, master: DataFrame, entity: str) -> DataFrame:
    """Ids of the fact that ``master`` lacks, with the id that each stands for.

    ``entity`` is ``driver`` or ``constructor``. Ids that are equal but for case
    and surrounding spaces are candidates; ``matched_id`` is set only if there is
    exactly one.
    """
    column = f"{entity}_id"
    known = master.select(F.col(column).alias("known_id")).where("known_id IS NOT NULL").distinct()
    used = fact.groupBy(F.col(column).alias("orphan_id")).agg(F.count(F.lit(1)).alias("entries"))
    spellings = known.groupBy(_folded("known_id").alias("_folded")).agg(
        F.count(F.lit(1)).alias("_candidates"), F.min("known_id").alias("_candidate")
    )
    orphans = used.join(known, F.col("orphan_id") == F.col("known_id"), "left_anti")
    return orphans.join(spellings, _folded("orphan_id") == F.col("_folded"), "left").select(
        F.lit(entity).alias("entity"),
        "orphan_id",
        F.when(F.col("_candidates") == 1, F.col("_candidate")).alias("matched_id"),
        F.coalesce("_candidates", F.lit(0)).cast("bigint").alias("candidates"),
        "entries",
    )


def repair_ids(fact: DataFrame, orphans: DataFrame) -> DataFrame:
    """The fact, which has one row per result, with matched ids in place of orphans, again one row per result.

    Of rows whose keys become equal the best place stays, then the most points. Such rows
    have an id that an orphan stands for, so only rows with one are compared.
    """
    fact = fact.withColumn("_compared", F.lit(False))
    for entity in ("driver", "constructor"):
        column = f"{entity}_id"
        matched = orphans.where((F.col("entity") == entity) & F.col("matched_id").isNotNull())
        known = matched.select(F.col("matched_id").alias(column), "matched_id").distinct()
        ids = matched.select(F.col("orphan_id").alias(column), "matched_id").unionByName(known)
        fact = fact.join(ids, column, "left").withColumns(
            {column: F.coalesce("matched_id", column), "_compared": F.col("_compared") | F.col("matched_id").isNotNull()}
        )
        fact = fact.drop("matched_id")
    rest = ["grid_position", "completed_laps", "car_number", "finish_position_text", "status"]
    order = [("finish_position", True), ("points", False), *[(c, True) for c in rest]]
    compared = fact.where("_compared").select(*FACT_COLUMNS)
    return fact.where("NOT _compared").select(*FACT_COLUMNS).unionByName(
        dedupe_by_key(compared, [*RESULT_KEY, "session_type"], order)
    )
