"""Chances in a championship still in progress."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions import season_number
from pitwall.plans.deliveries import latest_versions

#: Season endings played out. A chance is then off by 0.01 once in about a million times.
ENDINGS = 60_000
#: Points are counted in millionths, so that equal totals are equal.
_UNIT = 1_000_000


def _final_totals(seed: int, taken: np.ndarray, left: int) -> np.ndarray:
    """A driver's final total in every ending; the same each time for the same driver."""
    chance = np.random.default_rng(seed % 2**64)
    total = np.full(ENDINGS, taken.sum())
    for _ in range(left):
        total += taken[chance.integers(0, len(taken), ENDINGS)]
    return total


def title_odds(results: DataFrame, sprints: DataFrame, races: DataFrame, season: int, after_round: int) -> DataFrame:
    """Each driver's points after a round, expected final points and chance of the title.

    In every round to come a driver repeats its points of one of the rounds so far, those
    that it missed included. The endings of a season are the same for all drivers, but each
    task plays them for its own: it passes on only the best total of each ending.
    """
    spark = results.sparkSession
    calendar = races.where((season_number("season") == season) & (F.col("round") > after_round))
    left = calendar.agg(F.count_distinct("round")).first()[0]

    so_far = (F.col("season") == season) & F.col("round").between(1, after_round)
    points = F.round(F.coalesce(F.col("points").cast("double"), F.lit(0.0)) * _UNIT).cast("long")
    in_round = [F.coalesce(F.sum(F.when(F.col("round") == r, points)), F.lit(0)) for r in range(1, after_round + 1)]
    taken = latest_versions(results.where(so_far), sprints.where(so_far)).groupBy("driver_id").agg(F.array(*in_round).alias("taken"))
    total = F.aggregate("taken", F.lit(0).cast("long"), lambda sum_, one: sum_ + one)
    drivers = taken.withColumns({"total": total, "seed": F.xxhash64("driver_id")}).checkpoint()

    # Who can't reach what another is sure of has no chance.
    sure = drivers.agg(F.max(F.col("total") + left * F.array_min("taken"))).first()[0]
    hopeful = drivers.where(F.col("total") + left * F.array_max("taken") >= F.lit(sure))
    hopeful = hopeful.repartition(spark.sparkContext.defaultParallelism, "driver_id")

    def best_totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best, equal = np.full(ENDINGS, np.iinfo(np.int64).min), np.zeros(ENDINGS, np.int64)
        for batch in batches:
            for seed, taken in zip(batch["seed"], batch["taken"]):
                final = _final_totals(seed, taken, left)
                equal = np.where(final > best, 1, equal + (final == best))
                best = np.maximum(best, final)
        if equal.any():
            yield pd.DataFrame({"ending": np.arange(ENDINGS), "best": best, "equal": equal})

    found = hopeful.select("seed", "taken").mapInPandas(best_totals, "ending int, best long, equal long")
    found = found.groupBy("ending", "best").agg(F.sum("equal").alias("equal"))
    found = found.groupBy("ending").agg(F.max(F.struct("best", "equal")).alias("top")).select("ending", "top.*")
    top = found.toPandas().sort_values("ending")  # one row an ending, whatever the number of drivers
    best, equal = top["best"].to_numpy(), top["equal"].to_numpy()

    @F.pandas_udf("double")
    def chance_of_title(seeds: pd.Series, taken: pd.Series) -> pd.Series:
        return pd.Series([((_final_totals(seed, rounds, left) == best) / equal).mean() for seed, rounds in zip(seeds, taken)], dtype=float)

    chances = hopeful.select("driver_id", chance_of_title("seed", "taken").alias("chance"))
    return drivers.join(chances, "driver_id", "left").select(
        "driver_id", (F.col("total") / _UNIT).alias("points"), (F.col("total") / _UNIT * (1 + F.lit(left) / after_round)).alias("expected_points"),
        F.coalesce("chance", F.lit(0.0)).alias("title_probability"))
