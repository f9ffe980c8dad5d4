"""Driver ratings across years and teams: the driver's part of a finish apart from the car's."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.ranking import rank_within

# Steps of the fit at most; a dozen or so reach the tolerance.
MAX_STEPS = 300
# How far a part may be from its exact value, roughly.
TOLERANCE = 1e-4


def finish_scores(results: DataFrame) -> DataFrame:
    """Placed entries with ``score``, the share of the race's other entries placed behind; lone entries are left out."""
    race = ["season", "round"]
    placed = results.where(F.col("finish_position").isNotNull())
    placed = placed.select(*race, "driver_id", "constructor_id", "finish_position")
    sizes = placed.groupBy(*race).agg((F.count(F.lit(1)) - 1).alias("_others")).where("_others > 0")
    ranked = rank_within(placed, race, ["finish_position"], "_from_last", null_groups=False)
    return ranked.join(sizes, race).withColumn("score", (F.col("_from_last") - 1) / F.col("_others"))


def driver_ratings(results: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Each driver's entries, average score and ``rating``: the score to expect of it in an average car.

    ``results`` has one row per race, driver and team. A score is modelled as a base plus a part of the driver and
    one of the car (a team's season), with ``penalty`` times their squares on both parts. Entries are first summed
    per driver and car. The parts stay in tables: the fit brings only a few sums at a time to Spark's driver.
    """
    spark = results.sparkSession
    stints = finish_scores(results).groupBy("driver_id", "season", "constructor_id")
    stints = stints.agg(F.count(F.lit(1)).alias("entries"), F.sum("score").alias("score")).checkpoint()
    drivers = stints.groupBy("driver_id").agg(F.sum("entries").alias("entries"), F.sum("score").alias("score"))
    drivers = drivers.withColumn("driver", F.monotonically_increasing_id()).checkpoint()
    cars = stints.groupBy("season", "constructor_id").agg(F.sum("entries").alias("entries"))
    cars = cars.withColumn("car", F.monotonically_increasing_id()).checkpoint()
    links = stints.join(drivers.select("driver_id", "driver"), "driver_id")
    links = links.join(cars.select("season", "constructor_id", "car"), ["season", "constructor_id"])
    links = links.select("driver", "car", "entries", "score")
    # Every step goes from cars to drivers and back, so each side finds the links dealt out by its own number.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_car, by_driver = (links.repartition(parts, side).persist() for side in ("car", "driver"))
    try:
        base, fitted = _fit_cars(by_car, by_driver, drivers, cars.select("car", "entries"), penalty)
        in_cars = by_car.join(fitted, "car").groupBy("driver").agg(F.sum(F.col("entries") * F.col("part")).alias("_cars"))
        rating = (F.col("score") - F.col("_cars") + penalty * base) / (F.col("entries") + penalty)
        rated = drivers.join(in_cars, "driver").select(
            "driver_id", "entries", (F.col("score") / F.col("entries")).alias("mean_score"), rating.alias("rating")
        )
        return rated.checkpoint()
    finally:
        by_car.unpersist()
        by_driver.unpersist()


def _fit_cars(
    by_car: DataFrame, by_driver: DataFrame, drivers: DataFrame, cars: DataFrame, penalty: float
) -> tuple[float, DataFrame]:
    """The base and each car's ``part`` at the least sum of squares, by conjugate gradients.

    Given base and cars, the best part of a driver is a plain average, so only base and cars are searched for.
    """
    entries, weight = F.col("entries"), F.col("entries") + penalty

    def of_drivers(means: DataFrame) -> DataFrame:
        """Per car, the sum of its drivers' ``mean`` over its entries."""
        return by_driver.join(means, "driver").groupBy("car").agg(F.sum(entries * F.col("mean")).alias("_drivers"))

    scores = by_car.groupBy("car").agg(F.sum("score").alias("_score"))
    start = of_drivers(drivers.select("driver", (F.col("score") / weight).alias("mean")))
    left = F.col("_score") - F.col("_drivers")
    state = cars.join(scores, "car").join(start, "car").select(
        "car", "entries", F.lit(0.0).alias("part"), left.alias("left"), (left / weight).alias("step")
    ).checkpoint()
    base_weight = drivers.agg(F.sum(penalty * entries / weight)).first()[0]
    base_left, size = state.agg(F.sum("left"), F.sum(F.col("left") * F.col("step"))).first()
    if not size:
        return (base_left or 0.0) / (base_weight or 1.0), state.select("car", "part")
    base, base_step = 0.0, base_left / base_weight
    size += base_left * base_step
    for _ in range(MAX_STEPS):
        if size <= penalty * TOLERANCE**2:
            break
        means = by_car.join(state.select("car", "step"), "car").groupBy("driver").agg(
            (F.sum(entries * (F.col("step") + base_step)) / (F.sum("entries") + penalty)).alias("mean")
        )
        change = weight * F.col("step") + entries * base_step - F.col("_drivers")
        state = state.join(of_drivers(means), "car").select(*state.columns, change.alias("change")).checkpoint()
        changes, steps, along, left_left, left_change, change_change = state.agg(
            F.sum("change"), F.sum("step"), F.sum(F.col("step") * F.col("change")), F.sum(F.col("left") ** 2 / weight),
            F.sum(F.col("left") * F.col("change") / weight), F.sum(F.col("change") ** 2 / weight),
        ).first()
        base_change = changes - penalty * steps
        length = size / (along + base_step * base_change)
        base, base_left = base + length * base_step, base_left - length * base_change
        now = left_left - 2 * length * left_change + length**2 * change_change + base_left**2 / base_weight
        left = F.col("left") - length * F.col("change")
        state = state.select(
            "car", "entries", (F.col("part") + length * F.col("step")).alias("part"), left.alias("left"),
            (left / weight + now / size * F.col("step")).alias("step"),
        )
        base_step, size = base_left / base_weight + now / size * base_step, now
    return base, state.select("car", "part")
