"""Finishing-place model: predict a driver's place from grid, team and form.

Features are built with Spark windows and joins over the results fact:

* ``grid_position`` of the entry (pit-lane starts, grid 0, are kept; they
  carry their own indicator, as do entries whose grid is unknown);
* the team's mean finishing place in the previous season;
* the driver's mean finishing place over its previous five classified races
  (a window per driver, bounded by the races it entered).

The model is Spark ML's linear regression, trained on seasons before a
cutoff and evaluated on the later ones, so it is always judged on races it
has not seen.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FORM_RACES = 5
# The columns of the fact that features are made of.
ENTRY_COLUMNS = ["season", "round", "driver_id", "constructor_id", "session_type", "grid_position", "finish_position"]
FEATURES = ["grid_filled", "grid_unknown", "pit_lane_start", "team_prev_mean", "driver_form"]


def finish_features(fact: DataFrame) -> DataFrame:
    """One row per classified race entry with its features and label."""
    races = fact.where(
        (F.col("session_type") == "RACE")
        & F.col("finish_position").isNotNull()
    )
    team_season = races.groupBy("constructor_id", "season").agg(
        F.avg("finish_position").alias("team_prev_mean")
    )
    team_prev = team_season.select(
        "constructor_id", (F.col("season") + 1).alias("season"), "team_prev_mean"
    )
    form = (
        Window.partitionBy("driver_id")
        .orderBy("season", "round")
        .rowsBetween(-FORM_RACES, -1)
    )
    # One row per driver and race, so that a second entry of the same race doesn't see the first.
    per_race = races.groupBy("driver_id", "season", "round").agg(F.avg("finish_position").alias("_place"))
    forms = per_race.select("driver_id", "season", "round", F.avg("_place").over(form).alias("driver_form"))
    with_form = races.join(forms, ["driver_id", "season", "round"])
    return with_form.join(team_prev, ["constructor_id", "season"], "left").select(
        "season",
        "round",
        "driver_id",
        "constructor_id",
        F.col("grid_position").cast("double").alias("grid_position"),
        F.col("grid_position").isNull().cast("double").alias("grid_unknown"),
        F.col("grid_position").eqNullSafe(0).cast("double").alias("pit_lane_start"),
        F.col("team_prev_mean").cast("double").alias("team_prev_mean"),
        F.col("driver_form").cast("double").alias("driver_form"),
        F.col("finish_position").cast("double").alias("label"),
    )


def train(features: DataFrame, cutoff_season: int) -> PipelineModel:
    """Fit on seasons before ``cutoff_season``; missing history and grids are imputed."""
    imputer = Imputer(
        inputCols=["grid_position", "team_prev_mean", "driver_form"],
        outputCols=["grid_filled", "team_prev_mean", "driver_form"],
        strategy="mean",
    )
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    regression = LinearRegression(featuresCol="features", labelCol="label", regParam=0.01)
    pipeline = Pipeline(stages=[imputer, assembler, regression])
    return pipeline.fit(features.where(F.col("season") < cutoff_season))


def evaluate(model: PipelineModel, features: DataFrame, cutoff_season: int) -> DataFrame:
    """Held-out error per later season, against always guessing the training mean.

    The error of guessing the grid place is over the entries whose grid is known.
    """
    train_mean = (
        features.where(F.col("season") < cutoff_season)
        .agg(F.avg("label").alias("m"))
        .first()["m"]
    )
    held_out = model.transform(features.where(F.col("season") >= cutoff_season))
    return held_out.groupBy("season").agg(
        F.count(F.lit(1)).alias("entries"),
        F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("mae_model"),
        F.avg(F.abs(F.lit(train_mean) - F.col("label"))).alias("mae_mean_guess"),
        F.avg(F.abs(F.col("grid_position") - F.col("label"))).alias("mae_grid_guess"),
    )
