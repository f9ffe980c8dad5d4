"""Approximate dashboard statistics and the finishing-place model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.jobs.layers import Layers
from pitwall.plans import approx, model
from pitwall.session import stored

# Seasons from this one on are held out when the model is trained.
MODEL_CUTOFF_SEASON = 2015


def approx_distinct_entrants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct drivers per season and team."""
    return approx.approx_distinct_entrants(Layers(spark, tables_dir).fact)


def approx_points_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of race points per season."""
    return approx.approx_points_quantiles(Layers(spark, tables_dir).fact)


def approx_top_constructors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teams with at least one percent of a season's race entries."""
    return approx.approx_top_constructors(Layers(spark, tables_dir).fact)


def finish_position_model(
    spark: SparkSession, tables_dir: str, cutoff_season: int = MODEL_CUTOFF_SEASON
) -> DataFrame:
    """Train the finishing-place model on earlier seasons; held-out error per later season."""
    # The features read the entries three times, and the model its features in every step.
    entries = stored(Layers(spark, tables_dir).fact.select(*model.ENTRY_COLUMNS), "entries")
    features = stored(model.finish_features(entries), "features")
    fitted = model.train(features, cutoff_season)
    return model.evaluate(fitted, features, cutoff_season)
