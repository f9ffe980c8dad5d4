"""Approximate statistics against exact values, and the model's held-out error."""

import os

import pytest
from pyspark.sql import functions as F

from pitwall.jobs import analytics, core
from pitwall.plans import model
from tests.conftest import data_root


@pytest.fixture(scope="module")
def sf01():
    path = os.path.join(data_root(), "sf0.01")
    if not os.path.isdir(path):
        pytest.skip("no sf0.01 tables")
    return path


def test_distinct_entrants_within_error(spark, sf01):
    est = analytics.approx_distinct_entrants(spark, sf01)
    fact = core.fact_results(spark, sf01)
    exact = fact.groupBy("season", "constructor_id").agg(
        F.count_distinct("driver_id").alias("exact")
    )
    joined = est.join(exact, ["season", "constructor_id"], "full_outer").collect()
    assert joined and all(r["est_drivers"] is not None and r["exact"] is not None for r in joined)
    for r in joined:
        if r["exact"] < 10:
            assert r["est_drivers"] == r["exact"]
        else:
            assert abs(r["est_drivers"] - r["exact"]) <= 0.05 * r["exact"]


def test_points_quantiles_within_rank_error(spark, sf01):
    got = {r["season"]: r for r in analytics.approx_points_quantiles(spark, sf01).collect()}
    fact = core.fact_results(spark, sf01).where("session_type = 'RACE' AND points IS NOT NULL")
    by_season = {}
    for r in fact.select("season", F.col("points").cast("double").alias("p")).collect():
        by_season.setdefault(r["season"], []).append(r["p"])
    assert set(got) == set(by_season)
    for season, values in by_season.items():
        values.sort()
        n = len(values)
        assert got[season]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[season][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (season, col, v)
            assert min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1


def test_top_constructors_cover_every_heavy_team(spark, sf01):
    got = {(r["season"], r["constructor_id"]): r for r in analytics.approx_top_constructors(spark, sf01).collect()}
    races = core.fact_results(spark, sf01).where("session_type = 'RACE'")
    counts = races.groupBy("season", "constructor_id").count().collect()
    totals = {r["season"]: r["n"] for r in races.groupBy("season").agg(F.count(F.lit(1)).alias("n")).collect()}
    for r in counts:
        n = totals[r["season"]]
        key = (r["season"], r["constructor_id"])
        if r["count"] >= 0.01 * n:
            assert key in got and abs(got[key]["est_entries"] - r["count"]) <= 0.001 * n
            assert got[key]["season_entries"] == n
        if r["count"] < 0.009 * n:
            assert key not in got


def test_model_beats_guessing_the_mean_on_held_out_seasons(spark, sf01):
    metrics = analytics.finish_position_model(spark, sf01).collect()
    assert metrics
    assert all(r["season"] >= analytics.MODEL_CUTOFF_SEASON for r in metrics)
    total = sum(r["entries"] for r in metrics)
    model_err = sum(r["mae_model"] * r["entries"] for r in metrics) / total
    mean_err = sum(r["mae_mean_guess"] * r["entries"] for r in metrics) / total
    assert model_err < 0.8 * mean_err


def test_model_keeps_entries_without_a_grid(spark):
    rows = [(2000 + n // 5, n % 5 + 1, "d", "t", "RACE", n % 7 + 1, None if n % 5 == 1 else n % 4) for n in range(20)]
    fact = spark.createDataFrame(rows, "season int, round int, driver_id string, constructor_id string, session_type string, finish_position int, grid_position int")
    features = model.finish_features(fact)
    found = {(row["season"], row["round"]): row for row in features.collect()}
    assert len(found) == 20
    assert found[2000, 3]["driver_form"] == 1.5 and found[2001, 1]["team_prev_mean"] == 3.0
    assert [found[2000, n]["grid_unknown"] for n in (1, 2, 3)] == [0, 1, 0]
    assert sum(row["entries"] for row in model.evaluate(model.train(features, 2003), features, 2003).collect()) == 5
