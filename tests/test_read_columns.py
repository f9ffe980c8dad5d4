"""Jobs shuffle and read only what their result needs."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from pitwall.jobs import analytics, core, reports
from pitwall.jobs.layers import Layers
from pitwall.operators.keys import dedupe_by_key
from pitwall.plans import quality, seasons
from pitwall.plans.reports import teammate_head_to_head


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_survivors_are_the_same_when_columns_are_read_apart(spark):
    rows = [("a", 2, 5.0, "x", "p"), ("a", 2, 7.0, "z", "q"), ("a", 2, 7.0, "y", None), ("b", None, 1.0, None, "r"),
            ("b", None, None, "a", "s"), ("c", None, None, None, None), (None, 3, 0.0, "k", "t"), (None, 1, 0.0, "l", "u")]
    df = spark.createDataFrame(rows, "k string, place int, points double, status string, note string")
    order = [("place", True), ("points", False), ("status", True), ("note", True)]
    whole = sorted(dedupe_by_key(df, ["k"], order).collect(), key=str)
    for apart in [(2,), (1, 2, -1), (-1,)]:
        assert sorted(dedupe_by_key(df, ["k"], order, apart).collect(), key=str) == whole
    assert "status" not in _plan(dedupe_by_key(df, ["k"], order, (2,)).select("k", "points")).split("LogicalRDD")[0]


@pytest.mark.parametrize(
    "job",
    [
        reports.points_leader_changes,
        reports.teammate_head_to_head,
        analytics.approx_points_quantiles,
        reports.circuit_winners_by_decade,
        reports.season_summary,
    ],
)
def test_reports_of_places_and_points_leave_other_columns_alone(spark, tables_dir, job):
    steps = [line for line in _plan(job(spark, tables_dir)).splitlines() if "Relation [" not in line]
    assert not any("positionText#" in line for line in steps)


def test_id_repair_reads_a_fact_that_no_other_job_replaces(spark, tables_dir):
    spark.sql("DROP TABLE IF EXISTS gold.fact_results")
    core.orphan_id_repair(spark, tables_dir)
    assert not spark.catalog.tableExists("gold.fact_results")


def test_revisions_copy_no_rows(spark):
    at = dt.datetime(2025, 1, 1)
    # Made-up results: a revised one, one delivered twice alike, and one whose points differ only in the sign of zero.
    rows = [(2024, 1, "a", "t", 1.0, 1, None, "f1", at), (2024, 1, "a", "t", 1.0, None, None, "f2", at),
            (2024, 1, "b", "t", None, None, "x", "f1", at), (2024, 1, "b", "t", None, None, "x", "f2", at),
            (2024, 1, "c", "t", 0.0, 3, "x", "f1", at), (2024, 1, "c", "t", -0.0, 3, "x", "f2", at)]
    schema = "season int, round int, driverId string, constructorId string, points float, position int, status string, file_name string, file_time timestamp"
    found = quality.result_revisions(spark.createDataFrame(rows, schema))
    assert [(r.driver_id, r.files, r.versions) for r in found.collect()] == [("a", 2, 2)]
    assert "Expand" not in _plan(found)


def test_duplicates_are_found_by_digests(spark):
    rows = [("a", "b", 0.0), ("a", "b", -0.0), ("ab", "", 0.0), (None, "-", 1.0), ("-", None, 1.0), (None, None, None), (None, None, None)]
    df = spark.createDataFrame(rows, "x string, y string, z double").withColumn("name", F.struct("x", "y"))
    found = quality.exact_duplicate_rows({"t": df})
    assert [tuple(r) for r in found.collect()] == [("t", 7, 5, 2)]
    assert "md5" in _plan(found)


def test_the_model_reads_stored_features(spark, tables_dir):
    plan = analytics.finish_position_model(spark, tables_dir)
    assert any("/features-" in f for f in plan.inputFiles())


def test_teammates_are_compared_without_a_join(spark):
    # Made-up entries of one team, with equal places and one without a place, and of a driver alone in a team.
    rows = [("a", "t", 3), ("b", "t", 5), ("c", "t", 5), ("d", "t", None), ("e", "u", 1)]
    fact = spark.createDataFrame(rows, "driver_id string, constructor_id string, finish_position int").withColumns(
        {"season": F.lit(2024), "round": F.lit(1), "session_type": F.lit("RACE")})
    found = teammate_head_to_head(fact)
    assert {r.driver_id: (r.races, r.teammates_faced, r.teammates_beaten) for r in found.collect()} == {
        "a": (1, 2, 2), "b": (1, 2, 0), "c": (1, 2, 0), "d": (1, 0, 0), "e": (1, 0, 0)}
    assert "Join" not in _plan(found)


def test_the_stored_fact_moves_its_rows_once(spark, tables_dir):
    plan = Layers(spark, tables_dir).whole_fact._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan.count("Exchange rangepartitioning(season") == 2


def test_a_refresh_of_seasons_moves_its_rows_once(spark, tables_dir):
    feeds = Layers(spark, tables_dir).feeds
    plan = seasons._fact(feeds.table("results"), feeds.table("sprints"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan.count("Exchange rangepartitioning(season") == 2


def test_wins_are_found_among_winning_rows(spark, tables_dir):
    layers = Layers(spark, tables_dir)
    assert sorted(layers.wins.collect(), key=str) == sorted(layers.fact.where("is_win").collect(), key=str)
    assert re.search(r"Filter .*\(position#\d+ = 1\)", _plan(reports.circuit_winners_by_decade(spark, tables_dir)))
