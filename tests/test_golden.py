"""A hand-made championship with known standings, built row by row."""

from datetime import datetime

import pytest

from pyspark.sql import types as T

from pitwall.plans import gold, silver, standings
from pitwall.sources import schemas

LOAD = datetime(2026, 1, 1)

# season, round, session, driver, constructor, position, points
ENTRIES = [
    (2020, 1, "RACE", "ana", "red", 1, 10.0),
    (2020, 1, "RACE", "ana", "red", 7, 0.0),  # same key, must lose
    (2020, 1, "RACE", "bo", "red", 2, 6.0),
    (2020, 1, "RACE", "cy", "blue", 3, 4.0),
    (2020, 1, "RACE", "di", "blue", None, 0.0),  # no place, still a start
    (2020, 1, "RACE", None, "blue", 5, 2.0),  # no driver: removed
    (2020, 2, "RACE", "ghost", "blue", 1, 10.0),  # unknown driver counts for the team
    (2020, 2, "RACE", "cy", "blue", 2, 6.0),
    (2020, 2, "RACE", "bo", "red", 3, 4.0),
    (2020, 2, "RACE", "ana", "red", 9, 0.0),
    (2021, 1, "RACE", "ana", "red", 2, 3.0),
    (2021, 1, "RACE", "ana", "blue", 4, 1.5),  # second team in one race
    (2021, 1, "RACE", "di", "blue", None, None),  # NULL total
    (2021, 1, "SPRINT", "bo", "red", 1, 3.0),
    (2021, 1, "SPRINT", "ana", "red", 2, 2.0),
]

DRIVER_STANDINGS = {
    (2020, "ana"): (1, 2, 10.0, 1, 1),
    (2020, "bo"): (2, 2, 10.0, 0, 2),
    (2020, "cy"): (2, 2, 10.0, 0, 2),
    (2020, "di"): (4, 1, 0.0, 0, 0),
    (2021, "ana"): (1, 3, 6.5, 0, 2),
    (2021, "bo"): (2, 1, 3.0, 1, 1),
    (2021, "di"): (3, 1, None, 0, 0),
}
CONSTRUCTOR_STANDINGS = {
    (2020, "blue"): (1, 4, 20.0, 1, 3),
    (2020, "red"): (1, 4, 20.0, 1, 3),
    (2021, "red"): (1, 3, 8.0, 1, 3),
    (2021, "blue"): (2, 2, 1.5, 0, 0),
}


def _with_lineage(schema):
    return T.StructType(
        list(schema.fields)
        + [T.StructField("ingestion_timestamp", T.TimestampType()), T.StructField("source_file", T.StringType())]
    )


def _bronze_entries(spark, session):
    rows = []
    for season, rnd, sess, drv, team, pos, pts in ENTRIES:
        if sess != session:
            continue
        rows.append(
            (team, "2020-01-01", drv, 1, 50, 1, pts, pos, None if pos is None else str(pos),
             "grand prix", rnd, season, "Finished", None, LOAD, f"{session.lower()}.json")
        )
    return spark.createDataFrame(rows, _with_lineage(schemas.RESULTS))


def _layers(spark, cy_nat="British", blue_nat="British"):
    nat = {"ana": "British", "bo": "British", "cy": cy_nat, "di": "British"}
    drivers = spark.createDataFrame(
        [(None, None, "1990-01-01", d, (d, "x"), n, None, LOAD, "drivers.json") for d, n in nat.items()],
        _with_lineage(schemas.DRIVERS),
    )
    teams = spark.createDataFrame(
        [(None, "red", None, None, "Red", "British", None, LOAD, "c.json"),
         (None, "blue", None, None, "Blue", blue_nat, None, LOAD, "c.json")],
        _with_lineage(schemas.CONSTRUCTORS),
    )
    # A lookup with one key listed under two regions.
    lookup = spark.createDataFrame(
        [("British", "Europe"), ("Canadian", "North America"), ("Canadian", "Europe")],
        "nationality string, region string",
    )
    fact = gold.fact_results(
        silver.silver_results(_bronze_entries(spark, "RACE")),
        silver.silver_sprints(_bronze_entries(spark, "SPRINT")),
    )
    return fact, silver.silver_drivers(drivers), silver.silver_constructors(teams), lookup


def _table(df, key):
    return {
        (r["season"], r[key]): (r["standing"], r["race_starts"], r["total_points"],
                                r["number_of_wins"], r["number_of_podiums"])
        for r in df.collect()
    }


def test_cleaning_keeps_thirteen_facts(spark):
    fact, *_ = _layers(spark)
    assert fact.count() == 13
    best = fact.where("season = 2020 AND round = 1 AND driver_id = 'ana'").collect()
    assert [r["finish_position"] for r in best] == [1]


def test_golden_standings(spark):
    fact, drivers, teams, lookup = _layers(spark)
    dd = gold.dim_drivers(drivers, lookup)
    dc = gold.dim_constructors(teams, lookup)
    assert _table(standings.driver_standings(fact, dd), "driver_id") == DRIVER_STANDINGS
    assert _table(standings.constructor_standings(fact, dc), "constructor_id") == CONSTRUCTOR_STANDINGS


def test_repeated_lookup_key_doubles_in_keep_mode(spark):
    fact, drivers, teams, lookup = _layers(spark, cy_nat="Canadian", blue_nat="Canadian")
    dd = gold.dim_drivers(drivers, lookup, "keep")
    dc = gold.dim_constructors(teams, lookup, "keep")
    d = _table(standings.driver_standings(fact, dd), "driver_id")
    assert d[(2020, "cy")] == (1, 4, 20.0, 0, 4)
    assert [d[(2020, x)][0] for x in ("ana", "bo", "di")] == [2, 3, 4]
    c = _table(standings.constructor_standings(fact, dc), "constructor_id")
    assert c[(2020, "blue")][:3] == (1, 8, 40.0)
    assert c[(2020, "red")][0] == 2


def test_resolve_mode_leaves_standings_unchanged(spark):
    fact, drivers, teams, lookup = _layers(spark, cy_nat="Canadian", blue_nat="Canadian")
    dd = gold.dim_drivers(drivers, lookup, "resolve")
    dc = gold.dim_constructors(teams, lookup, "resolve")
    assert _table(standings.driver_standings(fact, dd), "driver_id") == DRIVER_STANDINGS
    assert _table(standings.constructor_standings(fact, dc), "constructor_id") == CONSTRUCTOR_STANDINGS
    regions = {r["nationality_region"] for r in dd.where("driver_id = 'cy'").collect()}
    assert regions == {"Europe"}


def test_error_mode_rejects_repeated_lookup_key(spark):
    _, drivers, _, lookup = _layers(spark)
    with pytest.raises(ValueError, match="Canadian"):
        gold.dim_drivers(drivers, lookup, "error")


def test_season_filter_reaches_the_fact_scan(spark, tables_dir):
    from pitwall.jobs import core

    df = core.driver_standings_for_season(spark, tables_dir, 1998)
    plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "EqualTo(season,1998)" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def _pushed(spark, df):
    plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return [line for line in plan.splitlines() if line.startswith("PushedFilters")]


def test_season_filter_on_full_standings_reaches_every_results_scan(spark, tables_dir):
    from pitwall.jobs.layers import Layers

    pushed = _pushed(spark, Layers(spark, tables_dir).driver_standings.where("season = 1998"))
    fact_scans = [p for p in pushed if "IsNotNull(constructorId)" in p]
    assert fact_scans and all("EqualTo(season,1998)" in p for p in fact_scans)
