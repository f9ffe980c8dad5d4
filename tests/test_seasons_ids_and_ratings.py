from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from pitwall.jobs import core
from pitwall.plans.gold import FACT_COLUMNS
from pitwall.plans.nationalities import unique_lookup
from pitwall.plans.orphans import orphan_ids, repair_ids
from pitwall.plans.ratings import driver_ratings


def test_ratings_match_the_exact_minimum(spark):
    chance = np.random.default_rng(4)
    rows = []
    for season in range(2000, 2006):
        for round_ in range(1, 13):
            order = chance.permutation(10)
            rows += [(season, round_, f"d{(i + season) % 14}", f"c{i // 2}", int(p) + 1) for i, p in enumerate(order)]
    rows += [(2010, 1, "d1", "c1", 1), (2010, 2, "d2", "c2", None)]
    found = driver_ratings(spark.createDataFrame(rows, "season int, round int, driver_id string, constructor_id string, finish_position int"))

    rows = [row for row in rows if row[0] < 2010]
    drivers, cars = sorted({row[2] for row in rows}), sorted({(row[0], row[3]) for row in rows})
    sums = np.zeros((len(rows), 1 + len(drivers) + len(cars)))
    for i, (season, _, driver, team, _) in enumerate(rows):
        sums[i, [0, 1 + drivers.index(driver), 1 + len(drivers) + cars.index((season, team))]] = 1
    scores = np.array([(10 - row[4]) / 9 for row in rows])
    penalty = np.diag([0.0] + [10.0] * (sums.shape[1] - 1))
    exact = np.linalg.solve(sums.T @ sums + penalty, sums.T @ scores)
    got = {row.driver_id: row for row in found.collect()}
    assert sorted(got) == drivers
    for i, driver in enumerate(drivers):
        mine = [score for score, row in zip(scores, rows) if row[2] == driver]
        assert got[driver].entries == len(mine)
        assert abs(got[driver].mean_score - np.mean(mine)) < 1e-9
        assert abs(got[driver].rating - exact[0] - exact[1 + i]) < 1e-4


def test_no_placed_entries_give_no_ratings(spark):
    rows = spark.createDataFrame([(2010, 1, "d1", "c1", None)], "season int, round int, driver_id string, constructor_id string, finish_position int")
    assert driver_ratings(rows).collect() == []


def test_lookup_has_unique_keys_and_settles_conflicts(spark):
    lookup = [("canadian ", "Europe"), ("Canadian", "North America"), ("british", "Isles"), ("BRITISH", "Isles")]
    people = [("Rhodesian",), (" new zealander",), (None,), ("  ",), ("Martian",), ("British",)]
    lookup = spark.createDataFrame(lookup, "nationality string, region string")
    found = unique_lookup(lookup, spark.createDataFrame(people, "nationality string")).collect()
    assert sorted(map(tuple, found), key=str) == [
        ("British", "Isles"), ("Canadian", "North America"), ("Martian", None), ("New Zealander", "Oceania"), ("Rhodesian", "Africa")]


def test_every_delivered_nationality_has_a_region(spark, tables_dir):
    found = core.default_nationality_lookup(spark, tables_dir)
    assert found.count() == found.select("nationality").distinct().count() > 20
    assert found.where("region IS NULL").count() == 0
    assert spark.table("gold.default_nationality_region").count() == found.count()


def test_repair_is_complete_after_one_pass(spark, tables_dir):
    core.orphan_id_repair(spark, tables_dir)
    repaired = spark.table("gold.fact_results_repaired")
    key = ["season", "round", "driver_id", "constructor_id", "session_type"]
    assert repaired.columns == spark.table("gold.fact_results").columns
    repaired = repaired.select(FACT_COLUMNS)
    assert repaired.count() == repaired.select(*key).distinct().count()
    left = orphan_ids(repaired, spark.createDataFrame(core.silver_drivers(spark, tables_dir).select("driver_id").collect(), "driver_id string"), "driver")
    assert left.where("matched_id IS NOT NULL").count() == 0
    assert repair_ids(repaired, left.unionByName(left.limit(0))).exceptAll(repaired).count() == 0


def _files(spark, name):
    return {(row.season, row.file) for row in spark.table(name).select("season", F.input_file_name().alias("file")).distinct().collect()}


def test_only_touched_seasons_are_rebuilt(spark, tables_dir):
    name = "gold.fact_results_by_season"
    latest = spark.read.parquet(f"{tables_dir}/results.parquet").agg(F.max("file_time")).first()[0]
    since = latest.astimezone() - timedelta(days=1)
    first = {row.season: row for row in core.refresh_changed_seasons(spark, tables_dir, since).collect()}
    before = _files(spark, name)
    again = {row.season: row for row in core.refresh_changed_seasons(spark, tables_dir, since).collect()}
    after = _files(spark, name)
    assert first == again
    rebuilt = {season for season, row in first.items() if row.rebuilt}
    assert rebuilt and rebuilt != set(first)
    assert {season for season, _ in before - after} == rebuilt
    wanted = core.fact_results(spark, tables_dir)
    stored = spark.table(name).select(*wanted.columns)
    assert stored.exceptAll(wanted).count() == wanted.exceptAll(stored).count() == 0
    season = next(iter(rebuilt))
    assert "PartitionFilters: [isnotnull(season" in spark.table(name).where(F.col("season") == season)._jdf.queryExecution().toString()


def test_a_season_seen_first_counts_as_rebuilt(spark, tables_dir):
    everything = core.refresh_changed_seasons(spark, tables_dir, datetime.fromisoformat("1990-01-01T00:00:00+00:00"))
    assert everything.where("NOT rebuilt").count() == 0 < everything.count()
