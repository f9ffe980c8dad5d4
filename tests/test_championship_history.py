"""Reports on how championships and careers unfolded, against plain versions of themselves."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.jobs import core, reports
from pitwall.plans import connections, cube, deliveries, titles
from pitwall.sources.tables import FeedTables
from tests.oracle import duck, duck_rows, spark_rows

FEED = "season int, round int, driverId string, constructorId string, position int, points float, file_name string, file_time timestamp"


def entry(season, round_, driver, team, position=None, points=None, day=1):
    return (season, round_, driver, team, position, points, f"day {day}", datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(days=day - 1))


def feed(spark, *rows):
    return spark.createDataFrame(rows, FEED)


def test_standings_follow_each_days_files(spark):
    results = feed(spark,
        entry(2024, 1, "a", "t", 1, 10.0, day=1), entry(2024, 1, "b", "t", 2, 8.0, day=1),
        entry(2024, 1, "a", "t", None, None, day=3),  # the winner loses its place
        entry(2024, 2, "a", "t", 1, 10.0, day=5), entry(2024, None, "b", "t", 1, 10.0, day=5))
    sprints = feed(spark, entry(2024, 1, "b", "t", 1, 1.5, day=4))
    days = [date(2024, 12, 31), date(2025, 1, 1), date(2025, 1, 3), date(2025, 1, 4), date(2025, 1, 9)]
    found = deliveries.standings_as_known_on(results, sprints, days)
    assert sorted((row.as_of.day, row.driver_id, row.standing, row.race_starts, row.total_points, row.number_of_wins, row.number_of_podiums) for row in found.collect()) == [
        (1, "a", 1, 1, 10.0, 1, 1), (1, "b", 2, 1, 8.0, 0, 1),
        (3, "a", 2, 1, None, 0, 0), (3, "b", 1, 1, 8.0, 0, 1),
        (4, "a", 2, 1, None, 0, 0), (4, "b", 1, 2, 9.5, 1, 2),
        (9, "a", 1, 2, 10.0, 1, 1), (9, "b", 2, 2, 9.5, 1, 2)]


def test_stored_standings_take_in_files_in_any_order_and_only_once(spark, tmp_path):
    chance = random.Random(1)
    rows = [
        entry(chance.choice([2023, 2024]), chance.randrange(1, 6), chance.choice("abcdef"), chance.choice("tu"), chance.choice([None, 1, 2, 3, 4]), chance.choice([None, 0.0, 2.5, 10.0]), day)
        for day in range(1, 13) for _ in range(12)]
    none = feed(spark, entry(None, None, None, None))
    names = ("gold.test_totals", "gold.test_versions")
    everything = feed(spark, *rows)
    early = F.col("file_name") == "day 2"
    deliveries.store_standings(everything.where(early), none, *names, str(tmp_path))
    key = {(row.season, row.driver_id): tuple(row)[2:] for row in _totals(spark, names[0])}
    for days in ([5, 6], [1, 3, 4], [12], [12, 2], [7, 8, 9, 10, 11]):
        batch = everything.where(F.col("file_name").isin([f"day {day}" for day in days]))
        changed = deliveries.take_in(batch, none, *names).collect()
        assert {(row.season, row.driver_id): tuple(row)[6:] for row in changed} == {k: key.get(k, (None,) * 4) for k in [(row.season, row.driver_id) for row in changed]}
        now = {(row.season, row.driver_id): tuple(row)[2:] for row in _totals(spark, names[0])}
        assert {(row.season, row.driver_id): tuple(row)[2:6] for row in changed} == {k: now[k] for k in now if now[k] != key.get(k)}
        key = now
        assert bool(changed) == (days != [12, 2])
    wanted = deliveries.season_totals(deliveries.latest_versions(everything, none))
    assert sorted(map(tuple, wanted.collect())) == sorted(map(tuple, _totals(spark, names[0])))


def _totals(spark, name):
    return spark.table(name).select("season", "driver_id", *deliveries.STANDINGS).collect()


def test_changes_since_a_day_repeat(spark, tables_dir):
    first = spark_rows(core.standings_from_changes(spark, tables_dir))
    assert first and first == spark_rows(core.standings_from_changes(spark, tables_dir))
    feeds = FeedTables(spark, tables_dir)
    wanted = deliveries.season_totals(deliveries.latest_versions(feeds.table("results"), feeds.table("sprints")))
    assert spark_rows(wanted) == spark_rows(spark.table("gold.driver_totals").select(*wanted.columns))


def test_titles_decided_early_late_and_never(spark):
    def season(year, *rounds):
        return [entry(year, r, driver, "t", 1, points) for r, taken in enumerate(rounds, 1) for driver, points in taken.items()]

    rows = [
        *season(2001, {"a": 10.0, "b": 0.0}, {"a": 10.0, "b": 6.0}, {"b": 9.0, "c": 12.0}, {"b": 3.0}),  # 14 ahead with 15 to come, then 5 with 3
        *season(2002, {"a": 10.0}, {"b": 10.0}),
        *season(2003, {"a": 1.0}),
        *season(2004, {"a": 5.0, "b": None}, {"c": 4.0})]
    found = titles.title_decided_round(deliveries.latest_versions(feed(spark, *rows), feed(spark, entry(None, 1, "a", "t"))))
    drivers = {row.season: tuple(row)[2:] for row in found.collect() if row.entity == "driver"}
    assert drivers == {2001: (3, "a", 1, 5.0), 2002: (None,) * 4, 2003: (1, "a", 0, None), 2004: (1, "a", 1, 5.0)}
    teams = {row.season: tuple(row)[2:] for row in found.collect() if row.entity == "constructor"}
    assert teams[2001] == (1, "t", 3, None)


def test_cube_equals_sql_and_adds_up(spark, tables_dir):
    found = core.season_cube(spark, tables_dir)
    con = duck(tables_dir)
    feeds = FeedTables(spark, tables_dir)
    lookup = core.default_nationality_lookup(spark, tables_dir)
    regions = cube.driver_regions(feeds.table("drivers"), lookup).toPandas()
    versions = deliveries.latest_versions(feeds.table("results"), feeds.table("sprints")).toPandas()
    con.register("regions", regions)
    con.register("versions", versions)
    query = """
        SELECT season, region, constructor_id, session_type, count(*) AS entries, count(DISTINCT driver_id) AS drivers,
               sum(CAST(points AS DOUBLE)) AS total_points, count(*) FILTER (position = 1) AS wins
        FROM (SELECT v.* REPLACE (CAST(season AS INT) AS season), coalesce(region, 'Unknown') AS region FROM versions v LEFT JOIN regions USING (driver_id))
        GROUP BY CUBE (season, region, constructor_id, session_type)"""
    assert spark_rows(found) == duck_rows(con, query)
    assert found.where("region = 'Unknown'").count() < found.count() / 2


def test_drivers_of_several_regions_have_none(spark):
    drivers = spark.createDataFrame([("a", "british"), ("a", " French "), ("b", "French"), ("b", "Thai"), ("c", None), ("d", "Martian"), ("d", "Thai")], "driverId string, nationality string")
    lookup = spark.createDataFrame([("British", "Europe"), ("French", "Europe"), ("Thai", "Asia"), ("Martian", None)], "nationality string, region string")
    assert sorted(map(tuple, cube.driver_regions(drivers, lookup).collect())) == [("a", "Europe"), ("d", "Asia")]


def plain_connections(rows, start):
    crews = defaultdict(set)
    for season, round_, driver, team, *_ in rows:
        if None not in (season, round_, driver, team):
            crews[season, round_, team].add(driver)
    mates = defaultdict(set)
    for crew in crews.values():
        for driver in crew:
            mates[driver] |= crew - {driver}
    found, border = {start: (0, None)}, [start]
    while border:
        wider = {}
        for driver in sorted(border):
            for mate in mates[driver] - found.keys():
                wider.setdefault(mate, driver)
        found |= {mate: (found[driver][0] + 1, driver) for mate, driver in wider.items()}
        border = list(wider)
    return {driver: found.get(driver, (None, None)) for driver in mates}


def test_connections_equal_a_plain_search(spark):
    chance = random.Random(2)
    rows = [entry(2000 + i // 40, i // 4 % 10, f"d{chance.randrange(i // 8, i // 8 + 9)}", chance.choice("tuv"), chance.choice([None, 1, 2])) for i in range(400)]
    rows += [entry(2000, 1, "alone", "w"), entry(2000, None, "d1", "t", 1), entry(1999, 1, "x", "hub")] + [entry(1999, 1, f"d{i}", "hub") for i in range(3)]
    found = connections.driver_connections(feed(spark, *rows), "d1")
    found = {row.driver_id: (row.steps, row.via) for row in found.collect()}
    assert found == plain_connections(rows, "d1")
    assert max(steps or 0 for steps, _ in found.values()) > 3 and found["alone"] == (None, None)


def test_connections_start_from_the_most_successful_driver(spark):
    rows = [entry(2000, 1, "b", "t", 1), entry(2000, 1, "b", "t", 1, day=2), entry(2000, 2, "c", "t", 1), entry(2000, 3, "c", "u", 1), entry(2000, 1, "a", "t", 2)]
    assert {row.driver_id: row.steps for row in connections.driver_connections(feed(spark, *rows)).collect()} == {"c": 0, "b": None, "a": None}
    assert connections.driver_connections(feed(spark, entry(None, 1, "a", "t"))).collect() == []


def plain_eras(levels, cost=0.05):
    best = None
    for n in range(len(levels)):
        for cuts in combinations(range(1, len(levels)), n):
            parts = np.split(np.array(levels), cuts)
            total = sum(((part - part.mean()) ** 2).sum() for part in parts) + cost * len(parts)
            order = (len(parts), [-len(part) for part in parts])
            if best is None or total < best[0] - 1e-9 or total <= best[0] + 1e-9 and order < best[1]:
                best = (total, order, [0, *cuts])
    return best[2]


def test_connections_and_eras_of_the_feeds(spark, tables_dir):
    rows = [tuple(row) for row in FeedTables(spark, tables_dir).table("results").select("season", "round", "driverId", "constructorId").collect()]
    found = {row.driver_id: (row.steps, row.via) for row in reports.driver_connections(spark, tables_dir).collect()}
    start = next(driver for driver, (steps, _) in found.items() if steps == 0)
    wanted = plain_connections(rows, start)
    assert {driver: found[driver] for driver in wanted} == wanted
    seasons = reports.team_eras(spark, tables_dir).where("seasons > last_season - first_season + 1 or level not between 0 and 1")
    assert seasons.count() == 0


def _files(spark, name):
    return {row.file for row in spark.table(name).select(F.input_file_name().alias("file")).distinct().collect()}


def test_both_standings_read_one_fact_that_is_built_once_and_by_season(spark, tables_dir):
    core.driver_standings(spark, tables_dir)
    first = _files(spark, "gold.fact_results")
    core.constructor_standings(spark, tables_dir)
    assert _files(spark, "gold.fact_results") == first
    core.fact_results(spark, tables_dir)  # the next version takes the same folder
    assert {file.rsplit("/", 2)[0] for file in _files(spark, "gold.fact_results")} == {file.rsplit("/", 2)[0] for file in first}
    season = spark.table("gold.v_driver_standings").where("season = 2024")
    plan = season._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(season" in plan and {"season=2024"} == {file.split("/")[-2] for file in first if "season=2024" in file}


def test_a_changed_feed_is_built_anew(spark, tables_dir, tmp_path):
    feeds = FeedTables(spark, tables_dir)
    for name in ("results", "sprints", "drivers", "nationality_regions"):
        feeds.table(name).write.parquet(f"{tmp_path}/{name}.parquet")
    before = core.driver_standings(spark, str(tmp_path)).agg(F.sum("race_starts")).first()[0]
    feeds.table("results").where("season = 2024").withColumn("round", F.lit(99)).write.mode("append").parquet(f"{tmp_path}/results.parquet")
    assert core.driver_standings(spark, str(tmp_path)).agg(F.sum("race_starts")).first()[0] > before


def test_archived_standings_stay(spark, tables_dir, tmp_path):
    feeds = FeedTables(spark, tables_dir)
    for name in ("results", "sprints", "drivers", "nationality_regions"):
        feeds.table(name).write.parquet(f"{tmp_path}/{name}.parquet")
    first = spark_rows(core.archived_standings(spark, str(tmp_path)))
    assert first == spark_rows(core.driver_standings_for_season(spark, tables_dir))
    feeds.table("results").limit(0).write.mode("overwrite").parquet(f"{tmp_path}/results.parquet")
    assert spark_rows(core.archived_standings(spark, str(tmp_path))) == first
