"""Title odds and similar careers against plain versions of themselves."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timezone
from itertools import product

import numpy as np
import pytest
from pitwall.plans.odds import title_odds

FEED = "season int, round int, driverId string, constructorId string, position int, points float, file_time timestamp"
NOON = datetime(2026, 1, 1, 12, tzinfo=timezone.utc)


def feed(spark, *rows):
    return spark.createDataFrame([(*row, NOON) for row in rows], FEED)


def plain_odds(taken, left):
    """Every ending of the season, each as likely as the next."""
    won, endings = defaultdict(float), 0
    for ending in product(*[product(rounds, repeat=left) for rounds in taken.values()]):
        final = [sum(rounds) + sum(more) for rounds, more in zip(taken.values(), ending)]
        best = [name for name, total in zip(taken, final) if total == max(final)]
        endings += 1
        for name in best:
            won[name] += 1 / len(best)
    return {name: won[name] / endings for name in taken}


def test_odds_equal_those_of_all_endings(spark):
    taken = {"a": (10.0, 0.5, 6.0), "b": (6.0, 6.0, 3.1), "c": (0.0, 10.0, 0.0), "d": (0.0, 0.0, 0.0)}
    rows = [(2026, r, name, "t", 1, points) for name, rounds in taken.items() for r, points in enumerate(rounds, 1) if points or r == 2]
    rows += [(2026, 4, "a", "t", 1, 99.0), (2025, 1, "z", "t", 1, 99.0), (2026, None, "z", "t", 1, 9.0), (2026, 2, "d", "u", None, None)]
    races = spark.createDataFrame([(" 2026", 1), ("2026", 4), ("2026 ", 4), ("2026", 5), ("2026", None), ("2025", 6)], "season string, round int")
    found = {row.driver_id: row for row in title_odds(feed(spark, *rows), feed(spark), races, 2026, 3).collect()}
    for name, chance in plain_odds(taken, 2).items():
        assert found[name].title_probability == pytest.approx(chance, abs=0.01)
        assert found[name].points == pytest.approx(sum(taken[name]), abs=1e-6)
        assert found[name].expected_points == pytest.approx(sum(taken[name]) * 5 / 3, abs=1e-6)
    assert found.keys() == taken.keys()


def test_odds_without_rounds_to_come_or_results(spark):
    races = spark.createDataFrame([("2026", 1)], "season string, round int")
    done = title_odds(feed(spark, (2026, 1, "a", "t", 1, 5.0), (2026, 1, "b", "t", 1, 5.0), (2026, 1, "c", "t", 3, None)), feed(spark), races, 2026, 1)
    assert sorted(map(tuple, done.collect())) == [("a", 5.0, 5.0, 0.5), ("b", 5.0, 5.0, 0.5), ("c", 0.0, 0.0, 0.0)]
    assert title_odds(feed(spark), feed(spark), races, 2026, 1).collect() == []


def plain_careers(rows):
    entries = {}
    for season, round_, driver, team, position, _ in rows:
        if None not in (season, round_, driver, team, position):
            key = (season, round_, driver, team)
            entries[key] = min(position, entries.get(key, position))
    race, scores = defaultdict(list), defaultdict(list)
    for (season, round_, *_), position in entries.items():
        race[season, round_].append(position)
    for (season, round_, driver, _), position in entries.items():
        places = race[season, round_]
        if len(places) > 1:
            scores[driver, season].append(sum(p > position for p in places) / (len(places) - 1))
    careers = defaultdict(list)
    for driver, season in sorted(scores):
        careers[driver].append(np.mean(scores[driver, season]))
    return careers
