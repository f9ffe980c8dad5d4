"""Championship lead changes against a brute-force replay of every season."""

import os
from collections import defaultdict

import pytest

from pitwall.jobs import core, reports
from tests.conftest import data_root


def _brute_force(fact_rows):
    per = defaultdict(lambda: defaultdict(lambda: defaultdict(float)))
    has = defaultdict(lambda: defaultdict(set))
    rounds = defaultdict(set)
    for r in fact_rows:
        rounds[r["season"]].add(r["round"])
        has[r["season"]][r["driver_id"]].add(r["round"])
        if r["points"] is not None:
            per[r["season"]][r["driver_id"]][r["round"]] += r["points"]
    out = {}
    for season, rs in rounds.items():
        prev, changes, led = None, 0, set()
        for rnd in sorted(rs):
            totals = {}
            for d, entered in has[season].items():
                if min(entered) > rnd:
                    continue
                pts = [p for x, p in per[season][d].items() if x <= rnd]
                totals[d] = sum(pts) if pts else None
            known = [v for v in totals.values() if v is not None]
            best = max(known) if known else None
            lead = {d for d, v in totals.items() if v == best}
            if prev is not None and lead != prev:
                changes += 1
            prev = lead
            led |= lead
        out[season] = (len(rs), changes, len(led))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_leader_changes_match_a_replay(spark, folder):
    tables_dir = os.path.join(data_root(), folder)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {folder} tables")
    fact = core.fact_results(spark, tables_dir)
    want = _brute_force(fact.select("season", "round", "driver_id", "points").collect())
    got = {
        r["season"]: (r["rounds"], r["leader_changes"], r["leaders"])
        for r in reports.points_leader_changes(spark, tables_dir).collect()
    }
    assert got == want
