"""Generated inputs checked against plain-Python brute force."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pitwall.operators.keys import dedupe_by_key
from pitwall.operators.ranking import rank_within

ROWS = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", None]),
        st.one_of(st.none(), st.sampled_from([0.0, 0.5, 1.0, 25.0])),
        st.one_of(st.none(), st.integers(0, 3)),
    ),
    min_size=1,
    max_size=40,
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _desc_key(v):
    # Descending with NULLs last, as a sortable pair.
    return (1, 0) if v is None else (0, -v)


@SETTINGS
@given(rows=ROWS)
def test_rank_within_matches_brute_force(spark, rows):
    data = [(i, g, p, w) for i, (g, p, w) in enumerate(rows)]
    df = spark.createDataFrame(data, "id int, g string, p double, w int")
    got = {r["id"]: r["r"] for r in rank_within(df, ["g"], ["p", "w"], "r").collect()}
    for i, g, p, w in data:
        mine = (_desc_key(p), _desc_key(w))
        better = sum(
            1 for _, g2, p2, w2 in data if g2 == g and (_desc_key(p2), _desc_key(w2)) < mine
        )
        assert got[i] == better + 1


@SETTINGS
@given(rows=ROWS)
def test_dedupe_keeps_exactly_the_first_row_of_each_key(spark, rows):
    df = spark.createDataFrame(rows, "k string, p double, w int")
    got = sorted(
        ((r["k"] or ""), r["p"], r["w"])
        for r in dedupe_by_key(df, ["k"], [("p", False), ("w", True)]).collect()
    )
    best = {}
    for k, p, w in rows:
        order = (_desc_key(p), (1, 0) if w is None else (0, w))
        if k not in best or order < best[k][0]:
            best[k] = (order, (k or "", p, w))
    assert got == sorted(v for _, v in best.values())
