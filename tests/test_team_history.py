"""Team and driver histories against values worked out by hand."""

import pytest

from pitwall.plans import reports
from pitwall.plans.corrections import corrections_impact

RESULT = "season int, round int, driver_id string, constructor_id string, finish_position int"
STANDINGS = "season int, constructor_id string, total_points double, number_of_wins bigint, number_of_podiums bigint, standing int"


def test_team_history_skips_missed_seasons(spark):
    rows = [(2001, "a", 10.0, 1, 2, 1), (2003, "a", 4.5, 0, 1, 3), (2004, "a", None, 0, 0, 4), (2003, "b", None, 0, 0, 5)]
    found = reports.constructor_history(spark.createDataFrame(rows, STANDINGS)).collect()
    got = {(row.season, row.constructor_id): tuple(row)[6:] for row in found}
    assert got == {
        (2001, "a"): (None, None, None, 10.0, 1, 2, 1, 1),
        (2003, "a"): (2001, -5.5, -2, 14.5, 1, 3, 1, 2),
        (2004, "a"): (2003, None, -1, 14.5, 1, 3, 1, 3),
        (2003, "b"): (None, None, None, None, 0, 0, 0, 1),
    }


def test_records_are_broken_not_equalled(spark):
    rows = [
        (2001, 1, "x", "t", 1), (2001, 1, "y", "t", 2), (2001, 1, "z", "u", 9),
        (2001, 2, "y", "t", 1), (2001, 2, "x", "t", 3),
        (2002, 1, "y", "u", 1), (2002, 1, "x", "t", None),
    ]
    found = reports.career_record_progression(spark.createDataFrame(rows, RESULT))
    assert {tuple(row) for row in found.collect()} == {
        ("wins", 2001, 1, "x", 1, 0), ("wins", 2002, 1, "y", 2, 1),
        ("podiums", 2001, 1, "x", 1, 0), ("podiums", 2001, 1, "y", 1, 0),
        ("podiums", 2001, 2, "x", 2, 1), ("podiums", 2001, 2, "y", 2, 1),
        ("podiums", 2002, 1, "y", 3, 2),
    }


@pytest.mark.parametrize("turn", [1, -1])
def test_a_correction_swaps_the_champions(spark, turn):
    schema = "season int, round int, driverId string, constructorId string, position int, points float, file_time timestamp"
    rows = [
        "2001, 1, 'x', 't', 1, 10, '2001-05-01'", "2001, 1, 'y', 't', 2, 6, '2001-05-01'",
        "2001, 1, 'x', 't', null, 0, '2001-05-09'", "2001, 1, 'y', 't', 1, 10, '2001-05-09'",
        "2001, 2, 'x', 't', 3, 4, '2001-06-01'", "2001, 2, 'x', 't', 3, 4, '2001-06-01'", "2001, 2, null, 't', 1, 10, '2001-06-01'",
    ]
    names = [field.split()[0] for field in schema.split(", ")]
    casts = [f"CAST({name} AS {field.split()[1]}) AS {name}" for name, field in zip(names, schema.split(", "))]
    feed = spark.sql(f"SELECT * FROM VALUES {', '.join(f'({row})' for row in rows[::turn])} AS t({', '.join(names)})").selectExpr(*casts)
    found = corrections_impact(feed, feed.limit(0))
    assert {tuple(row) for row in found.collect()} == {(2001, "x", 14.0, 4.0, 1, 2, 1), (2001, "y", 6.0, 10.0, 2, 1, 1)}
