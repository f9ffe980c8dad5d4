"""Output schemas of the core tables: names, order and types."""

import pytest

from pitwall.jobs import core

STANDINGS = (
    "season int, {id} string, {name} string, nationality string, standing int, race_starts bigint, "
    "total_points double, number_of_wins bigint, number_of_podiums bigint"
)

EXPECTED = {
    "silver_circuits": "circuit_id string, circuit_name string, latitude double, longitude double, "
    "locality string, country_name string, ingestion_timestamp timestamp, source_file string",
    "silver_races": "season string, round int, url string, race_name string, date date, circuit_id string, "
    "ingestion_timestamp timestamp, source_file string",
    "silver_constructors": "constructor_id string, constructor_name string, nationality string, "
    "ingestion_timestamp timestamp, source_file string",
    "silver_drivers": "date_of_birth string, driver_id string, name struct<givenName:string,familyName:string>, "
    "nationality string, ingestion_timestamp timestamp, source_file string, driver_name string",
    "silver_results": "constructor_id string, race_date string, driver_id string, grid_position int, "
    "completed_laps int, car_number int, points float, finish_position int, finish_position_text string, "
    "race_name string, round int, season int, status string, ingestion_timestamp timestamp, source_file string",
    "dim_races": "season string, round int, race_name string, date date, circuit_name string, locality string, "
    "country_name string",
    "dim_drivers": "driver_id string, driver_name string, date_of_birth string, nationality string, "
    "nationality_region string",
    "dim_constructors": "constructor_id string, constructor_name string, nationality string, region string",
    "fact_results": "constructor_id string, driver_id string, grid_position int, completed_laps int, "
    "car_number int, points float, finish_position int, finish_position_text string, round int, season int, "
    "status string, session_type string, is_win boolean, is_podium boolean, has_points boolean",
    "driver_standings": STANDINGS.format(id="driver_id", name="driver_name"),
    "constructor_standings": STANDINGS.format(id="constructor_id", name="constructor_name"),
}


def _parse(spec):
    out = []
    depth, field = 0, ""
    for ch in spec + ",":
        if ch == "," and depth == 0:
            name, kind = field.strip().split(" ", 1)
            out.append((name, kind.strip()))
            field = ""
            continue
        depth += ch == "<"
        depth -= ch == ">"
        field += ch
    return out


@pytest.mark.parametrize("name", list(EXPECTED))
def test_output_schema(spark, tables_dir, name):
    df = getattr(core, name)(spark, tables_dir)
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    assert got == _parse(EXPECTED[name])
