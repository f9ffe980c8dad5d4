"""The command line: land, refresh and run one job."""

import pytest

from pitwall.__main__ import find_job, main
from pitwall.jobs import reports
from tests.oracle import spark_rows


def test_job_command_writes_the_job_result(spark, tables_dir, tmp_path, capsys):
    out = str(tmp_path / "summary")
    assert main(["job", "season_summary", "--tables", tables_dir, "--out", out]) == 0
    assert spark_rows(spark.read.parquet(out)) == spark_rows(reports.season_summary(spark, tables_dir))


def test_land_then_refresh_prints_every_table(spark, tables_dir, tmp_path, capsys):
    landing = str(tmp_path / "landing")
    assert main(["land", "--tables", tables_dir, "--landing", landing]) == 0
    capsys.readouterr()
    lookup = f"{tables_dir}/nationality_regions.parquet"
    assert main(["refresh", "--landing", landing, "--lookup", lookup, "--warehouse", str(tmp_path / "wh")]) == 0
    lines = [line.split("\t") for line in capsys.readouterr().out.strip().splitlines()]
    assert len(lines) == 19 and {name for name, _ in lines} >= {"gold.fact_results", "gold.v_driver_standings"}


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
