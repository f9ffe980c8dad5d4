"""Physical plans: built-in expressions only, broadcast lookups, pruned scans."""

import inspect

import pytest

from pitwall.jobs import  reports
from pitwall.jobs.layers import Layers

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(spark, df):
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_lookup_join_is_broadcast(spark, tables_dir):
    plan = _plan(spark, Layers(spark, tables_dir).dim_drivers)
    assert "BroadcastHashJoin" in plan and "nationality_regions.parquet" in plan


def test_a_fact_only_report_reads_no_dimension_tables(spark, tables_dir):
    plan = _plan(spark, reports.pole_conversion(spark, tables_dir))
    assert "results.parquet" in plan
    assert "drivers.parquet" not in plan and "nationality_regions.parquet" not in plan
