"""Landing round trips, bronze loads, the full refresh and the inventory."""

import os

import pytest

from pitwall.jobs import core
from pitwall.sources import sinks


def test_rows_per_season_is_ordered_by_feed_then_season_nulls_first(spark):
    from pitwall.plans.quality import rows_per_season

    results = spark.createDataFrame([(2001,), (None,), (1999,), (2001,)], "season int")
    sprints = spark.createDataFrame([(2022,), (2021,)], "season int")
    got = [(r["feed"], r["season"], r["rows"]) for r in rows_per_season(results, sprints).collect()]
    assert got == [
        ("results", None, 1),
        ("results", 1999, 1),
        ("results", 2001, 2),
        ("sprints", 2021, 1),
        ("sprints", 2022, 1),
    ]


def test_create_only_write_refuses_an_existing_table(spark, tmp_path):
    from pitwall.sources import sinks

    df = spark.createDataFrame([(1,)], "x int")
    sinks.write_create_only(df, "gold.create_once", str(tmp_path))
    with pytest.raises(Exception, match="TABLE_OR_VIEW_ALREADY_EXISTS|already exists"):
        sinks.write_create_only(df, "gold.create_once", str(tmp_path))


def test_registered_table_moves_in_the_catalog_and_keeps_its_old_files(spark, tmp_path):
    from pitwall.sources import sinks

    old, new = str(tmp_path / "old"), str(tmp_path / "new")
    spark.range(3).write.parquet(old)
    spark.range(5).selectExpr("id", "id % 2 AS part").write.partitionBy("part").parquet(new)
    sinks.register_table(spark, "silver.moved", old)
    assert spark.table("silver.moved").count() == 3
    sinks.register_table(spark, "silver.moved", new)
    spark.range(2).selectExpr("id", "7 AS part").write.mode("append").partitionBy("part").parquet(new)
    sinks.register_table(spark, "silver.moved", new)
    assert spark.table("silver.moved").groupBy("part").count().count() == 3
    assert spark.table("silver.moved").count() == 7 and spark.read.parquet(old).count() == 3
    spark.range(1).write.saveAsTable("silver.managed")
    with pytest.raises(ValueError, match="managed"):
        sinks.register_table(spark, "silver.managed", new)
    assert spark.table("silver.managed").count() == 1


@pytest.mark.parametrize("job", [ core.silver_results])
def test_stored_results_are_moved_once_and_not_sorted_before(spark, tables_dir, monkeypatch, job):
    plans = {}
    write = sinks.write_overwrite

    def noted(df, name, *args, **kwargs):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, name, *args, **kwargs)

    monkeypatch.setattr(sinks, "write_overwrite", noted)
    job(spark, tables_dir)
    plan = plans["silver.results"]
    assert plan.count("Exchange") == 1
    assert "Sort" not in plan.split("Exchange")[1]
