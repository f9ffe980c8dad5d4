"""Readers, scalar functions and generic operators on small hand-made inputs."""

import os
import random
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions import join_name, title_case
from pitwall.operators.keys import dedupe_by_key
from pitwall.operators.ranking import rank_within


def _write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


SCHEMA = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.IntegerType())])


def test_title_case_and_join_name(spark):
    df = spark.createDataFrame(
        [("USA", None, "b"), ("são paulo", None, None), ("70th anniversary", "a", "b"), (None, "x", None)],
        "s string, g string, f string",
    )
    got = df.select(title_case("s").alias("t"), join_name("g", "f").alias("n")).collect()
    assert [r["t"] for r in got] == ["Usa", "São Paulo", "70th Anniversary", None]
    assert [r["n"] for r in got] == ["b", "", "a b", "x"]


def test_rank_within_equals_window_rank(spark):
    rng = random.Random(7)
    rows = [
        (rng.choice([1, 2, 3]), rng.choice([None, 0.0, 1.5, 10.0, 25.0]), rng.choice([None, 0, 1, 2]))
        for _ in range(400)
    ]
    df = spark.createDataFrame(rows, "g int, p double, w int").withColumn("id", F.monotonically_increasing_id())
    ours = rank_within(df, ["g"], ["p", "w"], "r")
    w = Window.partitionBy("g").orderBy(F.col("p").desc_nulls_last(), F.col("w").desc_nulls_last())
    theirs = df.withColumn("r", F.rank().over(w))
    assert sorted(map(tuple, ours.select("id", "r").collect())) == sorted(
        map(tuple, theirs.select("id", "r").collect())
    )


def test_dedupe_keeps_first_in_order_with_nulls_last_and_null_keys_grouped(spark):
    df = spark.createDataFrame(
        [("k", None, 1), ("k", 2, 5), ("k", 2, 9), (None, 3, 1), (None, 1, 1)],
        "key string, pos int, pts int",
    )
    got = dedupe_by_key(df, ["key"], [("pos", True), ("pts", False)]).collect()
    assert sorted((r["key"] or "", r["pos"], r["pts"]) for r in got) == [("", 1, 1), ("k", 2, 9)]


def test_dedupe_of_a_hot_key_is_partially_aggregated(spark):
    # One key holding most rows: the plan combines it before the shuffle.
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("key"),
        (F.col("id") % 17).cast("int").alias("v"),
    )
    out = dedupe_by_key(df, ["key"], [("v", True)])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan
    assert out.where("key = 'hot'").collect()[0]["v"] == 0
