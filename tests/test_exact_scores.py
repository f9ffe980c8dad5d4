"""Scores with fractions rank alike whatever order their rows are added in."""

from pyspark.sql import functions as F

from pitwall.functions import sum_points
from pitwall.jobs import core, reports
from pitwall.operators.ranking import rank_within


def test_equal_fractional_sums_tie_and_no_row_is_lost(spark):
    parts = [0.1, 0.2, 0.3, 8.14, 1e-3, 0.7]
    rows = [(driver, points) for driver, order in (("a", parts), ("b", parts[::-1]), ("c", parts[3:] + parts[:3])) for points in order]
    rows += [(f"d{i}", 8.14 + i / 10) for i in range(30)]
    df = spark.createDataFrame(rows, "driver string, points double").repartition(5, F.rand(1))
    totals = df.groupBy(F.lit(1).alias("season"), "driver").agg(sum_points("points").alias("total"))
    ranked = {row.driver: row["rank"] for row in rank_within(totals, ["season"], ["total"]).collect()}
    assert len(ranked) == 33 and ranked["a"] == ranked["b"] == ranked["c"]


def test_standings_and_silver_tables_are_in_the_catalog(spark, tables_dir):
    returned = core.silver_results(spark, tables_dir)
    removed = {row.key: row.value for row in spark.sql("SHOW TBLPROPERTIES silver.results").collect()}["rows_removed"]
    bronze = spark.read.parquet(f"{tables_dir}/results.parquet").count()
    assert spark.table("silver.results").count() == returned.count() == bronze - int(removed)
    assert returned.where(~F.col("source_file").startswith(tables_dir)).count() == 0
    assert core.driver_standings(spark, tables_dir).count() == spark.table("gold.v_driver_standings").count() > 0


def test_rivalry_keeps_the_driver_it_is_given(spark, tables_dir):
    someone = core.fact_results(spark, tables_dir).where("session_type = 'RACE' AND not is_win").orderBy("driver_id").first().driver_id
    found = reports.driver_rivalry(spark, tables_dir, driver_a=someone)
    assert set(found.columns) and {row[column] for row in found.collect() for column in found.columns if column == "driver_a"} <= {someone}
