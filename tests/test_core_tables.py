import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from pitwall.jobs import core
from tests.oracle import duck

CORE = [
    "silver_circuits",
    "silver_races",
    "silver_constructors",
    "silver_drivers",
    "silver_results",
    "silver_sprints",
    "ref_nationality_region",
    "dim_races",
    "dim_drivers",
    "dim_constructors",
    "fact_results",
    "driver_standings",
    "constructor_standings",
    "driver_standings_for_season",
    "constructor_standings_for_season",
    "standings_as_of_date",
]


@pytest.fixture(scope="module")
def con(tables_dir):
    return duck(tables_dir)


def test_another_session_leaves_the_tables_alone(spark, tables_dir):
    found = core.ref_nationality_region(spark, tables_dir)
    files = {row.file for row in found.select(F.input_file_name().alias("file")).distinct().collect()}
    code = """
import sys
from pyspark.sql import SparkSession, functions as F
from pitwall.jobs import core
conf = {"spark.ui.enabled": "false", "spark.sql.warehouse.dir": sys.argv[1]}
spark = SparkSession.builder.master("local[1]").config(map=conf).getOrCreate()
print(core.ref_nationality_region(spark, sys.argv[2]).select(F.input_file_name()).first()[0])
"""
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    # A session of its own in another process, as when two jobs run side by side.
    other = subprocess.run([sys.executable, "-c", code, warehouse, tables_dir], capture_output=True, text=True, check=True)
    assert other.stdout.split()[-1].startswith("file:") and other.stdout.split()[-1] not in files
    assert found.count() == spark.read.parquet(*files).count() > 0
