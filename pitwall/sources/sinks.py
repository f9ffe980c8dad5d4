"""Table and view sinks in the session catalog, one namespace per layer.

Tables are external: their data lives at an explicit path below a warehouse
root, so a new session (or a catalog that forgot them) can overwrite the same
location instead of failing on a leftover folder. Overwrites replace the
whole table; a job stopped part-way is recovered by running it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pitwall.session import hadoop_fs


def ensure_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create the namespace (database) if absent."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{location}'")


def table_path(warehouse: str, name: str) -> str:
    """The data folder of table ``layer.table`` below the warehouse root."""
    namespace, table = name.split(".")
    return f"{warehouse.rstrip('/')}/{namespace}/{table}"


def write_overwrite(
    df: DataFrame, name: str, warehouse: str, fmt: str = "parquet", partition_by=(), as_they_lie: bool = False
) -> int:
    """Create or fully replace table ``name`` (``layer.table``); return its row count.

    The count is observed while the rows are written, so it costs no second
    pass over the data. With ``partition_by`` every value gets few files of even
    size, and those of values that are gone are removed. ``as_they_lie`` says that the rows
    of a value are in few tasks already, so that they need not move.
    """
    spark = df.sparkSession
    namespace = name.split(".")[0]
    ensure_namespace(spark, namespace, f"{warehouse.rstrip('/')}/{namespace}")
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "VIEW":
        spark.sql(f"DROP VIEW {name}")
    rows = Observation(f"rows_{name.replace('.', '_')}")
    dealt = df.hint("rebalance", *partition_by) if partition_by and not as_they_lie else df
    observed = dealt.observe(rows, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("overwrite").format(fmt).option("path", table_path(warehouse, name))
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "static")
    writer.saveAsTable(name)
    return int(rows.get["rows"])


def replace_partitions(df: DataFrame, name: str, partition_by: str) -> None:
    """Replace those partitions of table ``name`` that ``df`` has rows for; the others stay as they are."""
    spark = df.sparkSession
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition_by).parquet(location)
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)


def write_create_only(df: DataFrame, name: str, warehouse: str, fmt: str = "parquet") -> None:
    """Create table ``name``, failing if it already exists."""
    spark = df.sparkSession
    namespace = name.split(".")[0]
    ensure_namespace(spark, namespace, f"{warehouse.rstrip('/')}/{namespace}")
    df.write.mode("errorifexists").format(fmt).option(
        "path", table_path(warehouse, name)
    ).saveAsTable(name)


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Let table ``name`` (``layer.table``) show the Parquet files below ``path``, partitions included.

    An external table of that name at another path is replaced in the catalog;
    its files stay. A managed one raises an error, as its files would go with it.
    """
    fs, folder = hadoop_fs(spark, path)
    location = fs.makeQualified(folder).toString()
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name.split('.')[0]}")
    if spark.catalog.tableExists(name):
        about = {row.col_name: row.data_type for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
        if about["Type"] == "MANAGED":
            raise ValueError(f"{name} is a managed table; drop it first to register {path}")
        if about["Location"] != location:
            spark.sql(f"DROP TABLE {name}")
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=location, source="parquet")
    if any(column.isPartition for column in spark.catalog.listColumns(name)):
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def show_files(spark: SparkSession, name: str, path: str, columns: list[str]) -> None:
    """Let ``name`` (``layer.table``) show ``columns`` of the Parquet files below ``path``, in that order.

    Readers then see the table's own columns only, wherever its partition columns and the
    job's bookkeeping are stored. An external table of that name leaves the catalog, its files
    stay. A managed one raises an error, as its files would go with it.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name.split('.')[0]}")
    if spark.catalog.tableExists(name):
        kind = spark.catalog.getTable(name).tableType
        if kind == "MANAGED":
            raise ValueError(f"{name} is a managed table; drop it first to show {path}")
        if kind != "VIEW":
            spark.sql(f"DROP TABLE {name}")
    publish_view(spark, name, f"SELECT {', '.join(columns)} FROM parquet.`{path}`")


def publish_view(spark: SparkSession, name: str, query: str) -> None:
    """Store ``query`` as a replaceable view; it is recomputed on every read."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
