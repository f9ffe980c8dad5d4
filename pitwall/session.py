"""Session helpers: shared work folders and recommended settings."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a deployment should start the session with. They are applied by
# whoever builds the session; the library never changes a running session's
# settings behind the caller's back.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Every file the library writes for its own bookkeeping (landing copies,
    stream checkpoints, materialised intermediates) lives below it, so that
    all executors see it and it survives the loss of any one machine.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir or call "
            "spark.sparkContext.setCheckpointDir(<shared path>)"
        )
    return path.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below the checkpoint root."""
    return f"{checkpoint_root(spark)}/pitwall/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a folder of its own below the checkpoint root and read it back.

    What is read later then survives lost executors, and Spark knows its size.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse, which other sessions may share."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def tables_root(spark: SparkSession) -> str:
    """The folder of the session's tables, where each has one folder that its next version replaces.

    Sessions that share a catalog share their tables' folders. One with a catalog of its own keeps
    its tables apart in the warehouse: others that run at the same time can't replace its files.
    """
    root = warehouse_root(spark)
    shared = spark.conf.get("spark.sql.catalogImplementation") == "hive"
    return root if shared else f"{root}/{spark.sparkContext.applicationId}"


def state_of(spark: SparkSession, *paths: str) -> str:
    """Text that changes whenever files below ``paths`` are added, removed or replaced."""
    found = []
    for path in paths:
        fs, folder = hadoop_fs(spark, path)
        size = fs.getContentSummary(folder)
        found.append(f"{path} {size.getFileCount()} {size.getLength()} {fs.getFileStatus(folder).getModificationTime()}")
    return ", ".join(found)


def hadoop_fs(spark: SparkSession, path: str):
    """Hadoop FileSystem and Path objects for ``path`` (driver side only)."""
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p
