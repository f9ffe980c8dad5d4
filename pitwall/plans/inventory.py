"""Landing inventory: the files of a landing area as a table.

Listing is done by Spark's ``binaryFile`` source with the file contents
pruned away, so the listing itself runs on the cluster's file index and
nothing is read but metadata. Files whose names start with ``_`` or ``.``
are skipped by Spark's listing; zero-byte files are dropped here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.session import hadoop_fs


def landing_inventory(spark: SparkSession, root: str) -> DataFrame:
    """One row per data file below ``root``: relative path, feed and size.

    The listing's paths are fully qualified and not URL-encoded; the root is
    qualified the same way and cut off the front.
    """
    fs, root_path = hadoop_fs(spark, root)
    prefix = fs.makeQualified(root_path).toString().rstrip("/") + "/"
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(root)
        .select("path", "length")
        .where(F.col("length") > 0)
    )
    relative = F.when(
        F.col("path").startswith(prefix), F.expr(f"substring(path, {len(prefix) + 1})")
    ).otherwise(F.col("path"))
    rel = files.select(relative.alias("path"), F.col("length").alias("size_bytes"))
    first = F.split(F.col("path"), "/").getItem(0)
    feed = F.regexp_replace(first, r"\.[^.]*$", "")
    return rel.select("path", feed.alias("feed"), "size_bytes")
