"""Shards of even size, cut at sampled splitters.

Records are range-partitioned by a key. The ranges' exact sizes then tell in which of
them a shard ends, and where.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.ranges import constants, ordered


def shard(docs: DataFrame, shards: int, size: Column, by: list[Column]) -> DataFrame:
    """Put every row into a shard from 0 on, all with nearly the same total ``size``.

    Returns the rows with ``shard`` and ``slot``, their place in it, gapless from 0.
    Shards follow the order of ``by``, so rows with equal keys lie together; only where
    a shard is full do they go on in the next. A shard's size differs from the mean by
    no more than its largest row. ``size`` is a whole number, 0 or more; a null counts
    as 0. Repeated rows and null keys are placed like any other. Columns named ``shard``
    or ``slot`` in the rows are replaced. Fewer rows than shards leave some empty.
    """
    order = ordered(docs.drop("shard", "slot"), by, F.coalesce(size, F.lit(0)))
    total = max(order.total, 1)
    # A row belongs where its middle lies. Halves are avoided by counting everything twice.
    number = F.expr(f"(2 * before + weight) * {shards} div {2 * total}")
    found = order.rows.withColumn("shard", F.least(number, F.lit(shards - 1)).cast("int"))

    # Rows before a shard: all of earlier ranges, and those of earlier shards in the range where it begins.
    begins = [order.range_at(-(-number * total // shards)) for number in range(shards)]
    cut = found.filter(F.col("range").isin(begins)).groupBy("range", "shard").agg(F.count("*").alias("n")).collect()
    first = [order.starts[at][0] + sum(row.n for row in cut if row.range == at and row.shard < number) for number, at in enumerate(begins)]
    slot = F.col("number") - F.get(constants(first, "long"), F.col("shard"))
    return found.select("row.*", "shard", slot.alias("slot"))
