"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.texts import stored


def _towards_least(edges: DataFrame) -> DataFrame:
    """Each (u, v) with ``low``, the least v of its u."""
    least = stored(edges.groupBy("u").agg(F.min("v").alias("low")))  # Spark splits a hub only if this side is stored
    return edges.join(least, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked number as ``node`` with the least number it reaches, ``component``.

    ``links`` has two long columns. Repeated links, either direction and links of a
    number to itself are allowed; links with a null are ignored. Alternates between
    linking all larger neighbours, then all smaller ones, to the least neighbour,
    until every number is linked to its component's least alone. Both steps keep
    components as they are, and no step holds the neighbours of a number together.
    """
    a, b = (F.col(name) for name in links.columns)
    edges = stored(links.filter(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        large = _towards_least(both).filter("v > u").select(F.col("v").alias("u"), F.least("u", "low").alias("v"))
        small = _towards_least(large.distinct())
        ends = F.explode(F.array(F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v"))))
        edges = stored(small.select(ends.alias("edge")).select("edge.*").filter("u != v").distinct())
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
