"""Equi-joins of the star schema and the checks that go with them.

No join here carries a broadcast hint: with adaptive execution on, Spark
measures each side at runtime and broadcasts only a side below
``spark.sql.autoBroadcastJoinThreshold``, falling back to a shuffle join
(with skew splitting) when a dimension grows past it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.keys import dedupe_by_key


def join_parent(child: DataFrame, parent: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Inner equi-join: child rows without a parent are dropped."""
    return child.join(parent, on=on, how="inner")


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: str,
    on_duplicate: str = "keep",
) -> DataFrame:
    """Left equi-join to a lookup table.

    A row with no matching lookup key keeps NULL lookup columns. When a key
    is listed more than once, ``on_duplicate`` decides:

    * ``"keep"``: one output row per matching lookup row (rows multiply);
    * ``"resolve"``: the lookup is first reduced to one row per key, taking
      the smallest value of its other columns;
    * ``"error"``: fail if the lookup has a repeated key.
    """
    if on_duplicate == "resolve":
        others = [c for c in lookup.columns if c != on]
        lookup = dedupe_by_key(lookup, [on], [(c, True) for c in others])
    elif on_duplicate == "error":
        repeated = lookup.groupBy(on).count().filter(F.col("count") > 1).limit(1).collect()
        if repeated:
            raise ValueError(f"lookup key {on}={repeated[0][on]!r} is listed more than once")
    elif on_duplicate != "keep":
        raise ValueError(f"unknown on_duplicate mode: {on_duplicate}")
    return df.join(lookup, on=on, how="left")


def orphans(
    child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None
) -> DataFrame:
    """Child key values with no exactly equal parent key, with row counts.

    NULL child keys never match and are reported as a value of their own.
    Child rows are counted per key before the anti-join, so the join sees
    one row per distinct key (map-side combined) rather than every child row,
    and a hot key costs no more than any other.
    """
    parent_key = parent_key or child_key
    per_key = child.groupBy(F.col(child_key).alias("orphan_key")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    keys = parent.select(F.col(parent_key).alias("_pk")).distinct()
    return per_key.join(keys, per_key["orphan_key"] == keys["_pk"], "left_anti")
