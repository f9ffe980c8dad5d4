"""Competition ranking ("1224") that scales past one task per group.

``rank() OVER (PARTITION BY season ORDER BY points DESC)`` sends every row of
a season to one task, which then sorts it. Seasons are few and do not grow
with the data, so at scale that is a handful of tasks each sorting billions
of rows. The rank only depends on how many rows score strictly better, so it
is computed from a histogram of distinct scores instead:

1. count rows per (group, score)      - an aggregate with map-side combine;
2. rank = 1 + rows of better scores   - a window over distinct scores only;
3. join the rank back on (group, score).

Distinct scores per group are bounded by the score domain, not the row
count, so step 2 stays small and step 3 is usually a broadcast join chosen
by adaptive execution at runtime.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_within(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by_desc: Sequence[str],
    rank_col: str = "rank",
    null_groups: bool = True,
) -> DataFrame:
    """Add ``rank_col``: rank within ``partition_by`` by ``order_by_desc``
    descending, NULLs last; ties share a rank and leave a gap.

    Same result as ``rank()`` over the equivalent window. Pass
    ``null_groups=False`` when the partition columns are never NULL: the
    join back then uses plain equality, which lets a filter on a partition
    column (one season, say) reach both sides of the join.
    """
    keys = list(partition_by) + list(order_by_desc)
    scores = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    better = (
        Window.partitionBy(*partition_by)
        .orderBy(*[F.col(c).desc_nulls_last() for c in order_by_desc])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Partition columns keep their names on both sides: a filter on one of
    # them (a season, say) is then inferred for the histogram side too and
    # pushed through its window into the scan.
    scores = scores.select(
        *partition_by,
        *[F.col(c).alias(f"_score{i}") for i, c in enumerate(order_by_desc)],
        (F.coalesce(F.sum("_rows").over(better), F.lit(0)) + 1).cast("int").alias(rank_col),
    )
    left, right = df.alias("_rows_"), scores.alias("_ranks_")
    cond = None
    for p in partition_by:
        lcol, rcol = F.col(f"_rows_.{p}"), F.col(f"_ranks_.{p}")
        term = lcol.eqNullSafe(rcol) if null_groups else lcol == rcol
        cond = term if cond is None else cond & term
    for i, c in enumerate(order_by_desc):
        term = F.col(f"_rows_.{c}").eqNullSafe(F.col(f"_ranks_._score{i}"))
        cond = term if cond is None else cond & term
    return left.join(right, cond, "inner").select(
        *[F.col(f"_rows_.{c}") for c in df.columns], F.col(f"_ranks_.{rank_col}")
    )
