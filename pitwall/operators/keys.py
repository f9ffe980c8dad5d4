"""Key handling: required keys, deterministic one-row-per-key, key audits.

One row per key is computed as a grouped ``min`` over a struct whose leading
fields encode the survivor order. Being an aggregate, it gets Spark's partial
(map-side) aggregation: a key repeated a million times is reduced to one row
per map task before the shuffle, so no single task ever receives a hot key's
full row set, which a ``row_number()`` window would require.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, NumericType, StructType, TimestampType

OrderSpec = Sequence[tuple[str | Column, bool]]


def require_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows where any key part is NULL (empty strings pass)."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond)


def null_key_condition(keys: Sequence[str]) -> Column:
    """True when any key part is NULL."""
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def _sort_parts(df: DataFrame, order_by: OrderSpec) -> list[Column]:
    """Struct fields that sort ascending in the requested order, NULLs last."""
    parts: list[Column] = []
    for i, (expr, ascending) in enumerate(order_by):
        c = F.col(expr) if isinstance(expr, str) else expr
        parts.append(c.isNull().alias(f"_n{i}"))
        if ascending:
            parts.append(c.alias(f"_v{i}"))
        else:
            if isinstance(expr, str) and not isinstance(df.schema[expr].dataType, NumericType):
                raise ValueError(f"descending survivor order needs a numeric column: {expr}")
            parts.append((-c).alias(f"_v{i}"))
    return parts


def dedupe_by_key(
    df: DataFrame, keys: Sequence[str], order_by: OrderSpec = (), read_apart: Sequence[int] = ()
) -> DataFrame:
    """Keep one row per key: the first row in ``order_by`` order.

    ``order_by`` lists (column, ascending) pairs; NULLs always sort last.
    Rows with NULL key parts form groups of their own, NULL matching NULL.
    Columns keep their order and types.

    The survivor's first ``n`` ordering columns are the least that any row has there,
    whatever comes after them. With ``read_apart`` they are found apart for each ``n`` it
    lists (ascending; -1: all but the last), so that a reader of only those columns sorts and
    shuffles no others.
    """
    parts = _sort_parts(df, order_by)
    # Columns that order the survivors are read back from their ordering fields,
    # so that each column is shuffled once.
    kept = {c: F.col(c) for c in keys}
    bests, start = {}, 0
    for end in [*[len(order_by[:n]) for n in read_apart], len(order_by)]:
        best = f"_best{end}"
        for i, (expr, ascending) in enumerate(order_by[start:end], start):
            if isinstance(expr, str) and expr not in kept:
                value = F.col(f"{best}._v{i}")
                kept[expr] = value if ascending else -value
        bests[best], start = parts[: 2 * end], end
    others = [c for c in df.columns if c not in kept]
    bests[best] = [*parts, *[F.col(c).alias(f"_c{i}") for i, c in enumerate(others)]]
    kept |= {c: F.col(f"{best}._c{i}") for i, c in enumerate(others)}
    found = df.groupBy(*keys).agg(*[F.min(F.struct(*fields)).alias(name) for name, fields in bests.items()])
    return found.select(*[kept[c].alias(c) for c in df.columns])


def distinct_rows(df: DataFrame, count_as: str | None = None) -> DataFrame:
    """Remove rows that are identical in every column, NULL equal to NULL.

    ``count_as`` names a further column for how often each row was there.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_as)) if count_as else df.distinct()


def row_digest(df: DataFrame) -> Column:
    """16 bytes that stand for all of a row's values: equal for equal rows, NULL equal to NULL.

    Other rows have others: that two of a trillion rows share theirs has a chance below 1e-14.
    """

    def text(value: Column, kind: DataType) -> Column:
        if isinstance(kind, StructType):
            shown = F.when(value.isNotNull(), F.concat(*[text(value[f.name], f.dataType) for f in kind.fields]))
        elif isinstance(kind, TimestampType):
            shown = F.unix_micros(value).cast("string")
        elif isinstance(kind, FractionalType):
            shown = F.when(value == 0, "0").otherwise(value.cast("string"))
        else:
            shown = value.cast("string")
        # With its length before it, no text can be taken for two.
        return F.coalesce(F.concat(F.length(shown).cast("string"), F.lit(":"), shown), F.lit("-"))

    return F.unhex(F.md5(F.concat(*[text(df[f.name], f.dataType) for f in df.schema.fields])))


def key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per key value, NULL parts grouped together."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))


def audit_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that repeat or have a NULL part, with their row counts."""
    return (
        key_counts(df, keys)
        .withColumn("has_null", null_key_condition(keys))
        .filter((F.col("rows") > 1) | F.col("has_null"))
    )
