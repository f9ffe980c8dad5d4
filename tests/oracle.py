"""Compare a Spark DataFrame with a DuckDB query over the same feed tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from pitwall.jobs import sql as reference_sql
from pitwall.sources.tables import TABLES


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def duck_rows(con, query, drop=()):
    rel = con.sql(query)
    cols = [c for c in rel.columns if c not in drop]
    res = con.sql(query).fetchall()
    idx = [rel.columns.index(c) for c in cols]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in res)


def assert_matches(df, con, name, drop=("ingestion_timestamp",)):
    query = reference_sql.compose(name)
    rel = con.sql(query)
    assert [c for c in df.columns] == list(rel.columns), (df.columns, rel.columns)
    got = spark_rows(df, drop)
    want = duck_rows(con, query, drop)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{name}: {sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
