"""Comparing a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    out = []
    ts = {f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampType)}
    names = df.columns
    for r in df.select(*cols).collect():
        out.append(tuple(("ts", r[i]) if (n in ts and r[i] is not None) else r[i] for i, n in enumerate(names)))
    return names, out


def assert_same(df: DataFrame, data_dir: str, sql: str) -> None:
    names, got = spark_rows(df)
    dnames, want = duckdb_rows(data_dir, sql)
    assert names == dnames, (names, dnames)
    g = Counter(tuple(_norm(v) for v in r) for r in got)
    w = Counter(tuple(_norm(v) for v in r) for r in want)
    missing, extra = w - g, g - w
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]} (got {len(got)} want {len(want)})"


def assert_same_frames(got: DataFrame, want: DataFrame) -> None:
    """Two Spark results hold the same rows with the same multiplicity (column order by name)."""
    cols = want.columns
    assert sorted(got.columns) == sorted(cols), (got.columns, cols)
    _, g = spark_rows(got.select(*cols))
    _, w = spark_rows(want)
    gc = Counter(tuple(_norm(v) for v in r) for r in g)
    wc = Counter(tuple(_norm(v) for v in r) for r in w)
    missing, extra = wc - gc, gc - wc
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]} (got {len(g)} want {len(w)})"
