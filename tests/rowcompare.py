"""Comparing a Spark result with rows from DuckDB, as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "change_messages",
    "table_contracts",
    "daily_orders",
    "daily_members",
    "daily_payments",
    "daily_deliveries",
    "job_history",
    "quality_summary",
)


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.7g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.7g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def json_norm(v):
    if v is None:
        return None
    try:
        return json.dumps(json.loads(v), sort_keys=True)
    except ValueError:
        return v


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def as_counter(columns, rows, json_columns=()):
    idx = [i for i, c in enumerate(columns) if c in json_columns]
    out = Counter()
    for r in rows:
        vals = list(r)
        for i in idx:
            vals[i] = json_norm(vals[i])
        out[tuple(norm(x) for x in vals)] += 1
    return out


def assert_same(spark_df, folder: str, sql: str, json_columns=()):
    dcols, drows = duck(folder, sql)
    scols = spark_df.columns
    assert scols == list(dcols), f"columns differ: {scols} vs {dcols}"
    srows = [tuple(r) for r in spark_df.collect()]
    a = as_counter(scols, srows, json_columns)
    b = as_counter(dcols, drows, json_columns)
    missing = b - a
    extra = a - b
    assert not missing and not extra, (
        f"{sum(extra.values())} rows only in Spark, e.g. {list(extra)[:3]}; "
        f"{sum(missing.values())} only in DuckDB, e.g. {list(missing)[:3]}"
    )
