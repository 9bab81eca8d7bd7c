"""Compare a Spark result with reference SQL run by DuckDB over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duck_rows(sf_dir: str, sql: str):
    con = duckdb.connect()
    for f in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(f)[:-8]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def compare(df, sf_dir: str, sql: str, show: int = 5):
    """Return a list of problems (empty when equal as multisets)."""
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(sf_dir, sql)
    problems = []
    if [c.lower() for c in scols] != [c.lower() for c in dcols]:
        problems.append(f"columns differ: spark={scols} duck={dcols}")
    a = sorted((_norm(r) for r in srows), key=repr)
    b = sorted((_norm(r) for r in drows), key=repr)
    if len(a) != len(b):
        problems.append(f"row counts differ: spark={len(a)} duck={len(b)}")
    if a != b:
        from collections import Counter
        ca, cb = Counter(a), Counter(b)
        only_s = list((ca - cb).elements())[:show]
        only_d = list((cb - ca).elements())[:show]
        problems.append(f"rows differ; spark only: {only_s}; duck only: {only_d}")
    return problems
