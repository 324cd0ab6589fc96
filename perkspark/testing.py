"""Helpers to compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from perkspark.schemas import RAW_TABLES


def duckdb_rows(data_dir: str, sql: str):
    import duckdb
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is None else "", x if x is not None else 0)
                 for x in row)


def compare(spark_df, data_dir: str, sql: str) -> list[str]:
    """Differences between the Spark rows and the DuckDB rows, as readable lines (empty when equal)."""
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    dcols, rows = duckdb_rows(data_dir, sql)
    problems = []
    if [c.lower() for c in dcols] != [c.lower() for c in cols]:
        problems.append(f"columns differ: spark {cols} vs sql {dcols}")
        return problems
    want = [tuple(_norm(x) for x in r) for r in rows]
    g, w = sorted(got, key=_key), sorted(want, key=_key)
    if len(g) != len(w):
        problems.append(f"row counts differ: spark {len(g)} vs sql {len(w)}")
    gs, ws = set(g), set(w)
    missing = [r for r in w if r not in gs]
    extra = [r for r in g if r not in ws]
    for r in missing[:5]:
        problems.append(f"only in sql:   {r}")
    for r in extra[:5]:
        problems.append(f"only in spark: {r}")
    if (missing or extra) and not problems[:1]:
        problems.append("rows differ")
    return problems
