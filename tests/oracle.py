"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = (
    "sale_drops",
    "held_sales",
    "product_list",
    "vendor_dump",
    "usd_rates",
    "published_sales",
)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        p = Path(tables_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, f"{round(v, 6):.6f}" if abs(v) < 1e12 else f"{v:.9e}")
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return (1, f"{float(v):.6f}")
    if isinstance(v, dt.datetime):
        return (2, v.isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    if hasattr(v, "__float__") and not isinstance(v, (str, bool)):
        return (1, f"{round(float(v), 6):.6f}")
    return (4, str(v))


def canonical(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same(spark_df, tables_dir: str, sql: str) -> int:
    cols, expected = duckdb_rows(tables_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    a, b = canonical(got), canonical(expected)
    if a != b:
        sa, sb = set(a), set(b)
        only_spark = [r for r in a if r not in sb][:5]
        only_duck = [r for r in b if r not in sa][:5]
        raise AssertionError(
            f"rows differ: spark={len(a)} duckdb={len(b)}\nonly spark: {only_spark}\nonly duckdb: {only_duck}"
        )
    return len(a)
