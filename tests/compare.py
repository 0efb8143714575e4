"""Comparing a Spark result with a DuckDB result as unordered sets of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
import pyarrow as pa

TABLES = ("deposits", "withdrawals", "eth_transactions", "watchlist")


def duckdb_result(folder: str, sql: str) -> pa.Table:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.sql(sql).arrow().read_all() if hasattr(con.sql(sql).arrow(), "read_all") else con.sql(sql).arrow()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of(table: pa.Table, columns: list[str]) -> list[tuple]:
    cols = [table.column(c).to_pylist() for c in columns]
    return [tuple(_norm(c[i]) for c in cols) for i in range(table.num_rows)]


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def compare(spark_rows: list[tuple], duck_rows: list[tuple], key_idx: list[int], rel: float = 1e-9, abs_tol: float = 1e-9):
    """Differences between two row lists, matched on the key columns; empty when equal."""
    problems = []
    if len(spark_rows) != len(duck_rows):
        problems.append(f"row counts differ: spark {len(spark_rows)} vs duckdb {len(duck_rows)}")
    def by_key(rows):
        out = {}
        for r in rows:
            out.setdefault(tuple(r[i] for i in key_idx), []).append(r)
        return out
    s, d = by_key(spark_rows), by_key(duck_rows)
    for k in sorted(set(s) | set(d), key=_sort_key):
        a, b = sorted(s.get(k, []), key=_sort_key), sorted(d.get(k, []), key=_sort_key)
        if len(a) != len(b):
            problems.append(f"key {k}: {len(a)} spark rows vs {len(b)} duckdb rows")
            continue
        for ra, rb in zip(a, b):
            bad = [i for i, (x, y) in enumerate(zip(ra, rb)) if not _close(x, y, rel, abs_tol)]
            if bad:
                problems.append(f"key {k}: columns {bad}: spark {[ra[i] for i in bad]} duckdb {[rb[i] for i in bad]}")
        if len(problems) > 20:
            break
    return problems
