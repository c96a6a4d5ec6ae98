"""Helpers for comparing Spark results with DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = [
    "stock_orders", "stock_lines", "calendar_days", "ad_click_lines", "text_lines",
    "message_log", "offset_ledger", "member_json", "roster", "cell_store",
    "rating_lines", "item_doc_lines", "import_files", "ad_click_files",
]


def canon(v, digits: int = 6):
    """A hashable, order-free form of a cell value for multiset comparison."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, bytes | bytearray | memoryview):
        return bytes(v).hex()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(canon(x, digits) for x in v.values())
    if isinstance(v, list | tuple):
        return tuple(canon(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(canon(x, digits) for x in v)
    if hasattr(v, "item"):
        return canon(v.item(), digits)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(canon(x) for x in r) for r in df.collect()]


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(canon(x) for x in r) for r in res.fetchall()]


def diff_multisets(got: list[tuple], want: list[tuple], limit: int = 5) -> str | None:
    g, w = Counter(got), Counter(want)
    if g == w:
        return None
    extra = list((g - w).elements())[:limit]
    missing = list((w - g).elements())[:limit]
    return f"rows got={len(got)} want={len(want)}; extra={extra}; missing={missing}"


def compare_with_sql(df, sql: str, folder: str) -> str | None:
    """None when the Spark frame equals the SQL result as a multiset of rows."""
    gcols, grows = spark_rows(df)
    wcols, wrows = duckdb_rows(sql, folder)
    if [c.lower() for c in gcols] != [c.lower() for c in wcols]:
        return f"columns differ: {gcols} vs {wcols}"
    return diff_multisets(grows, wrows)
