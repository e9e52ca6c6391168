"""Comparing query results with DuckDB statements of the same query."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import duckdb

TABLES = ("customer_feed", "product_feed", "order_feed", "orderline_feed", "orderline_changes",
          "price_updates", "key_requests", "feed_lines")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("set timezone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return con


def canon(v):
    """A value in a form where equal results compare equal (numbers by value, JSON parsed)."""
    if v is None:
        return ("z",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, Decimal, float)):
        d = Decimal(repr(v)) if isinstance(v, float) else Decimal(v)
        return ("n", str(d.normalize()) if d != 0 else "0")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, dict):
        return ("o", tuple((k, canon(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return ("a", tuple(canon(x) for x in v))
    if isinstance(v, str):
        return ("s", v)
    return ("?", repr(v))


def rows_of_spark(df, json_cols=("doc",)):
    out = []
    for r in df.collect():
        d = r.asDict()
        out.append(tuple(canon(json.loads(x, parse_float=Decimal)) if k in json_cols and x is not None
                         else canon(x) for k, x in d.items()))
    return sorted(out, key=repr)


def rows_of_duck(con, sql, json_cols=("doc",)):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    out = []
    for r in cur.fetchall():
        out.append(tuple(canon(json.loads(x, parse_float=Decimal)) if n in json_cols and x is not None
                         else canon(x) for n, x in zip(names, r)))
    return sorted(out, key=repr)


def diff(a, b, limit=5):
    sa, sb = set(a), set(b)
    return {"only_spark": sorted(sa - sb, key=repr)[:limit],
            "only_sql": sorted(sb - sa, key=repr)[:limit],
            "counts": (len(a), len(b))}
