"""Compare a Spark result with the same question answered by DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "transactions", "scores", "link_lines", "rate_feed", "devices", "device_logs",
    "mail_messages", "posts", "books", "people", "people_changes", "log_events", "events",
    "documents", "customer", "orders", "lineitem", "part", "supplier", "nation", "region",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict") and isinstance(v, tuple):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.asDict(recursive=False).items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def spark_rows(df, digits: int = 9):
    return [tuple(norm(x, digits) for x in r) for r in df.collect()]


def duck_rows(con, sql: str, digits: int = 9):
    return [tuple(norm(x, digits) for x in r) for r in con.execute(sql).fetchall()]


def diff(a, b, ordered: bool = False, limit: int = 5):
    """Empty string when the bags (or sequences) agree, else a short description."""
    if not ordered:
        a = sorted(a, key=repr)
        b = sorted(b, key=repr)
    if a == b:
        return ""
    msg = [f"rows: spark={len(a)} duckdb={len(b)}"]
    if ordered:
        for i, (x, y) in enumerate(zip(a, b)):
            if x != y:
                msg.append(f"first difference at {i}: {x!r} != {y!r}")
                break
    else:
        from collections import Counter
        ca, cb = Counter(a), Counter(b)
        only_a = list((ca - cb).elements())[:limit]
        only_b = list((cb - ca).elements())[:limit]
        msg.append(f"only spark: {only_a}")
        msg.append(f"only duckdb: {only_b}")
    return "\n".join(msg)
