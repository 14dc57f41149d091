"""Order-insensitive comparison of a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

LANDING_TABLES = ("app_log", "db_changes", "shop_snapshot", "cart_snapshot")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDING_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def diff(df, root: str, sql: str, limit: int = 5) -> tuple[int, int, list, list]:
    """Returns (spark rows, reference rows, rows only in Spark, rows only in the reference)."""
    cols, ref = duckdb_rows(root, sql)
    mine = Counter(spark_rows(df, cols))
    theirs = Counter(tuple(_norm(v) for v in r) for r in ref)
    only_mine = list((mine - theirs).elements())[:limit]
    only_theirs = list((theirs - mine).elements())[:limit]
    return sum(mine.values()), sum(theirs.values()), only_mine, only_theirs
