"""Comparing Spark results with DuckDB expected-result SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

# Tables a query may read, registered in DuckDB under their own names.
TABLES = (
    "purchase_lines",
    "purchase_events",
    "spend_snapshot",
    "prior_deliveries",
    "landing_lines",
    "profile_lines",
    "user_profiles",
    "feed_workers",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, Decimal):
        return value.normalize()
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def sql_rows(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall())


def assert_same(actual: Counter, expected: Counter, limit: int = 10) -> None:
    if actual == expected:
        return
    missing = expected - actual
    extra = actual - expected
    raise AssertionError(
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected.\n"
        f"missing e.g. {list(missing)[:limit]}\nunexpected e.g. {list(extra)[:limit]}"
    )


def assert_matches_sql(df, data_dir: str, sql: str) -> None:
    assert_same(rows_of(df), sql_rows(duck(data_dir), sql))
