"""Bag comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

SOURCE_TABLES = ("projects", "timesheet_entries", "employees", "src_projects", "src_employees", "src_timesheet_entries")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value, places: int):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (Decimal, float)):
        f = float(value)
        if math.isnan(f):
            return "nan"
        return round(f, places)
    if isinstance(value, int):
        return float(value) if abs(value) < 2**53 else value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, places) for v in value)
    return value


def assert_exactly_same_bag(spark_df, tables_dir: str, sql: str) -> None:
    """Compare every digit of decimal columns, which must be decimals on both sides."""
    columns, expected = duckdb_rows(tables_dir, sql)
    got = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == columns
    assert Counter(got) == Counter(expected)
    kinds = lambda rows: [{type(v) for v in column if v is not None} for column in zip(*rows)]
    assert kinds(got) == kinds(expected)


def normalized(rows, places: int = 4) -> Counter:
    return Counter(tuple(_norm(v, places) for v in row) for row in rows)


def assert_same_bag(spark_df, tables_dir: str, sql: str, places: int = 4) -> None:
    columns, expected = duckdb_rows(tables_dir, sql)
    assert list(spark_df.columns) == columns, (spark_df.columns, columns)
    got = normalized([tuple(r) for r in spark_df.collect()], places)
    want = normalized(expected, places)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}"
    )
