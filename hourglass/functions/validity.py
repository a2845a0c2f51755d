"""Validity intervals of type 2 employee versions.

A version is valid on day ``d`` when ``date(valid_from) <= d < date(valid_to)``: half-open and
compared on dates. The whole change day belongs to the new version, a version that opens and closes
on one day matches nothing, and an open version (NULL ``valid_to``) runs to the sentinel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN_END = dt.datetime(9999, 12, 31, 0, 0, 0)


def open_end() -> Column:
    """The far-future sentinel that closes open versions, as TIMESTAMP_NTZ."""
    return F.lit(OPEN_END).cast("timestamp_ntz")


def close_open_interval(valid_to: Column) -> Column:
    return F.coalesce(valid_to, open_end())


def version_windows(versions: DataFrame, key: str = "employee_version_id", *extra: str) -> DataFrame:
    """Project versions to (employee_id, `key`, from_date, to_date, *extra).

    Only the columns the interval join needs are kept, so a broadcast or shuffle of the versions
    moves four narrow columns.
    """
    return versions.select(
        "employee_id",
        key,
        F.to_date("valid_from").alias("from_date"),
        F.to_date(close_open_interval(F.col("valid_to"))).alias("to_date"),
        *extra,
    )


def valid_on(day: Column, from_date: Column, to_date: Column) -> Column:
    return (day >= from_date) & (day < to_date)
