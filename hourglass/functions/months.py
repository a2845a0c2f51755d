"""Month arithmetic and the monthly calendar.

A snapshot month is an integer ``YYYYMM``. It is validated in Python before any plan is built, so a
bad month fails the same way whatever Spark's ANSI setting is, and before any table is read or
written.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_SNAPSHOT_MONTH = 202410

# Bounds of the star's calendar dimension: the first and the last month it lists.
CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 12, 1)


def validate_month(month: int) -> tuple[int, int]:
    """Split ``YYYYMM`` into (year, month); raise ValueError unless 1 <= month <= 12, 1 <= year <= 9999."""
    if isinstance(month, bool) or not isinstance(month, int):
        raise ValueError(f"snapshot month must be an integer YYYYMM, got {month!r}")
    year, mon = divmod(month, 100)
    if not (1 <= mon <= 12) or not (1 <= year <= 9999):
        raise ValueError(f"invalid snapshot month {month}: expected YYYYMM with month 01-12")
    return year, mon


def month_bounds(month: int) -> tuple[dt.date, dt.date]:
    """First and last day of a ``YYYYMM`` month."""
    year, mon = validate_month(month)
    return dt.date(year, mon, 1), dt.date(year, mon, calendar.monthrange(year, mon)[1])


def shift_months(day: dt.date, months: int) -> dt.date:
    """Calendar-month shift that clamps to the month's last day, like ``add_months``.

    A result before year 1 becomes the first day that a date can hold.
    """
    index = day.year * 12 + (day.month - 1) + months
    if index < 12:
        return dt.date.min
    year, mon = divmod(index, 12)
    mon += 1
    return dt.date(year, mon, min(day.day, calendar.monthrange(year, mon)[1]))


def shift_timestamp_months(ts: dt.datetime, months: int) -> dt.datetime:
    """Same as `shift_months`, keeping the time of day."""
    return dt.datetime.combine(shift_months(ts.date(), months), ts.time())


def month_of(day: Column) -> Column:
    """First day of the month of a date column, as a date."""
    return F.trunc(day, "month")


def yyyymm(day: Column) -> Column:
    return (F.year(day) * 100 + F.month(day)).cast("int")


def month_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per month from `start`'s month to `end`'s month, both included, as `month`."""
    return spark.range(1).select(
        F.explode(
            F.sequence(
                F.lit(start.replace(day=1)),
                F.lit(end.replace(day=1)),
                F.expr("interval 1 month"),
            )
        ).alias("month")
    )


def calendar_columns(month: Column) -> list[Column]:
    """The calendar dimension's ten columns for a column holding first-of-month dates."""
    return [
        month.alias("date_key"),
        month.alias("report_month"),
        F.year(month).cast("int").alias("year"),
        F.month(month).cast("int").alias("month_number"),
        # English month name, right-padded with blanks to nine characters ("May      ").
        F.rpad(F.date_format(month, "MMMM"), 9, " ").alias("month_name"),
        F.date_format(month, "MMM").alias("month_short"),
        F.quarter(month).cast("int").alias("quarter"),
        F.concat(F.lit("Q"), F.quarter(month).cast("string")).alias("quarter_name"),
        yyyymm(month).alias("year_month_int"),
        F.date_format(month, "yyyy-MM").alias("year_month_str"),
    ]


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Monthly calendar dimension; by default 2020-01 to 2030-12 (132 months)."""
    return month_spine(spark, start, end).select(calendar_columns(F.col("month")))
