"""Approximate aggregates for dashboards: distinct counts and quantiles.

Both run as ordinary partial/final aggregations with mergeable sketches (HyperLogLog++ and the
Greenwald-Khanna quantile summary), so their cost and memory per group do not grow with the
number of rows behind the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.functions.months import month_of

# Base-2 logarithm of the sketch's registers; 14 gives a relative standard error below 1%. The
# sketch of a group with few employees stays a short list of them.
DISTINCT_LOG_REGISTERS = 14
# Quantile summary accuracy: the rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_employees_by_project_month(approved_entries: DataFrame, log_registers: int = DISTINCT_LOG_REGISTERS) -> DataFrame:
    """Estimated distinct employees booking approved hours per project and month."""
    return (
        approved_entries.where(F.col("entry_date").isNotNull())
        .groupBy("project_id", month_of(F.col("entry_date")).alias("entry_month"))
        .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("employee_id", log_registers)), F.lit(0)).alias("employees"))
    )


def approx_daily_hours_quantiles(approved_entries: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of employees' daily approved hours per month."""
    days = (
        approved_entries.where(F.col("entry_date").isNotNull())
        .groupBy("employee_id", "entry_date")
        .agg(F.sum("hours").alias("day_hours"))
        .where(F.col("day_hours").isNotNull())
    )
    summary = days.groupBy(month_of(F.col("entry_date")).alias("entry_month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.percentile_approx(F.col("day_hours").cast("double"), [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return summary.select(
        "entry_month",
        "days",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )
