"""Measure expressions shared by the facts.

Each conditional sum adds one term per row, ``ELSE 0`` when the condition fails, so a group whose
rows all miss the condition sums to 0 rather than NULL. A NULL term (NULL hours or rate) is ignored,
and a sum is NULL only when all of its terms are.

The two pipelines price hours differently on purpose: the snapshot prices every approved hour,
the star only billable ones.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def when_else_zero(condition: Column, value: Column) -> Column:
    return F.when(condition, value).otherwise(F.lit(0))


def star_measures(hours: str = "hours", rate: str = "hourly_rate_usd", billable: str = "is_billable") -> list[Column]:
    """Billable, non-billable and total hours and billable revenue on a boolean flag.

    A NULL flag counts in neither split but does count in the total.
    """
    h, r, b = F.col(hours), F.col(rate), F.col(billable)
    return [
        F.sum(when_else_zero(b, h)).alias("billable_hours"),
        F.sum(when_else_zero(~b, h)).alias("non_billable_hours"),
        F.sum(h).alias("total_hours"),
        F.sum(when_else_zero(b, h * r)).alias("revenue_usd"),
    ]


def snapshot_measures(hours: str = "hours", rate: str = "hourly_rate", billable: str = "is_billable") -> list[Column]:
    """Billable and non-billable hours on an integer 0/1 flag, and revenue over all rows.

    Flag values other than 0 and 1 (NULL, 2, -1) fall in neither split.
    """
    h, r, b = F.col(hours), F.col(rate), F.col(billable)
    return [
        F.sum(when_else_zero(b == 1, h)).alias("billable_hours"),
        F.sum(when_else_zero(b == 0, h)).alias("non_billable_hours"),
        F.sum(h * r).alias("revenue_usd"),
    ]


def monthly_budget(budget: Column) -> Column:
    """A flat twelfth of the budget, NULL read as 0, as decimal(23,6) rounded half up."""
    return F.coalesce(budget, F.lit(0)) / F.lit(Decimal("12.0"))
