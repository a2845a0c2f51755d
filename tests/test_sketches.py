"""Approximate aggregates stay within their stated error of the exact answers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from hourglass.functions.months import month_of
from hourglass.plans import inputs, star_queries


def test_distinct_employees_within_error(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    approx = star_queries.approx_distinct_employees_by_project_month(spark, tables)
    exact = (
        inputs.approved_entries(spark, tables)
        .where(F.col("entry_date").isNotNull())
        .groupBy("project_id", month_of(F.col("entry_date")).alias("entry_month"))
        .agg(F.countDistinct("employee_id").alias("exact"))
    )
    on = exact["project_id"].eqNullSafe(approx["project_id"]) & (exact["entry_month"] == approx["entry_month"])
    joined = exact.join(approx, on, "full_outer").collect()
    assert all(r.exact is not None and r.employees is not None for r in joined)
    errors = [abs(r.employees - r.exact) / max(r.exact, 1) for r in joined]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_daily_quantiles_within_rank_error(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    approx = {r.entry_month: r for r in star_queries.approx_daily_hours_quantiles(spark, tables).collect()}
    days = (
        inputs.approved_entries(spark, tables)
        .where(F.col("entry_date").isNotNull())
        .groupBy("employee_id", "entry_date")
        .agg(F.sum("hours").alias("h"))
        .where(F.col("h").isNotNull())
        .groupBy(month_of(F.col("entry_date")).alias("m"))
        .agg(F.sort_array(F.collect_list(F.col("h").cast("double"))).alias("v"))
        .collect()
    )
    assert set(approx) == {r.m for r in days}
    for row in days:
        values, got = row.v, approx[row.m]
        n = len(values)
        assert got.days == n
        for q, value in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
            lo = values[max(0, min(n - 1, int((max(q - 0.01, 0)) * n) - 1))]
            hi = values[min(n - 1, int(min(q + 0.01, 1) * n))]
            assert lo <= value <= hi, (row.m, q, lo, value, hi)
