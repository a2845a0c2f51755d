"""Physical plans: pushed-down filters, pruned columns, no pair-producing joins, no Python."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from hourglass.operators.dashboard import with_filter_open
from hourglass.plans import check_queries, snapshot_queries, star_queries

PAIR_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
ALL = [(m, n) for m in (star_queries, snapshot_queries, check_queries) for n in m.SQL] + [
    (check_queries, "quality_report"),
    (check_queries, "unique_violations"),
    (star_queries, "approx_distinct_employees_by_project_month"),
    (star_queries, "approx_daily_hours_quantiles"),
    (snapshot_queries, "snapshot_star_reconciliation"),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", ALL, ids=[n for _, n in ALL])
def test_no_pair_joins_and_no_python(spark, data_root, module, name):
    plan = _plan(getattr(module, name)(spark, os.path.join(data_root, "sf0.001")))
    for op in PAIR_JOINS + PYTHON:
        assert op not in plan, (name, op)


def test_star_fact_reads_only_needed_columns_with_pushed_filters(spark, data_root):
    df = star_queries.fct_timesheet_monthly(spark, os.path.join(data_root, "sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(is_approved), EqualTo(is_approved,true)" in text
    assert "approved_at" not in text and "created_at" not in text


def test_snapshot_month_range_reaches_the_scan(spark, data_root):
    df = snapshot_queries.fct_project_monthly(spark, os.path.join(data_root, "sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(isapproved,1), GreaterThanOrEqual(entrydate" in text


def test_building_the_fact_runs_no_job_and_spark_picks_the_join(spark):
    from hourglass.operators import star
    from tests import fixtures

    sources = fixtures.star_sources(spark)
    spark.sparkContext.setJobGroup("building", "plan only")
    fact = star.fct_timesheet_monthly(sources)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("building")
    spark.sparkContext.setJobGroup("running", "results")
    small = sorted(map(tuple, fact.collect()))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = star.fct_timesheet_monthly(sources)
        assert "SortMergeJoin" in _plan(shuffled) and "BroadcastHashJoin" not in _plan(shuffled)
        assert sorted(map(tuple, shuffled.collect())) == small
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_shuffled_version_join_splits_a_hot_employee(spark):
    """Generated entries where one employee holds 80% of the rows; skew thresholds are lowered
    so that adaptive execution splits that employee's partition at this small size."""
    import datetime as dt

    from pyspark.sql import functions as F

    from hourglass.operators.joins import point_in_time_join
    from hourglass.sources.schemas import SRC_EMPLOYEES

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    previous = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        n = 20000
        entries = spark.range(n).select(
            F.when(F.col("id") % 10 < 8, F.lit(1)).otherwise(F.col("id") % 50 + 2).cast("bigint").alias("employee_id"),
            (F.lit(dt.date(2024, 1, 1)) + (F.col("id") % 300).cast("int")).alias("entry_date"),
            F.col("id").alias("entry_no"),
        )
        versions = spark.createDataFrame(
            [(e * 10, e, None, None, None, None, None, None, None, None, dt.datetime(2023, 1, 1), None, True) for e in range(1, 60)],
            SRC_EMPLOYEES,
        )
        joined = point_in_time_join(entries, versions)
        rows = joined.collect()
        assert len(rows) == n and len({r.entry_no for r in rows}) == n
        assert "SortMergeJoin(skew=true)" in _plan(joined)
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)


def test_redeliveries_read_two_columns(spark, data_root):
    from hourglass.plans import check_queries

    plan = _plan(check_queries.entry_redeliveries(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<entry_id:string,created_at:timestamp_ntz>" in plan


def test_lookback_from_the_first_months_of_year_one():
    import datetime as dt

    from hourglass.functions.months import shift_months

    assert shift_months(dt.date(1, 2, 1), -3) == dt.date(1, 1, 1)
    assert shift_months(dt.date(1, 4, 30), -3) == dt.date(1, 1, 30)


def test_reconciliation_reads_its_month_only(spark, data_root):
    plan = _plan(snapshot_queries.snapshot_star_reconciliation(spark, os.path.join(data_root, "sf0.001")))
    assert "GreaterThanOrEqual(entry_date,2024-10-01), LessTh" in plan


def test_versions_are_counted_in_a_fixed_number_of_partitions(spark, data_root):
    plan = _plan(star_queries.project_month_totals(spark, os.path.join(data_root, "sf0.001")))
    assert "REPARTITION_BY_NUM" in plan


def test_groups_that_set_a_filter_are_not_shuffled_again(spark):
    groups = spark.range(6).selectExpr("id AS client_id", "id % 2 AS office_id", "id AS projects")
    found = with_filter_open(groups, "client_id", [F.sum("projects").alias("projects")])
    assert sorted(map(tuple, found.where("all_clients").select("client_id", "office_id", "projects").collect())) == [(None, 0, 6), (None, 1, 9)]
    plan = _plan(found.where("NOT all_clients"))
    assert "Exchange" not in plan
