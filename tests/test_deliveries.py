"""Jobs that add to stored tables month by month, and the legacy system's retirement, on made-up rows."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from hourglass.operators import cutover, deliveries
from hourglass.operators.forecast import client_revenue_forecast
from hourglass.plans.history_queries import add_checked_months, post_closed_months, revenue_forecast
from hourglass.sources.schemas import PROJECTS, SRC_EMPLOYEES, SRC_PROJECTS, SRC_TIMESHEET_ENTRIES, TIMESHEET_ENTRIES

D, TS = dt.date, dt.datetime


def entry(name, created, project=1, day=D(2024, 1, 10), hours="8", approved=True, billable=True, employee=1):
    return (name, project, employee, day, hours and Decimal(hours), billable, Decimal(100), approved, None, created)


DELIVERED = [
    entry("a", TS(2024, 1, 11)),
    entry("b", TS(2024, 1, 12), hours="20"),
    entry("b", TS(2024, 2, 12), hours="5"),  # corrected
    entry("a", TS(2024, 3, 1), project=2),  # moved to another project
    entry("c", TS(2024, 3, 2), approved=None),
    entry("d", TS(2024, 3, 3), hours=None, project=None),
    entry("e", TS(2024, 3, 4), hours="-12", employee=1),
    entry("e", TS(2024, 3, 4), hours="-12", employee=1),
]


def test_ledger_posts_differences_once(spark, scratch):
    for past in (TS(2024, 2, 1), TS(2024, 3, 1), TS(2024, 4, 1), TS(2024, 4, 1)):
        known = spark.createDataFrame([row for row in DELIVERED if row[-1] < past], SRC_TIMESHEET_ENTRIES)
        ledger = post_closed_months(known, f"{scratch}/ledger")
    january = D(2024, 1, 1)
    rows = {(r.posting_month.month, r.project_id): (r.report_month, r.is_adjustment, int(r.billable_hours), int(r.total_hours), int(r.revenue_usd)) for r in ledger.collect()}
    assert rows == {
        (1, 1): (january, False, 28, 28, 2800),
        (2, 1): (january, True, -15, -15, -1500),
        (3, 1): (january, True, -20, -20, -2000),
        (3, 2): (january, True, 8, 8, 800),
    }
    assert ledger.count() == 4


def test_check_history_reads_new_months_only(spark, scratch):
    approved = spark.createDataFrame(DELIVERED, SRC_TIMESHEET_ENTRIES).where("is_approved")
    whole = {tuple(r) for r in deliveries.check_history(deliveries.entry_states(approved), deliveries.day_states(approved)).collect()}
    add_checked_months(approved.where("created_at < '2024-03-01'"), f"{scratch}/checks")
    # Earlier deliveries aren't needed any more.
    for _ in range(2):
        history = add_checked_months(approved.where("created_at >= '2024-03-01'"), f"{scratch}/checks")
    assert {tuple(r) for r in history.collect()} == whole
    assert history.count() == len(whole) == 18
    failures = {(r.delivery_month.month, r.test, r.column_name): (r.failures, r.new_failures) for r in history.collect()}
    assert [failures[m, "unique", "entry_id"] for m in (1, 2, 3)] == [(0, 0), (1, 1), (3, 2)]
    assert [failures[m, "daily_hours_lte_24", "hours"] for m in (1, 2, 3)] == [(1, 1), (1, 0), (0, -1)]
    assert failures[3, "not_null", "project_id"] == (1, 1)


def test_missing_days_run_over_weekends_and_uncovered_days(spark):
    version = lambda employee, start, end: (employee, employee, None, None, None, None, None, None, None, None, start, end, None)
    versions = [version(1, TS(2024, 1, 1), TS(2024, 1, 4)), version(1, TS(2024, 1, 2), TS(2024, 1, 3)), version(1, TS(2024, 1, 9, 5), None), version(2, TS(2024, 1, 12), None)]
    # Thursday 4 and Friday 5 to Monday 8 January are uncovered; the entry on Friday 5 January ends no run.
    days = [(1, D(2024, 1, 1)), (1, D(2024, 1, 5)), (1, D(2024, 1, 10)), (2, D(2024, 1, 15)), (3, None), (None, D(2024, 1, 2))]
    entries = spark.createDataFrame([entry(str(i), TS(2024, 1, 1), employee=e, day=d) for i, (e, d) in enumerate(days)] * 2, SRC_TIMESHEET_ENTRIES)
    found = deliveries.days_without_entries(entries, spark.createDataFrame(versions, SRC_EMPLOYEES))
    day = lambda n: D(2024, 1, n)
    assert sorted(map(tuple, found.collect())) == [(1, day(2), day(9), 3), (1, day(11), day(15), 3), (2, day(12), day(12), 1)]
    assert deliveries.days_without_entries(entries.limit(0), spark.createDataFrame(versions, SRC_EMPLOYEES)).count() == 0


def test_runs_of_missing_days_span_blocks(spark):
    # Made-up employee without entries from 2 January to 30 December 2024, whose days are shuffled as bits.
    version = spark.createDataFrame([(1, D(2024, 1, 1), None)], "employee_id long, valid_from date, valid_to date").selectExpr("employee_id AS employee_version_id", "*")
    entries = spark.createDataFrame([(1, D(2024, 1, 1)), (1, D(2024, 12, 31))], "employee_id long, entry_date date")
    found = deliveries.days_without_entries(entries, version)
    assert list(map(tuple, found.collect())) == [(1, D(2024, 1, 2), D(2024, 12, 30), 260)]
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()


def test_legacy_time_is_carried_over_once(spark):
    line = lambda project, day, hours, flag=1: (project, 1, day, hours and Decimal(hours), None, flag, flag)
    lines = spark.createDataFrame([line(1, D(2024, 1, 10), "1"), *[line(7, D(2024, 1, 10), "2", 2)] * 3, line(7, D(2024, 1, 11), None, 0), line(None, D(2024, 1, 10), "1"), line(1, None, "1")], TIMESHEET_ENTRIES)
    entries = spark.createDataFrame(DELIVERED, SRC_TIMESHEET_ENTRIES)
    carried = cutover.lines_only_in_legacy(lines, entries)
    rows = carried.collect()
    assert [name for name, _ in carried.dtypes] == SRC_TIMESHEET_ENTRIES.names
    assert sorted((r.entry_date.day, r.hours, r.is_billable, r.is_approved) for r in rows if r.hours) == [(10, 2, None, None)] * 3
    assert [(r.entry_date.day, r.is_billable, r.is_approved) for r in rows if not r.hours] == [(11, False, False)]
    assert len({r.entry_id for r in rows}) == 4 and all(r.created_at for r in rows)
    assert sorted(cutover.lines_only_in_legacy(lines.repartition(3), entries).collect()) == sorted(rows)
    assert cutover.lines_only_in_legacy(lines, entries.unionByName(carried)).count() == 0
    assert cutover.lines_without_keys(lines).count() == 2


def test_merging_projects_again_changes_nothing(spark):
    star = lambda project, status, at, client=None, end=None: (project, None, "", client, None, None, None, None, end, None, status, at)
    old = lambda project, client, status, closed, budget="3": (project, "code", "name", client, 5, 6, Decimal(budget), status, closed)
    extracts = spark.createDataFrame([star(1, "Active", None, 9), star(1, None, TS(2024, 1, 1)), star(2, "Active", TS(2024, 1, 1), 4)], SRC_PROJECTS)
    legacy = spark.createDataFrame([old(1, 7, "Closed", D(2024, 5, 1)), old(1, 7, "Closed", None, "4"), old(2, 8, "Closed", D(2024, 5, 1)), old(3, None, "Closed ", D(2024, 5, 1))], PROJECTS)
    merged = cutover.merged_projects(extracts, legacy)
    rows = {r.project_id: (r.client_id, r.status, r.actual_end_date, r.budget_usd, r.project_name) for r in merged.collect()}
    assert rows == {1: (7, "Closed", D(2024, 5, 1), None, ""), 2: (4, "Active", None, Decimal(3), ""), 3: (None, "Closed ", None, Decimal(3), "name")}
    assert merged.exceptAll(cutover.merged_projects(merged, legacy)).count() == 0


def test_forecast_beats_last_years_revenue(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    revenue = f"""
        SELECT client_id, CAST(date_trunc('month', entry_date) AS DATE) AS m, CAST(SUM(hours * hourly_rate_usd) AS DOUBLE) AS r
        FROM (SELECT * FROM '{tables}/src_timesheet_entries.parquet' WHERE created_at < ? QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY created_at DESC) = 1)
        JOIN (SELECT * FROM '{tables}/src_projects.parquet' QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY updated_at DESC NULLS LAST) = 1) USING (project_id)
        WHERE is_approved AND is_billable GROUP BY ALL"""
    known = lambda before: {(c, m): r or 0 for c, m, r in duckdb.execute(revenue, [before]).fetchall()}
    actual, year_ago = known(D(9999, 1, 1)), known(D(2025, 7, 1))
    rows = revenue_forecast(spark, tables).collect()
    assert len(rows) == len({(r.client_id, r.report_month) for r in rows})
    assert {r.report_month for r in rows} == {D(2025, m, 1) for m in range(7, 13)}
    error = sum(abs(r.forecast_revenue_usd - actual.get((r.client_id, r.report_month), 0)) for r in rows)
    naive = sum(abs(year_ago.get((r.client_id, r.report_month.replace(year=2024)), 0) - actual.get((r.client_id, r.report_month), 0)) for r in rows)
    assert error <= 0.9 * naive
    total = sum(actual.get((r.client_id, r.report_month), 0) for r in rows)
    assert sum(r.forecast_revenue_usd for r in rows) == pytest.approx(total, rel=0.4)


def test_forecast_ignores_later_deliveries(spark):
    projects = spark.createDataFrame([(1, "P", "n", 5, *[None] * 7, TS(2024, 1, 1)), (2, "Q", "n", 6, *[None] * 7, None)], SRC_PROJECTS)
    entries = spark.createDataFrame(DELIVERED, SRC_TIMESHEET_ENTRIES)
    forecast = lambda rows: {tuple(r) for r in client_revenue_forecast(rows, projects, D(2024, 3, 1)).collect()}
    expected = {(client, D(2024, 3 + i, 1), value) for client, value in ((5, 1300 / 6), (6, 0.0)) for i in range(6)}
    assert forecast(entries) == forecast(entries.where(F.col("created_at") < "2024-03-01")) == expected
    with pytest.raises(ValueError):
        client_revenue_forecast(entries, projects, D(2024, 3, 2))
