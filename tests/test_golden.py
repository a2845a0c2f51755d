"""Hand-computed expected rows for both facts, the dimensions and the daily limit."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from hourglass.functions.months import dim_date, month_bounds, validate_month
from hourglass.operators import checks, snapshot, staging, star
from tests import fixtures

D = dt.date


def _rows(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def test_star_fact_attributes_hours_to_the_version_held_on_the_day(spark):
    fact = star.fct_timesheet_monthly(fixtures.star_sources(spark))
    got = _rows(fact, *star.FACT_COLUMNS)
    n = Decimal
    expected = sorted(
        [
            (1, 11, D(2024, 10, 1), 10, 100, n("8.00"), n("0.00"), n("8.00"), n("800.0000")),
            (1, 12, D(2024, 10, 1), 10, 100, n("6.00"), n("2.00"), n("9.00"), n("900.0000")),
            (1, 12, D(2024, 11, 1), 10, 100, n("4.00"), n("0.00"), n("4.00"), n("600.0000")),
            (2, 22, D(2024, 10, 1), 10, None, n("3.00"), n("0.00"), n("3.00"), None),
            (3, 31, D(2024, 10, 1), None, 200, n("24.00"), n("0.00"), n("24.00"), n("1200.0000")),
            (3, 32, D(2024, 10, 1), None, 200, n("24.00"), n("0.00"), n("24.00"), n("1200.0000")),
        ]
    )
    assert got == expected


def test_star_fact_types(spark):
    fact = star.fct_timesheet_monthly(fixtures.star_sources(spark))
    types = {f.name: f.dataType.simpleString() for f in fact.schema.fields}
    assert types == {
        "project_key": "bigint",
        "employee_key": "bigint",
        "report_month": "date",
        "client_key": "bigint",
        "office_key": "bigint",
        "billable_hours": "decimal(22,2)",
        "non_billable_hours": "decimal(22,2)",
        "total_hours": "decimal(19,2)",
        "revenue_usd": "decimal(32,4)",
    }


def test_stub_dimensions(spark):
    projects = staging.stg_src_projects(fixtures.star_sources(spark).src_projects)
    assert _rows(star.dim_client(projects), "client_key", "client_id", "client_name") == [(10, 10, None)]
    assert _rows(star.dim_office(projects), "office_key") == [(100,), (200,)]


def test_dim_employee_keeps_the_open_end_sentinel(spark):
    employees = staging.stg_src_employees(fixtures.star_sources(spark).src_employees)
    ends = dict(_rows(star.dim_employee(employees), "employee_key", "valid_to"))
    assert ends[12] == dt.datetime(9999, 12, 31)
    assert ends[11] == dt.datetime(2024, 10, 15, 9, 30)


def test_calendar(spark):
    calendar = dim_date(spark)
    assert calendar.count() == 132
    may = calendar.where("date_key = DATE'2024-05-01'").collect()[0]
    assert tuple(may) == (D(2024, 5, 1), D(2024, 5, 1), 2024, 5, "May      ", "May", 2, "Q2", 202405, "2024-05")


def test_daily_limit_sees_only_approved_hours_and_passes_exactly_24(spark):
    entries = staging.stg_src_timesheet_entries(fixtures.star_sources(spark).src_timesheet_entries)
    assert _rows(checks.daily_hours_over(entries), "employee_id", "entry_date", "total_daily_hours") == [
        (2, D(2024, 10, 21), Decimal("24.25"))
    ]


def test_snapshot_fact(spark):
    fact = snapshot.fct_project_monthly(fixtures.legacy_sources(spark), 202410)
    n = Decimal
    assert _rows(fact, *snapshot.SNAPSHOT_COLUMNS) == sorted(
        [
            (202410, 1, 1, 10, 100, "Advisory", "Lead", n("14.00"), n("2.00"), n("2150.0000"), n("10000.000000")),
            (202410, 1, 2, 10, 100, None, None, n("5.00"), n("0.00"), n("400.0000"), n("10000.000000")),
            (202410, 2, 2, 10, None, None, None, n("3.00"), n("0.00"), None, n("0E-6")),
            (202410, 3, 3, None, 200, None, None, n("24.00"), n("0.00"), n("1200.0000"), n("8.333333")),
        ]
    )


def test_snapshot_scope_by_month_and_by_run_time(spark):
    projects = staging.stg_projects(fixtures.legacy_sources(spark).projects)
    by_month = {r.project_id for r in snapshot.int_active_projects(projects, 202410).collect()}
    assert by_month == {1, 2, 3, 6}
    run = snapshot.active_projects_as_of(projects, dt.datetime(2025, 1, 15))
    assert {r.project_id for r in run.collect()} == {1, 2, 6}


def test_run_time_lookback_counts_the_time_of_day(spark):
    rows = [(1, None, None, None, None, None, None, "Closed", D(2024, 10, 15)), (2, None, None, None, None, None, None, "Closed", D(2024, 10, 16))]
    from hourglass.sources.schemas import PROJECTS

    projects = staging.stg_projects(spark.createDataFrame(rows, PROJECTS))
    at_midnight = snapshot.active_projects_as_of(projects, dt.datetime(2025, 1, 15, 0, 0))
    at_ten = snapshot.active_projects_as_of(projects, dt.datetime(2025, 1, 15, 10, 0))
    assert {r.project_id for r in at_midnight.collect()} == {1, 2}
    assert {r.project_id for r in at_ten.collect()} == {2}


def test_two_revenue_definitions(spark):
    star_fact = star.fct_timesheet_monthly(fixtures.star_sources(spark))
    snap = snapshot.fct_project_monthly(fixtures.legacy_sources(spark), 202410)
    star_rev = sum(r.revenue_usd for r in star_fact.where("project_key = 1 AND employee_key IN (11, 12) AND report_month = DATE'2024-10-01'").collect())
    snap_rev = snap.where("project_id = 1 AND employee_id = 1").collect()[0].revenue_usd
    assert (star_rev, snap_rev) == (Decimal("1700.0000"), Decimal("2150.0000"))


@pytest.mark.parametrize("bad", [202413, 999999, 0, 202400, -202410, "202410", 20241.0])
def test_invalid_months_raise_before_planning(bad):
    with pytest.raises(ValueError):
        validate_month(bad)


def test_month_bounds():
    assert month_bounds(202402) == (D(2024, 2, 1), D(2024, 2, 29))
    assert month_bounds(199812) == (D(1998, 12, 1), D(1998, 12, 31))
