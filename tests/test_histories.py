"""Histories, dashboard totals and the legacy comparison on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from itertools import permutations

from pyspark.sql import functions as F

from hourglass.operators import cutover, dashboard, history, star
from hourglass.operators.snapshot import month_over_month
from hourglass.operators.staging import stg_src_timesheet_entries
from hourglass.plans.history_queries import merge_project_extracts, read_project_history, undated_extracts
from hourglass.plans.jobs import SNAPSHOT_SCHEMA
from hourglass.sources.schemas import SRC_EMPLOYEES, SRC_PROJECTS, SRC_TIMESHEET_ENTRIES, TIMESHEET_ENTRIES
from hourglass.sources.tables import StarSources
from tests.fixtures import star_sources

D, TS = dt.date, dt.datetime
END = TS(9999, 12, 31)


def extract(project: int, status: str, at: TS | None, budget: str | None = "5"):
    return (project, f"P{project}", "name", None, None, None, None, None, None, budget and Decimal(budget), status, at)


def test_late_extracts_are_spliced_into_the_history(spark, scratch):
    first, second, third = TS(2024, 1, 1), TS(2024, 2, 1), TS(2024, 3, 1)
    batches = [
        [extract(1, "Active", first), extract(2_000_000, "Active", second)],
        [extract(1, "Closed", third), extract(1, "Closed", third), extract(3, "Lost", None)],
        [extract(1, "OnHold", second, None)],
    ]
    expected = [
        (1, "Active", Decimal("5.00"), first, second, False),
        (1, "OnHold", Decimal("0.00"), second, third, False),
        (1, "Closed", Decimal("5.00"), third, END, True),
        (2_000_000, "Active", Decimal("5.00"), second, END, True),
    ]
    for number, order in enumerate(list(permutations(batches))[::2]):
        root = f"{scratch}/history-{number}"
        for batch in [*order, order[0]]:
            merge_project_extracts(spark.createDataFrame(batch, SRC_PROJECTS), root)
        rows = read_project_history(spark, root).select("project_id", "status", "budget_usd", "valid_from", "valid_to", "is_current").collect()
        assert sorted(map(tuple, rows), key=lambda r: (r[0], r[3])) == expected
        assert [r.status for r in undated_extracts(spark, root).collect()] == ["Lost"]


def version(number: int, employee: int, start: TS, end: TS | None, current: bool | None):
    return (number, employee, "E", " Ü ", None, None, "role", None, None, None, start, end, current)


def test_repaired_history_has_no_gaps_or_overlaps(spark):
    draw = random.Random(5)
    day = lambda: TS(2024, 1, 1) + dt.timedelta(hours=draw.randrange(24 * 60))
    rows = [version(n, n % 12, day(), draw.choice([None, day()]), draw.choice([True, False, None])) for n in range(60)]
    delivered = spark.createDataFrame(rows + rows[:5], SRC_EMPLOYEES)
    repaired = history.repaired_versions(delivered)
    versions = repaired.select(SRC_EMPLOYEES.names).collect()
    assert len(versions) == len(rows)
    for employee in range(12):
        own = sorted((v for v in versions if v.employee_id == employee), key=lambda v: (v.valid_from, v.employee_version_id))
        for step in range((own[-1].valid_from.date() - own[0].valid_from.date()).days):
            today = own[0].valid_from.date() + dt.timedelta(days=step)
            assert sum(v.valid_from.date() <= today and (v.valid_to is None or today < v.valid_to.date()) for v in own) == 1
        assert own[-1].valid_to == next(r[11] for r in rows if r[0] == own[-1].employee_version_id)
        assert [v.is_current for v in own] == [v.valid_to is None for v in own]
    assert history.repair_changes(history.repaired_versions(repaired.select(SRC_EMPLOYEES.names))).count() == 0
    changed = {r.employee_version_id: (r.delivered_valid_to, r.delivered_is_current) for r in history.repair_changes(repaired).collect()}
    old, new = {r[0]: (r[11], r[12]) for r in rows}, {v.employee_version_id: (v.valid_to, v.is_current) for v in versions}
    assert changed == {n: old[n] for n in old if old[n] != new[n]}


def test_star_counts_each_hour_once_over_the_repaired_history(spark):
    sources = star_sources(spark)
    repaired = history.repaired_versions(sources.src_employees).select(SRC_EMPLOYEES.names)
    fact = star.fct_timesheet_monthly(StarSources(sources.src_projects, repaired, sources.src_timesheet_entries))
    known = stg_src_timesheet_entries(sources.src_timesheet_entries).where("project_id <= 3")
    assert fact.agg(F.sum("total_hours")).first()[0] == known.agg(F.sum("hours")).first()[0]


def test_dashboard_totals_count_people_once(spark):
    sources = star_sources(spark)
    staffed = dashboard.staffed_projects(stg_src_timesheet_entries(sources.src_timesheet_entries), sources.src_employees, sources.src_projects)
    totals = dashboard.dashboard_totals(staffed)
    rows = {tuple(r)[:8]: tuple(r)[8:] for r in totals.collect()}
    every = (None, None, None, None, True, True, True, True)
    # Employee 1 has two versions; entry 9 lies in two versions of employee 3, as in the star fact.
    assert rows[every] == (3, 3, Decimal("69.00"), Decimal("72.00"), Decimal("4700.0000"))
    client = lambda value: (value, None, None, None, False, True, True, True)
    assert rows[client(10)][:2] == (2, 2)
    assert rows[client(None)][:2] == (1, 1)
    assert rows[10, None, None, D(2024, 11, 1), False, True, True, False][:2] == (1, 1)
    assert dashboard.dashboard_totals(staffed.limit(0)).count() == 0


def test_month_over_month_passes_over_empty_months(spark):
    row = lambda month, project, hours: (month, project, 1, None, None, None, None, hours and Decimal(hours), Decimal(1), None, Decimal(0))
    rows = [row(202401, 1, "5"), row(202401, 1, "2"), row(202401, 2, "3"), row(202404, 1, "4"), row(202405, 2, None), row(202405, 3, "1"), row(202406, 3, "1")]
    found = month_over_month(spark.createDataFrame(rows, SNAPSHOT_SCHEMA))
    changes = {(r.project_id, r.snapshot_month): (r.previous_month, int(r.billable_hours), int(r.billable_hours_change)) for r in found.collect()}
    assert changes == {
        (1, 202404): (202401, 4, -3),
        (2, 202404): (202401, 0, -3),
        (1, 202405): (202404, 0, -4),
        (2, 202405): (202404, 0, 0),
        (3, 202405): (202404, 1, 1),
        (2, 202406): (202405, 0, 0),
        (3, 202406): (202405, 1, 0),
    }


def test_cutover_compares_bags_of_hours(spark):
    day, after = D(2024, 5, 6), D(2024, 5, 8)
    line = lambda project, employee, date, hours: (project, employee, date, hours and Decimal(hours), None, None, None)
    lines = [line(1, 1, day, "2"), line(1, 1, day, "2"), line(None, 1, day, "3"), line(2, 1, day, None), line(3, 1, None, "9"), line(4, None, day, "1")]
    entry = lambda name, project, employee, date, hours, at: (name, project, employee, date, Decimal(hours), None, None, None, None, TS(2024, 6, at))
    entries = [
        *[entry("a", 1, 1, day, "2", 1)] * 2,
        entry("b", None, 1, day, "9", 1),
        entry("b", None, 1, day, "3", 2),
        entry("c", 2, 1, day, "0", 1),
        entry("d", 5, 1, after, "4", 1),
        entry("e", 6, 1, day, "4", 1),
    ]
    found = cutover.hours_recorded_differently(spark.createDataFrame(lines, TIMESHEET_ENTRIES), spark.createDataFrame(entries, SRC_TIMESHEET_ENTRIES))
    assert {tuple(r)[:2]: tuple(map(int, r[3:])) for r in found.collect()} == {(1, 1): (4, 2, -2), (4, None): (1, 0, -1), (6, 1): (0, 4, 4)}
    nothing = spark.createDataFrame([], TIMESHEET_ENTRIES)
    assert cutover.hours_recorded_differently(nothing, spark.createDataFrame(entries, SRC_TIMESHEET_ENTRIES)).count() == 0
