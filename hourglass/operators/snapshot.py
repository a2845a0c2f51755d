"""Monthly snapshot fact: hours, revenue and budget per project x employee for one month.

The month is an integer ``YYYYMM`` validated before planning. Projects are in scope when active,
on hold, or closed within a three-month lookback. The lookback is anchored either at the first day
of the snapshot month (the monthly build) or at the run time (the legacy loading job);
`ProjectScope` captures both.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.functions.measures import monthly_budget, snapshot_measures
from hourglass.functions.months import month_bounds, shift_months, shift_timestamp_months
from hourglass.operators.staging import stg_employees, stg_projects, stg_timesheet_entries
from hourglass.sources.tables import LegacySources

OPEN_STATUSES = ("Active", "OnHold")
CLOSED_STATUS = "Closed"
LOOKBACK_MONTHS = 3

SNAPSHOT_COLUMNS = (
    "snapshot_month",
    "project_id",
    "employee_id",
    "client_id",
    "office_id",
    "department",
    "role",
    "billable_hours",
    "non_billable_hours",
    "revenue_usd",
    "monthly_budget_usd",
)

SCOPED_PROJECT_COLUMNS = (
    "project_id",
    "project_code",
    "project_name",
    "client_id",
    "pm_user_id",
    "office_id",
    "budget_usd",
    "status",
)


@dataclass(frozen=True)
class ProjectScope:
    """Which projects a snapshot covers: open ones plus those closed on or after `closed_since`."""

    closed_since: dt.date

    @classmethod
    def for_month(cls, month: int) -> ProjectScope:
        """Lookback counted from the first day of the snapshot month."""
        start, _ = month_bounds(month)
        return cls(shift_months(start, -LOOKBACK_MONTHS))

    @classmethod
    def as_of(cls, run_time: dt.datetime | None = None) -> ProjectScope:
        """Lookback counted from the run time, time of day included.

        A close date counts as midnight, so the first close date kept is the cutoff's date when
        the cutoff falls on midnight and the following day otherwise.
        """
        run_time = run_time or dt.datetime.now()
        if not isinstance(run_time, dt.datetime):
            run_time = dt.datetime.combine(run_time, dt.time())
        cutoff = shift_timestamp_months(run_time, -LOOKBACK_MONTHS)
        first_day = cutoff.date() if cutoff.time() == dt.time() else cutoff.date() + dt.timedelta(days=1)
        return cls(first_day)

    def contains(self, status: Column, closed_date: Column) -> Column:
        """Exact, case-sensitive status match; a Closed project with a NULL date is out."""
        return status.isin(*OPEN_STATUSES) | (
            (status == CLOSED_STATUS) & (closed_date >= F.lit(self.closed_since))
        )


def scoped_projects(staged_projects: DataFrame, scope: ProjectScope) -> DataFrame:
    """Staged projects in scope, without the close date. Repeated projects stay repeated."""
    return staged_projects.where(scope.contains(F.col("status"), F.col("closed_date"))).select(
        *SCOPED_PROJECT_COLUMNS
    )


def int_active_projects(staged_projects: DataFrame, month: int) -> DataFrame:
    """Projects in scope for `month`, with the lookback anchored at the month's first day."""
    return scoped_projects(staged_projects, ProjectScope.for_month(month))


def active_projects_as_of(staged_projects: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Projects in scope with the lookback counted from `as_of` (default: now)."""
    return scoped_projects(staged_projects, ProjectScope.as_of(as_of))


def int_monthly_hours(staged_entries: DataFrame, month: int) -> DataFrame:
    """Approved hours and revenue per (project_id, employee_id) for one month.

    The month bounds are literals, so the date range reaches the Parquet scan and, on a table
    partitioned by date, prunes partitions.
    """
    start, end = month_bounds(month)
    return (
        staged_entries.where((F.col("is_approved") == 1) & F.col("entry_date").between(start, end))
        .groupBy("project_id", "employee_id")
        .agg(*snapshot_measures())
    )


def int_employee_snapshot(staged_employees: DataFrame) -> DataFrame:
    """Currently active employees (flag exactly 1) with today's department, role and team."""
    return staged_employees.where(F.col("is_active") == 1).select(
        "employee_id", "employee_name", "department", "role", "team_code"
    )


def snapshot_fact(
    monthly_hours: DataFrame, projects_in_scope: DataFrame, active_employees: DataFrame, month: int
) -> DataFrame:
    """Join aggregated hours to in-scope projects (inner) and active employees (left).

    Hours are aggregated before the joins, so each join sees one row per project x employee.
    Hours on out-of-scope or unknown projects drop; inactive or unknown employees keep their
    hours with NULL department and role. The budget twelfth repeats on every employee row.
    """
    projects = projects_in_scope.select("project_id", "client_id", "office_id", "budget_usd")
    employees = active_employees.select("employee_id", "department", "role")
    return (
        monthly_hours.join(projects, "project_id", "inner")
        .join(employees, "employee_id", "left")
        .select(
            F.lit(month).cast("int").alias("snapshot_month"),
            "project_id",
            "employee_id",
            "client_id",
            "office_id",
            "department",
            "role",
            "billable_hours",
            "non_billable_hours",
            "revenue_usd",
            monthly_budget(F.col("budget_usd")).alias("monthly_budget_usd"),
        )
    )


def fct_project_monthly(sources: LegacySources, month: int, scope: ProjectScope | None = None) -> DataFrame:
    """The snapshot fact for `month`; the default scope anchors the lookback at the month start."""
    scope = scope or ProjectScope.for_month(month)
    return snapshot_fact(
        int_monthly_hours(stg_timesheet_entries(sources.timesheet_entries), month),
        scoped_projects(stg_projects(sources.projects), scope),
        int_employee_snapshot(stg_employees(sources.employees)),
        month,
    )


def lookback_anchor_differences(projects: DataFrame, month: int, as_of: dt.datetime) -> DataFrame:
    """Legacy project rows whose scope differs between the month- and the run-time-anchored lookback."""
    by_month = ProjectScope.for_month(month)
    by_run = ProjectScope.as_of(as_of)
    status, closed = F.col("status"), F.col("closeddate")
    flagged = projects.select(
        "projectid",
        "status",
        "closeddate",
        F.coalesce(by_month.contains(status, closed), F.lit(False)).alias("in_month_scope"),
        F.coalesce(by_run.contains(status, closed), F.lit(False)).alias("in_as_of_scope"),
    )
    return flagged.where(F.col("in_month_scope") != F.col("in_as_of_scope"))


def month_over_month(snapshot: DataFrame) -> DataFrame:
    """Each project's hours and revenue per loaded month, and their change since the loaded month before.

    Months without any row are passed over. A project that stops falls to 0 once; the first loaded
    month has nothing to compare with and gives no rows. Each month's sums also count as the next
    month's previous ones, so both sides meet in one aggregation.
    """
    measures = {"billable_hours": 32, "non_billable_hours": 32, "revenue_usd": 38}
    sums = snapshot.groupBy("project_id", "snapshot_month").agg(*(F.sum(name).alias(name) for name in measures))
    loaded = Window.orderBy("snapshot_month")  # one row for each month
    months = snapshot.select("snapshot_month").distinct().select(
        "snapshot_month", F.lag("snapshot_month").over(loaded).alias("previous"), F.lead("snapshot_month").over(loaded).alias("next")
    )
    dated = sums.join(F.broadcast(months), "snapshot_month")
    side = lambda month, previous, now: F.struct(month.alias("month"), previous.alias("previous_month"), F.lit(now).alias("now"))
    this, later = side(F.col("snapshot_month"), F.col("previous"), True), side(F.col("next"), F.col("snapshot_month"), False)
    sides = dated.withColumn("side", F.explode(F.array(this, later))).where("side.month IS NOT NULL AND side.previous_month IS NOT NULL")
    total = lambda name, now: F.coalesce(F.sum(F.when(F.col("side.now") == now, F.col(name))), F.lit(0))
    scale = lambda name: 4 if name == "revenue_usd" else 2
    change = lambda name: "revenue_change_usd" if name == "revenue_usd" else f"{name}_change"
    return sides.groupBy("project_id", F.col("side.month").alias("snapshot_month"), F.col("side.previous_month").alias("previous_month")).agg(
        *(total(name, True).cast(f"decimal({digits},{scale(name)})").alias(name) for name, digits in measures.items()),
        *((total(name, True) - total(name, False)).cast(f"decimal({min(38, digits + 1)},{scale(name)})").alias(change(name)) for name, digits in measures.items()),
    )
