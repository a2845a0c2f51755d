"""Monthly snapshot queries over a folder of source tables.

Each function takes a session, the folder holding the source tables as Parquet, and the
snapshot month where one applies (an integer ``YYYYMM``, validated before anything is read).
The ``*_SQL`` constants state the results in standard SQL for the default month 202410.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions.months import DEFAULT_SNAPSHOT_MONTH, month_bounds, validate_month
from hourglass.operators import reports, snapshot, staging, star
from hourglass.plans.star_queries import FCT_TIMESHEET_MONTHLY_SQL
from hourglass.sources.tables import legacy_sources, read_source, star_sources

# Run time used when a query compares the month-anchored and the run-time-anchored lookback.
DEFAULT_AS_OF = dt.datetime(2025, 1, 15, 10, 0, 0)


def _projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stg_projects(read_source(spark, tables_dir, "projects"))


def stg_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _projects(spark, tables_dir)


def stg_timesheet_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stg_timesheet_entries(read_source(spark, tables_dir, "timesheet_entries"))


def stg_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stg_employees(read_source(spark, tables_dir, "employees"))


def int_active_projects(spark: SparkSession, tables_dir: str, month: int = DEFAULT_SNAPSHOT_MONTH) -> DataFrame:
    validate_month(month)
    return snapshot.int_active_projects(_projects(spark, tables_dir), month)


def active_projects_as_of(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Project scope of the legacy loading job; `as_of` defaults to the moment the job runs."""
    return snapshot.active_projects_as_of(_projects(spark, tables_dir), as_of)


def int_monthly_hours(spark: SparkSession, tables_dir: str, month: int = DEFAULT_SNAPSHOT_MONTH) -> DataFrame:
    validate_month(month)
    return snapshot.int_monthly_hours(stg_timesheet_entries(spark, tables_dir), month)


def int_employee_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot.int_employee_snapshot(stg_employees(spark, tables_dir))


def fct_project_monthly(spark: SparkSession, tables_dir: str, month: int = DEFAULT_SNAPSHOT_MONTH) -> DataFrame:
    validate_month(month)
    return snapshot.fct_project_monthly(legacy_sources(spark, tables_dir), month)


def snapshot_department_totals(spark: SparkSession, tables_dir: str, month: int = DEFAULT_SNAPSHOT_MONTH) -> DataFrame:
    return reports.snapshot_department_totals(fct_project_monthly(spark, tables_dir, month))


def lookback_anchor_differences(
    spark: SparkSession, tables_dir: str, month: int = DEFAULT_SNAPSHOT_MONTH, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    validate_month(month)
    return snapshot.lookback_anchor_differences(read_source(spark, tables_dir, "projects"), month, as_of)


def snapshot_star_reconciliation(
    spark: SparkSession, tables_dir: str, month: int = DEFAULT_SNAPSHOT_MONTH
) -> DataFrame:
    start, end = month_bounds(month)
    star_in = star_sources(spark, tables_dir)
    # The month's bounds reach the scan, which the fact's own month column would not.
    entries = star_in.src_timesheet_entries.where(F.col("entry_date").between(start, end))
    star_in = replace(star_in, src_timesheet_entries=entries)
    return reports.snapshot_star_reconciliation(
        fct_project_monthly(spark, tables_dir, month),
        star.fct_timesheet_monthly(star_in),
        star_in.src_employees,
        month,
    )


# Expected results in SQL (snapshot month 202410: 2024-10-01 to 2024-10-31, lookback from 2024-07-01) ------

STG_PROJECTS_SQL = """
SELECT projectid AS project_id, projectcode AS project_code, projectname AS project_name,
       clientid AS client_id, pmuserid AS pm_user_id, officeid AS office_id,
       CAST(COALESCE(budgetusd, 0) AS DECIMAL(18,2)) AS budget_usd, status, closeddate AS closed_date
FROM projects
"""

STG_TIMESHEET_ENTRIES_SQL = """
SELECT projectid AS project_id, employeeid AS employee_id, entrydate AS entry_date, hours,
       hourlyrate AS hourly_rate, isbillable AS is_billable, isapproved AS is_approved
FROM timesheet_entries
"""

STG_EMPLOYEES_SQL = """
SELECT employeeid AS employee_id, employeename AS employee_name, department, role,
       teamcode AS team_code, isactive AS is_active
FROM employees
"""

INT_ACTIVE_PROJECTS_SQL = f"""
SELECT project_id, project_code, project_name, client_id, pm_user_id, office_id, budget_usd, status
FROM ({STG_PROJECTS_SQL})
WHERE status IN ('Active', 'OnHold') OR (status = 'Closed' AND closed_date >= DATE '2024-07-01')
"""

INT_MONTHLY_HOURS_SQL = """
SELECT projectid AS project_id, employeeid AS employee_id,
       SUM(CASE WHEN isbillable = 1 THEN hours ELSE 0 END) AS billable_hours,
       SUM(CASE WHEN isbillable = 0 THEN hours ELSE 0 END) AS non_billable_hours,
       SUM(hours * hourlyrate) AS revenue_usd
FROM timesheet_entries
WHERE isapproved = 1 AND entrydate BETWEEN DATE '2024-10-01' AND DATE '2024-10-31'
GROUP BY 1, 2
"""

INT_EMPLOYEE_SNAPSHOT_SQL = """
SELECT employeeid AS employee_id, employeename AS employee_name, department, role, teamcode AS team_code
FROM employees WHERE isactive = 1
"""

FCT_PROJECT_MONTHLY_SQL = f"""
SELECT CAST(202410 AS INTEGER) AS snapshot_month, h.project_id, h.employee_id, p.client_id, p.office_id,
       e.department, e.role, h.billable_hours, h.non_billable_hours, h.revenue_usd,
       CAST(round(CAST(p.budget_usd AS DECIMAL(38,10)) / 12, 6) AS DECIMAL(23,6)) AS monthly_budget_usd
FROM ({INT_MONTHLY_HOURS_SQL}) h
JOIN ({INT_ACTIVE_PROJECTS_SQL}) p ON p.project_id = h.project_id
LEFT JOIN ({INT_EMPLOYEE_SNAPSHOT_SQL}) e ON e.employee_id = h.employee_id
"""

SNAPSHOT_DEPARTMENT_TOTALS_SQL = f"""
SELECT department, COUNT(DISTINCT project_id) AS projects, SUM(billable_hours) AS billable_hours,
       SUM(non_billable_hours) AS non_billable_hours, SUM(revenue_usd) AS revenue_usd
FROM ({FCT_PROJECT_MONTHLY_SQL}) GROUP BY 1
"""

# as_of 2025-01-15 10:00: the cutoff 2024-10-15 10:00 keeps close dates from 2024-10-16.
LOOKBACK_ANCHOR_DIFFERENCES_SQL = """
WITH f AS (
    SELECT projectid, status, closeddate,
           COALESCE(status IN ('Active', 'OnHold') OR (status = 'Closed' AND closeddate >= DATE '2024-07-01'), FALSE) AS in_month_scope,
           COALESCE(status IN ('Active', 'OnHold') OR (status = 'Closed' AND closeddate >= DATE '2024-10-16'), FALSE) AS in_as_of_scope
    FROM projects
)
SELECT * FROM f WHERE in_month_scope <> in_as_of_scope
"""

SNAPSHOT_STAR_RECONCILIATION_SQL = f"""
WITH star AS ({FCT_TIMESHEET_MONTHLY_SQL}),
sides AS (
    SELECT project_id, employee_id, FALSE AS is_star, billable_hours, revenue_usd
    FROM ({FCT_PROJECT_MONTHLY_SQL})
    UNION ALL
    SELECT s.project_key, o.employee_id, TRUE, s.billable_hours, s.revenue_usd
    FROM star s JOIN (SELECT DISTINCT employee_version_id, employee_id FROM src_employees) o
      ON o.employee_version_id = s.employee_key
    WHERE s.report_month = DATE '2024-10-01'
)
SELECT project_id, employee_id,
       COALESCE(SUM(billable_hours) FILTER (WHERE NOT is_star), 0) AS snapshot_billable_hours,
       COALESCE(SUM(billable_hours) FILTER (WHERE is_star), 0) AS star_billable_hours,
       COALESCE(SUM(revenue_usd) FILTER (WHERE NOT is_star), 0) AS snapshot_revenue_usd,
       COALESCE(SUM(revenue_usd) FILTER (WHERE is_star), 0) AS star_revenue_usd,
       COALESCE(SUM(revenue_usd) FILTER (WHERE is_star), 0) - COALESCE(SUM(revenue_usd) FILTER (WHERE NOT is_star), 0)
           AS revenue_difference_usd
FROM sides GROUP BY 1, 2
"""

# Every month from 201901 to 202512, each with its own month-anchored lookback.
SNAPSHOT_BACKFILL_SQL = """
WITH h AS (
    SELECT CAST(date_trunc('month', entrydate) AS DATE) AS m, projectid AS project_id, employeeid AS employee_id,
           SUM(CASE WHEN isbillable = 1 THEN hours ELSE 0 END) AS billable_hours,
           SUM(CASE WHEN isbillable = 0 THEN hours ELSE 0 END) AS non_billable_hours,
           SUM(hours * hourlyrate) AS revenue_usd
    FROM timesheet_entries
    WHERE isapproved = 1 AND entrydate BETWEEN DATE '2019-01-01' AND DATE '2025-12-31'
    GROUP BY 1, 2, 3
)
SELECT CAST(year(h.m) * 100 + month(h.m) AS INTEGER) AS snapshot_month, h.project_id, h.employee_id,
       p.clientid AS client_id, p.officeid AS office_id, e.department, e.role,
       h.billable_hours, h.non_billable_hours, h.revenue_usd,
       CAST(round(CAST(COALESCE(p.budgetusd, 0) AS DECIMAL(38,10)) / 12, 6) AS DECIMAL(23,6)) AS monthly_budget_usd
FROM h
JOIN projects p ON p.projectid = h.project_id
 AND (p.status IN ('Active', 'OnHold') OR (p.status = 'Closed' AND p.closeddate >= h.m - INTERVAL 3 MONTH))
LEFT JOIN (SELECT * FROM employees WHERE isactive = 1) e ON e.employeeid = h.employee_id
"""

SQL: dict[str, str] = {
    "stg_projects": STG_PROJECTS_SQL,
    "stg_timesheet_entries": STG_TIMESHEET_ENTRIES_SQL,
    "stg_employees": STG_EMPLOYEES_SQL,
    "int_active_projects": INT_ACTIVE_PROJECTS_SQL,
    "int_monthly_hours": INT_MONTHLY_HOURS_SQL,
    "int_employee_snapshot": INT_EMPLOYEE_SNAPSHOT_SQL,
    "fct_project_monthly": FCT_PROJECT_MONTHLY_SQL,
    "snapshot_department_totals": SNAPSHOT_DEPARTMENT_TOTALS_SQL,
    "lookback_anchor_differences": LOOKBACK_ANCHOR_DIFFERENCES_SQL,
    "snapshot_star_reconciliation": SNAPSHOT_STAR_RECONCILIATION_SQL,
}
