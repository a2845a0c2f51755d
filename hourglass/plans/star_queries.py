"""Star-schema queries over a folder of source tables.

Each function takes a session and the folder holding the source tables as Parquet, and returns a
lazy DataFrame with the relation's declared columns and types. The ``*_SQL`` constants state the
same results in standard SQL over the source tables registered as views; the test suite compares
the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions.months import calendar_columns, dim_date as calendar, month_of
from hourglass.operators import reports, sketches, staging, star
from hourglass.plans.inputs import approved_entries, employee_versions, star_fact, star_projects
from hourglass.sources.tables import read_source


# Staging and dimensions -------------------------------------------------------------------------


def stg_src_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stg_src_projects(star_projects(spark, tables_dir))


def stg_src_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stg_src_employees(employee_versions(spark, tables_dir))


def stg_src_timesheet_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approved_entries(spark, tables_dir)


def dim_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_project(stg_src_projects(spark, tables_dir))


def dim_employee(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_employee(stg_src_employees(spark, tables_dir))


def dim_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_client(stg_src_projects(spark, tables_dir))


def dim_office(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_office(stg_src_projects(spark, tables_dir))


def fct_timesheet_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star_fact(spark, tables_dir)


def data_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar rows for every month from the first to the last month holding entries."""
    entries = read_source(spark, tables_dir, "src_timesheet_entries")
    span = entries.agg(
        month_of(F.min("entry_date")).alias("lo"), month_of(F.max("entry_date")).alias("hi")
    ).where(F.col("lo").isNotNull())
    months = span.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month"))
    return months.select(calendar_columns(F.col("month")))


# Reports ------------------------------------------------------------------------------------------


def revenue_by_client_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_by_client_month(star_fact(spark, tables_dir))


def hours_by_office_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hours_by_office_quarter(star_fact(spark, tables_dir), calendar(spark))


def hours_by_role_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hours_by_role_month(star_fact(spark, tables_dir), dim_employee(spark, tables_dir))


def manager_portfolio_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.manager_portfolio_month(star_fact(spark, tables_dir), star_projects(spark, tables_dir))


def billable_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.billable_utilization(star_fact(spark, tables_dir), employee_versions(spark, tables_dir))


def project_budget_burn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.project_budget_burn(star_fact(spark, tables_dir), star_projects(spark, tables_dir))


def budget_burn_against_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.budget_burn_against_plan(star_fact(spark, tables_dir), star_projects(spark, tables_dir))


def budget_spread_by_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.budget_spread_by_duration(star_projects(spark, tables_dir))


def project_month_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.project_month_totals(star_fact(spark, tables_dir))


def top_projects_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_projects_by_month(star_fact(spark, tables_dir))


def role_attribution_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.role_attribution_shift(star_fact(spark, tables_dir), employee_versions(spark, tables_dir))


def hours_conservation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hours_conservation(approved_entries(spark, tables_dir), star_fact(spark, tables_dir))


def conservation_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.conservation_breakdown(
        approved_entries(spark, tables_dir), employee_versions(spark, tables_dir), star_projects(spark, tables_dir)
    )


def headcount_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.headcount_by_month(employee_versions(spark, tables_dir))


def approx_distinct_employees_by_project_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_employees_by_project_month(approved_entries(spark, tables_dir))


def approx_daily_hours_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_daily_hours_quantiles(approved_entries(spark, tables_dir))


# Expected results in SQL --------------------------------------------------------------------------------------

FCT_TIMESHEET_MONTHLY_SQL = """
WITH versions AS (
    SELECT employee_version_id, employee_id,
           CAST(valid_from AS DATE) AS from_date,
           CAST(COALESCE(valid_to, TIMESTAMP '9999-12-31 00:00:00') AS DATE) AS to_date
    FROM src_employees
),
rollup AS (
    SELECT e.project_id AS project_key,
           v.employee_version_id AS employee_key,
           CAST(date_trunc('month', e.entry_date) AS DATE) AS report_month,
           SUM(CASE WHEN e.is_billable THEN e.hours ELSE 0 END) AS billable_hours,
           SUM(CASE WHEN NOT e.is_billable THEN e.hours ELSE 0 END) AS non_billable_hours,
           SUM(e.hours) AS total_hours,
           SUM(CASE WHEN e.is_billable THEN e.hours * e.hourly_rate_usd ELSE 0 END) AS revenue_usd
    FROM src_timesheet_entries e
    JOIN versions v
      ON e.employee_id = v.employee_id AND e.entry_date >= v.from_date AND e.entry_date < v.to_date
    WHERE e.is_approved
    GROUP BY 1, 2, 3
)
SELECT r.project_key, r.employee_key, r.report_month,
       p.client_id AS client_key, p.office_id AS office_key,
       r.billable_hours, r.non_billable_hours, r.total_hours, r.revenue_usd
FROM rollup r JOIN src_projects p ON p.project_id = r.project_key
"""

_WITH_FACT = f"WITH fact AS ({FCT_TIMESHEET_MONTHLY_SQL})\n"

_CALENDAR_COLUMNS_SQL = """
    m AS date_key, m AS report_month,
    CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month_number,
    rpad(strftime(m, '%B'), 9, ' ') AS month_name, strftime(m, '%b') AS month_short,
    CAST(quarter(m) AS INTEGER) AS quarter, 'Q' || CAST(quarter(m) AS VARCHAR) AS quarter_name,
    CAST(year(m) * 100 + month(m) AS INTEGER) AS year_month_int, strftime(m, '%Y-%m') AS year_month_str
"""

DIM_DATE_SQL = f"""
SELECT {_CALENDAR_COLUMNS_SQL}
FROM (SELECT CAST(g AS DATE) AS m
      FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2030-12-01', INTERVAL 1 MONTH) t(g))
"""

STG_SRC_PROJECTS_SQL = """
SELECT project_id, project_code, project_name, client_id, project_manager_id, office_id,
       start_date, planned_end_date, actual_end_date,
       CAST(COALESCE(budget_usd, 0) AS DECIMAL(18,2)) AS budget_usd, status, updated_at
FROM src_projects
"""

STG_SRC_EMPLOYEES_SQL = """
SELECT employee_version_id, employee_id, employee_code, full_name, email, department, role, team_code,
       hire_date, termination_date, valid_from,
       COALESCE(valid_to, TIMESTAMP '9999-12-31 00:00:00') AS valid_to, is_current
FROM src_employees
"""

STG_SRC_TIMESHEET_ENTRIES_SQL = "SELECT * FROM src_timesheet_entries WHERE is_approved"

DIM_PROJECT_SQL = f"SELECT project_id AS project_key, * FROM ({STG_SRC_PROJECTS_SQL})"

DIM_EMPLOYEE_SQL = f"""
SELECT employee_version_id AS employee_key, employee_id, employee_code, full_name, email, department,
       role, team_code, hire_date, termination_date, valid_from, valid_to, is_current
FROM ({STG_SRC_EMPLOYEES_SQL})
"""

DIM_CLIENT_SQL = """
SELECT DISTINCT client_id AS client_key, client_id, CAST(NULL AS VARCHAR) AS client_name
FROM src_projects WHERE client_id IS NOT NULL
"""

DIM_OFFICE_SQL = """
SELECT DISTINCT office_id AS office_key, office_id, CAST(NULL AS VARCHAR) AS office_name
FROM src_projects WHERE office_id IS NOT NULL
"""

DATA_CALENDAR_SQL = f"""
SELECT {_CALENDAR_COLUMNS_SQL}
FROM (SELECT CAST(g AS DATE) AS m
      FROM (SELECT date_trunc('month', MIN(entry_date)) AS lo, date_trunc('month', MAX(entry_date)) AS hi
            FROM src_timesheet_entries) b,
           generate_series(b.lo, b.hi, INTERVAL 1 MONTH) t(g))
"""

REVENUE_BY_CLIENT_MONTH_SQL = _WITH_FACT + """
SELECT client_key, report_month, SUM(billable_hours) AS billable_hours,
       SUM(non_billable_hours) AS non_billable_hours, SUM(total_hours) AS total_hours,
       SUM(revenue_usd) AS revenue_usd, COUNT(DISTINCT project_key) AS projects
FROM fact GROUP BY 1, 2
"""

HOURS_BY_OFFICE_QUARTER_SQL = _WITH_FACT + f"""
, cal AS ({DIM_DATE_SQL})
SELECT f.office_key, c.year, c.quarter, SUM(f.total_hours) AS total_hours,
       SUM(f.billable_hours) AS billable_hours, SUM(f.revenue_usd) AS revenue_usd
FROM fact f JOIN cal c ON c.report_month = f.report_month
GROUP BY 1, 2, 3
"""

HOURS_BY_ROLE_MONTH_SQL = _WITH_FACT + """
SELECT e.role, e.department, f.report_month, SUM(f.total_hours) AS total_hours,
       SUM(f.billable_hours) AS billable_hours, SUM(f.revenue_usd) AS revenue_usd
FROM fact f JOIN src_employees e ON e.employee_version_id = f.employee_key
GROUP BY 1, 2, 3
"""

MANAGER_PORTFOLIO_MONTH_SQL = _WITH_FACT + """
SELECT m.project_manager_id, f.report_month, COUNT(DISTINCT f.project_key) AS projects,
       SUM(f.total_hours) AS total_hours, SUM(f.revenue_usd) AS revenue_usd
FROM fact f
JOIN (SELECT DISTINCT project_id, project_manager_id FROM src_projects) m ON m.project_id = f.project_key
GROUP BY 1, 2
"""

BILLABLE_UTILIZATION_SQL = _WITH_FACT + """
SELECT o.employee_id, f.report_month, SUM(f.billable_hours) AS billable_hours,
       SUM(f.total_hours) AS total_hours,
       CASE WHEN SUM(f.total_hours) <> 0
            THEN CAST(SUM(f.billable_hours) AS DOUBLE) / CAST(SUM(f.total_hours) AS DOUBLE) END AS utilization
FROM fact f
JOIN (SELECT DISTINCT employee_version_id, employee_id FROM src_employees) o ON o.employee_version_id = f.employee_key
GROUP BY 1, 2
"""

_LATEST_PROJECT_SQL = """
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY updated_at DESC NULLS LAST) AS rn
        FROM src_projects) WHERE rn = 1
)
"""

PROJECT_BUDGET_BURN_SQL = _WITH_FACT + f""", {_LATEST_PROJECT_SQL},
monthly AS (
    SELECT project_key, report_month, SUM(COALESCE(revenue_usd, 0)) AS revenue_usd
    FROM fact GROUP BY 1, 2
)
SELECT m.project_key, m.report_month, m.revenue_usd,
       SUM(m.revenue_usd) OVER (PARTITION BY m.project_key ORDER BY m.report_month
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue_usd,
       CAST(COALESCE(l.budget_usd, 0) AS DECIMAL(18,2)) AS budget_usd,
       CASE WHEN COALESCE(l.budget_usd, 0) <> 0 THEN
            CAST(SUM(m.revenue_usd) OVER (PARTITION BY m.project_key ORDER BY m.report_month
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / CAST(l.budget_usd AS DOUBLE)
       END AS burn_ratio
FROM monthly m JOIN latest l ON l.project_id = m.project_key
"""

BUDGET_SPREAD_BY_DURATION_SQL = f"WITH {_LATEST_PROJECT_SQL}" + """
, d AS (
    SELECT project_id, COALESCE(actual_end_date, planned_end_date) AS end_date,
           CAST((year(COALESCE(actual_end_date, planned_end_date)) * 12 + month(COALESCE(actual_end_date, planned_end_date)))
                - (year(start_date) * 12 + month(start_date)) + 1 AS INTEGER) AS duration_months,
           COALESCE(budget_usd, 0) AS budget
    FROM latest
)
SELECT project_id, end_date, duration_months,
       CASE WHEN duration_months >= 1
            THEN CAST(round(CAST(budget AS DECIMAL(38,10)) / duration_months, 6) AS DECIMAL(24,6)) END AS monthly_budget_usd
FROM d
"""

BUDGET_BURN_AGAINST_PLAN_SQL = _WITH_FACT + f""", spread AS ({BUDGET_SPREAD_BY_DURATION_SQL}),
{_LATEST_PROJECT_SQL},
monthly AS (
    SELECT project_key, report_month, SUM(COALESCE(revenue_usd, 0)) AS revenue_usd FROM fact GROUP BY 1, 2
), burn AS (
    SELECT m.project_key, m.report_month,
           SUM(m.revenue_usd) OVER (PARTITION BY m.project_key ORDER BY m.report_month
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue_usd,
           CAST(s.monthly_budget_usd * least(greatest(
               (year(m.report_month) * 12 + month(m.report_month)) - (year(l.start_date) * 12 + month(l.start_date)) + 1,
               0), s.duration_months) AS DECIMAL(38,6)) AS planned_budget_usd
    FROM monthly m JOIN spread s ON s.project_id = m.project_key JOIN latest l ON l.project_id = m.project_key
)
SELECT project_key, report_month, cumulative_revenue_usd, planned_budget_usd,
       cumulative_revenue_usd > planned_budget_usd AS ahead_of_plan
FROM burn
"""

PROJECT_MONTH_TOTALS_SQL = _WITH_FACT + """
SELECT project_key, report_month, COUNT(DISTINCT employee_key) AS employee_versions,
       SUM(billable_hours) AS billable_hours, SUM(non_billable_hours) AS non_billable_hours,
       SUM(total_hours) AS total_hours, SUM(revenue_usd) AS revenue_usd
FROM fact GROUP BY 1, 2
"""

TOP_PROJECTS_BY_MONTH_SQL = _WITH_FACT + """
, p AS (
    SELECT report_month, project_key, SUM(COALESCE(revenue_usd, 0)) AS revenue_usd,
           SUM(COALESCE(total_hours, 0)) AS total_hours
    FROM fact GROUP BY 1, 2
), r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY report_month ORDER BY revenue_usd DESC, project_key ASC) AS INTEGER) AS rank
    FROM p
)
SELECT report_month, rank, project_key, revenue_usd, total_hours FROM r WHERE rank <= 10
"""

ROLE_ATTRIBUTION_SHIFT_SQL = _WITH_FACT + """
, latest AS (
    SELECT employee_id, role AS latest_role FROM (
        SELECT employee_id, role,
               row_number() OVER (PARTITION BY employee_id ORDER BY valid_from DESC, employee_version_id DESC) AS rn
        FROM (SELECT DISTINCT * FROM src_employees)) WHERE rn = 1
), j AS (
    SELECT f.total_hours, e.role AS work_role, l.latest_role
    FROM fact f
    JOIN src_employees e ON e.employee_version_id = f.employee_key
    JOIN latest l ON l.employee_id = e.employee_id
), sides AS (
    SELECT work_role AS role, total_hours AS w, NULL AS l FROM j
    UNION ALL
    SELECT latest_role AS role, NULL AS w, total_hours AS l FROM j
)
SELECT role, COALESCE(SUM(w), 0) AS hours_at_work_role, COALESCE(SUM(l), 0) AS hours_latest_role
FROM sides GROUP BY role
"""

HOURS_CONSERVATION_SQL = _WITH_FACT + """
, a AS (
    SELECT CAST(date_trunc('month', entry_date) AS DATE) AS report_month, SUM(hours) AS h
    FROM src_timesheet_entries WHERE is_approved AND entry_date IS NOT NULL GROUP BY 1
), b AS (
    SELECT report_month, SUM(total_hours) AS h FROM fact GROUP BY 1
)
SELECT COALESCE(a.report_month, b.report_month) AS report_month,
       COALESCE(a.h, 0) AS approved_hours, COALESCE(b.h, 0) AS fact_hours,
       COALESCE(b.h, 0) - COALESCE(a.h, 0) AS difference_hours
FROM a FULL OUTER JOIN b ON a.report_month = b.report_month
"""

CONSERVATION_BREAKDOWN_SQL = """
WITH e AS (
    SELECT project_id, employee_id, entry_date, hours FROM src_timesheet_entries
    WHERE is_approved AND entry_date IS NOT NULL
), m AS (
    SELECT d.employee_id, d.entry_date, COUNT(*) AS matches
    FROM (SELECT DISTINCT employee_id, entry_date FROM e) d
    JOIN src_employees v
      ON v.employee_id = d.employee_id AND d.entry_date >= CAST(v.valid_from AS DATE)
     AND d.entry_date < CAST(COALESCE(v.valid_to, TIMESTAMP '9999-12-31 00:00:00') AS DATE)
    GROUP BY 1, 2
), p AS (SELECT project_id, COUNT(*) AS project_rows FROM src_projects GROUP BY 1),
j AS (
    SELECT CAST(date_trunc('month', e.entry_date) AS DATE) AS report_month, e.hours,
           COALESCE(m.matches, 0) AS mm, COALESCE(p.project_rows, 0) AS pp
    FROM e LEFT JOIN m ON m.employee_id = e.employee_id AND m.entry_date = e.entry_date
    LEFT JOIN p ON p.project_id = e.project_id
)
SELECT report_month,
       COALESCE(SUM(hours), 0) AS approved_hours,
       COALESCE(SUM(hours) FILTER (WHERE mm = 0), 0) AS no_version_hours,
       COALESCE(SUM(hours) FILTER (WHERE mm > 0 AND pp = 0), 0) AS unknown_project_hours,
       COALESCE(SUM(hours * (mm * pp - 1)) FILTER (WHERE mm * pp > 1), 0) AS extra_hours
FROM j GROUP BY 1
"""

HEADCOUNT_BY_MONTH_SQL = f"""
WITH cal AS ({DIM_DATE_SQL}),
v AS (
    SELECT DISTINCT employee_id, department, CAST(valid_from AS DATE) AS from_date,
           CAST(COALESCE(valid_to, TIMESTAMP '9999-12-31 00:00:00') AS DATE) AS to_date
    FROM src_employees
)
SELECT c.report_month, v.department, COUNT(DISTINCT v.employee_id) AS headcount
FROM cal c JOIN v ON v.from_date <= c.report_month AND c.report_month < v.to_date
GROUP BY 1, 2
"""

APPROX_DISTINCT_EMPLOYEES_BY_PROJECT_MONTH_SQL = """
SELECT project_id, CAST(date_trunc('month', entry_date) AS DATE) AS entry_month,
       COUNT(DISTINCT employee_id) AS employees
FROM src_timesheet_entries WHERE is_approved AND entry_date IS NOT NULL
GROUP BY 1, 2
"""

SQL: dict[str, str] = {
    "stg_src_projects": STG_SRC_PROJECTS_SQL,
    "stg_src_employees": STG_SRC_EMPLOYEES_SQL,
    "stg_src_timesheet_entries": STG_SRC_TIMESHEET_ENTRIES_SQL,
    "dim_project": DIM_PROJECT_SQL,
    "dim_employee": DIM_EMPLOYEE_SQL,
    "dim_client": DIM_CLIENT_SQL,
    "dim_office": DIM_OFFICE_SQL,
    "fct_timesheet_monthly": FCT_TIMESHEET_MONTHLY_SQL,
    "data_calendar": DATA_CALENDAR_SQL,
    "revenue_by_client_month": REVENUE_BY_CLIENT_MONTH_SQL,
    "hours_by_office_quarter": HOURS_BY_OFFICE_QUARTER_SQL,
    "hours_by_role_month": HOURS_BY_ROLE_MONTH_SQL,
    "manager_portfolio_month": MANAGER_PORTFOLIO_MONTH_SQL,
    "billable_utilization": BILLABLE_UTILIZATION_SQL,
    "project_budget_burn": PROJECT_BUDGET_BURN_SQL,
    "budget_spread_by_duration": BUDGET_SPREAD_BY_DURATION_SQL,
    "project_month_totals": PROJECT_MONTH_TOTALS_SQL,
    "top_projects_by_month": TOP_PROJECTS_BY_MONTH_SQL,
    "role_attribution_shift": ROLE_ATTRIBUTION_SHIFT_SQL,
    "hours_conservation": HOURS_CONSERVATION_SQL,
    "headcount_by_month": HEADCOUNT_BY_MONTH_SQL,
    "conservation_breakdown": CONSERVATION_BREAKDOWN_SQL,
    "budget_burn_against_plan": BUDGET_BURN_AGAINST_PLAN_SQL,
}
