"""Data-check queries over a folder of source tables.

Each function takes a session and the folder holding the source tables as Parquet. The
``*_SQL`` constants state the results in standard SQL over the source tables as views.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hourglass.functions.months import DEFAULT_SNAPSHOT_MONTH
from hourglass.operators import checks, quality
from hourglass.plans import snapshot_queries
from hourglass.plans.relations import all_relations
from hourglass.plans.inputs import approved_entries, employee_versions, star_fact, star_projects
from hourglass.plans.star_queries import FCT_TIMESHEET_MONTHLY_SQL
from hourglass.sources.sinks import materialize
from hourglass.sources.tables import read_source

# Day used by the role lookup when none is given.
DEFAULT_LOOKUP_DAY = dt.date(2024, 10, 15)

UNIQUE_COLUMNS = (
    ("stg_projects", "project_id"),
    ("stg_employees", "employee_id"),
    ("stg_src_projects", "project_id"),
    ("stg_src_employees", "employee_version_id"),
    ("stg_src_timesheet_entries", "entry_id"),
    ("dim_project", "project_key"),
    ("dim_employee", "employee_key"),
    ("dim_client", "client_key"),
    ("dim_office", "office_key"),
    ("dim_date", "date_key"),
)


def unique_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    relations = all_relations(spark, tables_dir)
    return checks.unique_violations([(r, c, relations[r]) for r, c in UNIQUE_COLUMNS])


def entries_missing_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.entries_missing_required(approved_entries(spark, tables_dir))


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.orphan_references(
        read_source(spark, tables_dir, "src_timesheet_entries"),
        star_projects(spark, tables_dir),
        employee_versions(spark, tables_dir),
    )


def daily_hours_over_24(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.daily_hours_over(approved_entries(spark, tables_dir))


def fact_grain_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.fact_grain_duplicates(star_fact(spark, tables_dir))


def version_chain_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.version_chain_breaks(employee_versions(spark, tables_dir))


def entries_without_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.entries_without_version(approved_entries(spark, tables_dir), employee_versions(spark, tables_dir))


def uncovered_days_by_employee_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.uncovered_days_by_employee_month(
        approved_entries(spark, tables_dir), employee_versions(spark, tables_dir)
    )


def entries_with_multiple_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.entries_with_multiple_versions(approved_entries(spark, tables_dir), employee_versions(spark, tables_dir))


def entry_version_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.entry_version_matches(approved_entries(spark, tables_dir), employee_versions(spark, tables_dir))


def legacy_flag_out_of_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.legacy_flag_out_of_range(read_source(spark, tables_dir, "timesheet_entries"))


def entry_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.entry_redeliveries(read_source(spark, tables_dir, "src_timesheet_entries"))


def late_entries_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.late_entries_by_month(approved_entries(spark, tables_dir))


def pending_approval_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.pending_approval_hours(read_source(spark, tables_dir, "src_timesheet_entries"))


def roles_on_date(spark: SparkSession, tables_dir: str, day: dt.date = DEFAULT_LOOKUP_DAY) -> DataFrame:
    return checks.roles_on_date(employee_versions(spark, tables_dir), day)


def current_version_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.current_version_conflicts(employee_versions(spark, tables_dir))


def project_extract_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.project_extract_conflicts(star_projects(spark, tables_dir))


def project_source_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.project_source_mismatch(read_source(spark, tables_dir, "projects"), star_projects(spark, tables_dir))


def quality_report(spark: SparkSession, tables_dir: str, month: int = DEFAULT_SNAPSHOT_MONTH) -> DataFrame:
    """All 39 checks. The star fact, read by its not-NULL and its foreign-key checks, is
    computed once into the work folder; every other relation is read by a single scan."""
    relations = all_relations(spark, tables_dir, month)
    relations["fct_timesheet_monthly"] = materialize(relations["fct_timesheet_monthly"])
    return quality.quality_report(relations)


# Expected results in SQL ------------------------------------------------------------------------------------

_VERSIONS_SQL = """
versions AS (
    SELECT employee_version_id, employee_id, role, department, team_code,
           CAST(valid_from AS DATE) AS from_date,
           CAST(COALESCE(valid_to, TIMESTAMP '9999-12-31 00:00:00') AS DATE) AS to_date
    FROM src_employees
)
"""

ENTRIES_MISSING_REQUIRED_SQL = """
SELECT entry_id, created_at,
       list_filter([CASE WHEN entry_id IS NULL THEN 'entry_id' END,
                    CASE WHEN project_id IS NULL THEN 'project_id' END,
                    CASE WHEN employee_id IS NULL THEN 'employee_id' END,
                    CASE WHEN entry_date IS NULL THEN 'entry_date' END], lambda x: x IS NOT NULL) AS missing_columns
FROM src_timesheet_entries
WHERE is_approved AND (entry_id IS NULL OR project_id IS NULL OR employee_id IS NULL OR entry_date IS NULL)
"""

ORPHAN_REFERENCES_SQL = """
SELECT 'entry_project' AS check_name, project_id AS missing_id, COUNT(*) AS referring_rows
FROM src_timesheet_entries
WHERE project_id IS NOT NULL AND project_id NOT IN (SELECT project_id FROM src_projects)
GROUP BY 1, 2
UNION ALL
SELECT 'entry_employee', employee_id, COUNT(*)
FROM src_timesheet_entries
WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM src_employees WHERE employee_id IS NOT NULL)
GROUP BY 1, 2
UNION ALL
SELECT 'project_manager', project_manager_id, COUNT(*)
FROM src_projects
WHERE project_manager_id IS NOT NULL AND project_manager_id NOT IN (SELECT employee_id FROM src_employees WHERE employee_id IS NOT NULL)
GROUP BY 1, 2
"""

DAILY_HOURS_OVER_24_SQL = """
SELECT employee_id, entry_date, SUM(hours) AS total_daily_hours
FROM src_timesheet_entries WHERE is_approved
GROUP BY 1, 2 HAVING SUM(hours) > 24
"""

FACT_GRAIN_DUPLICATES_SQL = f"""
SELECT project_key, employee_key, report_month, COUNT(*) AS fact_rows
FROM ({FCT_TIMESHEET_MONTHLY_SQL})
GROUP BY 1, 2, 3 HAVING COUNT(*) > 1
"""

VERSION_CHAIN_BREAKS_SQL = """
WITH v AS (SELECT DISTINCT employee_id, employee_version_id, valid_from, valid_to FROM src_employees),
p AS (
    SELECT employee_id, employee_version_id,
           lead(employee_version_id) OVER w AS next_version_id, valid_to,
           lead(valid_from) OVER w AS next_valid_from
    FROM v WINDOW w AS (PARTITION BY employee_id ORDER BY valid_from, employee_version_id)
), k AS (
    SELECT *, CASE WHEN valid_to IS NULL OR next_valid_from < valid_to THEN 'overlap'
                   WHEN next_valid_from > valid_to THEN 'gap' END AS kind
    FROM p WHERE next_version_id IS NOT NULL
)
SELECT * FROM k WHERE kind IS NOT NULL
"""

ENTRIES_WITHOUT_VERSION_SQL = f"""
WITH {_VERSIONS_SQL}
SELECT e.entry_id, e.employee_id, e.entry_date, e.hours
FROM src_timesheet_entries e
WHERE e.is_approved AND NOT EXISTS (
    SELECT 1 FROM versions v
    WHERE v.employee_id = e.employee_id AND e.entry_date >= v.from_date AND e.entry_date < v.to_date)
"""

UNCOVERED_DAYS_BY_EMPLOYEE_MONTH_SQL = f"""
WITH {_VERSIONS_SQL}
SELECT e.employee_id, CAST(date_trunc('month', e.entry_date) AS DATE) AS entry_month,
       COUNT(DISTINCT e.entry_date) AS uncovered_days, COUNT(*) AS entries, SUM(e.hours) AS hours
FROM src_timesheet_entries e
WHERE e.is_approved AND e.employee_id IS NOT NULL AND e.entry_date IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM versions v
    WHERE v.employee_id = e.employee_id AND e.entry_date >= v.from_date AND e.entry_date < v.to_date)
GROUP BY 1, 2
"""

ENTRIES_WITH_MULTIPLE_VERSIONS_SQL = f"""
WITH {_VERSIONS_SQL},
e AS (SELECT *, row_number() OVER () AS rid FROM src_timesheet_entries WHERE is_approved)
SELECT e.entry_id, e.employee_id, e.entry_date, e.hours, COUNT(*) AS matches
FROM e JOIN versions v
  ON v.employee_id = e.employee_id AND e.entry_date >= v.from_date AND e.entry_date < v.to_date
GROUP BY e.rid, e.entry_id, e.employee_id, e.entry_date, e.hours
HAVING COUNT(*) >= 2
"""

ENTRY_VERSION_MATCHES_SQL = f"""
WITH {_VERSIONS_SQL}
SELECT e.entry_id, e.project_id, e.employee_id, e.entry_date, e.hours,
       v.employee_version_id AS employee_key, v.role, v.department
FROM src_timesheet_entries e JOIN versions v
  ON v.employee_id = e.employee_id AND e.entry_date >= v.from_date AND e.entry_date < v.to_date
WHERE e.is_approved
"""

LEGACY_FLAG_OUT_OF_RANGE_SQL = """
SELECT 'isbillable' AS flag, isbillable AS flag_value, COUNT(*) AS lines
FROM timesheet_entries WHERE isbillable IS NULL OR isbillable NOT IN (0, 1) GROUP BY 1, 2
UNION ALL
SELECT 'isapproved', isapproved, COUNT(*)
FROM timesheet_entries WHERE isapproved IS NULL OR isapproved NOT IN (0, 1) GROUP BY 1, 2
"""

ENTRY_REDELIVERIES_SQL = """
WITH d AS (SELECT *, COUNT(*) AS copies FROM src_timesheet_entries GROUP BY ALL)
SELECT entry_id, SUM(copies) AS deliveries, COUNT(*) AS distinct_rows, COUNT(*) > 1 AS is_corrected,
       MIN(created_at) AS first_created_at, MAX(created_at) AS last_created_at
FROM d GROUP BY entry_id HAVING SUM(copies) >= 2
"""

LATE_ENTRIES_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', entry_date) AS DATE) AS entry_month, COUNT(*) AS late_entries,
       SUM(hours) AS late_hours, MAX(created_at) AS last_created_at
FROM src_timesheet_entries
WHERE is_approved AND entry_date IS NOT NULL AND CAST(created_at AS DATE) > last_day(entry_date)
GROUP BY 1
"""

PENDING_APPROVAL_HOURS_SQL = """
SELECT CAST(date_trunc('month', entry_date) AS DATE) AS entry_month,
       CASE WHEN is_approved IS NULL THEN 'unknown' ELSE 'not_approved' END AS approval_state,
       COUNT(*) AS entries, SUM(hours) AS hours
FROM src_timesheet_entries
WHERE entry_date IS NOT NULL AND (is_approved IS NULL OR NOT is_approved)
GROUP BY 1, 2
"""

ROLES_ON_DATE_SQL = f"""
WITH {_VERSIONS_SQL}
SELECT DISTINCT employee_version_id, employee_id, role, department, team_code
FROM versions WHERE from_date <= DATE '2024-10-15' AND DATE '2024-10-15' < to_date
"""

CURRENT_VERSION_CONFLICTS_SQL = """
WITH v AS (SELECT DISTINCT * FROM src_employees),
c AS (
    SELECT employee_id,
           COUNT(DISTINCT CASE WHEN is_current THEN employee_version_id END) AS current_versions,
           COUNT(DISTINCT CASE WHEN valid_to IS NULL THEN employee_version_id END) AS open_versions,
           COUNT(DISTINCT CASE WHEN is_current AND valid_to IS NULL THEN employee_version_id END) AS both_sets
    FROM v GROUP BY 1
)
SELECT employee_id, current_versions, open_versions FROM c
WHERE NOT (current_versions = both_sets AND open_versions = both_sets)
"""

PROJECT_EXTRACT_CONFLICTS_SQL = """
WITH d AS (SELECT *, COUNT(*) AS copies FROM src_projects GROUP BY ALL),
latest AS (
    SELECT project_id, status, updated_at FROM (
        SELECT project_id, status, updated_at,
               row_number() OVER (PARTITION BY project_id ORDER BY updated_at DESC NULLS LAST) AS rn
        FROM src_projects) WHERE rn = 1
)
SELECT d.project_id, SUM(copies) AS rows, COUNT(*) AS distinct_rows, COUNT(DISTINCT d.status) AS statuses,
       ANY_VALUE(l.status) AS latest_status, ANY_VALUE(l.updated_at) AS latest_updated_at
FROM d JOIN latest l ON l.project_id = d.project_id
GROUP BY d.project_id HAVING SUM(copies) >= 2
"""

PROJECT_SOURCE_MISMATCH_SQL = """
WITH l AS (SELECT projectid AS id, clientid AS c, officeid AS o, budgetusd AS b FROM projects),
s AS (SELECT project_id AS id, client_id AS c, office_id AS o, budget_usd AS b FROM src_projects),
ids AS (SELECT id FROM l UNION SELECT id FROM s),
pairs AS (
    SELECT l.id, BOOL_OR(l.c IS DISTINCT FROM s.c) AS cd, BOOL_OR(l.o IS DISTINCT FROM s.o) AS od,
           BOOL_OR(l.b IS DISTINCT FROM s.b) AS bd
    FROM l JOIN s ON l.id = s.id GROUP BY l.id
), r AS (
    SELECT ids.id AS project_id,
           ids.id IN (SELECT id FROM l) AS in_legacy,
           ids.id IN (SELECT id FROM s) AS in_star,
           COALESCE(p.cd, FALSE) AS client_differs,
           COALESCE(p.od, FALSE) AS office_differs,
           COALESCE(p.bd, FALSE) AS budget_differs
    FROM ids LEFT JOIN pairs p ON p.id = ids.id
)
SELECT * FROM r WHERE NOT in_legacy OR NOT in_star OR client_differs OR office_differs OR budget_differs
"""

UNIQUE_VIOLATIONS_SQL = """
WITH cols AS (
    SELECT 'stg_projects' AS relation, 'project_id' AS column_name, CAST(projectid AS VARCHAR) AS value FROM projects
    UNION ALL SELECT 'stg_employees', 'employee_id', CAST(employeeid AS VARCHAR) FROM employees
    UNION ALL SELECT 'stg_src_projects', 'project_id', CAST(project_id AS VARCHAR) FROM src_projects
    UNION ALL SELECT 'stg_src_employees', 'employee_version_id', CAST(employee_version_id AS VARCHAR) FROM src_employees
    UNION ALL SELECT 'stg_src_timesheet_entries', 'entry_id', entry_id FROM src_timesheet_entries WHERE is_approved
    UNION ALL SELECT 'dim_project', 'project_key', CAST(project_id AS VARCHAR) FROM src_projects
    UNION ALL SELECT 'dim_employee', 'employee_key', CAST(employee_version_id AS VARCHAR) FROM src_employees
)
SELECT relation, column_name, value, COUNT(*) AS occurrences
FROM cols WHERE value IS NOT NULL
GROUP BY 1, 2, 3 HAVING COUNT(*) > 1
"""

# Snapshot month 202410 for the legacy fact; the calendar has one row per month and no repeats.
QUALITY_REPORT_SQL = f"""
WITH approved AS (SELECT * FROM src_timesheet_entries WHERE is_approved),
fct AS ({FCT_TIMESHEET_MONTHLY_SQL}),
snap AS ({snapshot_queries.FCT_PROJECT_MONTHLY_SQL}),
dup AS (
    SELECT 'stg_projects' AS relation, projectid AS k FROM projects
    UNION ALL SELECT 'stg_employees', employeeid FROM employees
    UNION ALL SELECT 'stg_src_projects', project_id FROM src_projects
    UNION ALL SELECT 'stg_src_employees', employee_version_id FROM src_employees
    UNION ALL SELECT 'dim_project', project_id FROM src_projects
    UNION ALL SELECT 'dim_employee', employee_version_id FROM src_employees
),
dup_counts AS (
    SELECT relation, COUNT(*) AS n FROM (
        SELECT relation, k FROM dup WHERE k IS NOT NULL GROUP BY 1, 2 HAVING COUNT(*) > 1) GROUP BY 1
),
unique_rows AS (
    SELECT r.relation, 'unique' AS test, r.column_name, COALESCE(d.n, 0) AS failures
    FROM (VALUES ('stg_projects', 'project_id'), ('stg_employees', 'employee_id'),
                 ('stg_src_projects', 'project_id'), ('stg_src_employees', 'employee_version_id'),
                 ('dim_project', 'project_key'), ('dim_employee', 'employee_key')) r(relation, column_name)
    LEFT JOIN dup_counts d ON d.relation = r.relation
    UNION ALL
    SELECT 'stg_src_timesheet_entries', 'unique', 'entry_id', COUNT(*) FROM (
        SELECT entry_id FROM approved WHERE entry_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)
    UNION ALL SELECT 'dim_client', 'unique', 'client_key', 0
    UNION ALL SELECT 'dim_office', 'unique', 'office_key', 0
    UNION ALL SELECT 'dim_date', 'unique', 'date_key', 0
),
null_rows AS (
    SELECT 'stg_projects' AS relation, 'not_null' AS test, 'project_id' AS column_name, COUNT(*) - COUNT(projectid) AS failures FROM projects
    UNION ALL SELECT 'stg_employees', 'not_null', 'employee_id', COUNT(*) - COUNT(employeeid) FROM employees
    UNION ALL SELECT 'stg_src_projects', 'not_null', 'project_id', COUNT(*) - COUNT(project_id) FROM src_projects
    UNION ALL SELECT 'stg_src_employees', 'not_null', 'employee_version_id', COUNT(*) - COUNT(employee_version_id) FROM src_employees
    UNION ALL SELECT 'stg_src_employees', 'not_null', 'employee_id', COUNT(*) - COUNT(employee_id) FROM src_employees
    UNION ALL SELECT 'stg_src_timesheet_entries', 'not_null', 'entry_id', COUNT(*) - COUNT(entry_id) FROM approved
    UNION ALL SELECT 'stg_src_timesheet_entries', 'not_null', 'project_id', COUNT(*) - COUNT(project_id) FROM approved
    UNION ALL SELECT 'stg_src_timesheet_entries', 'not_null', 'employee_id', COUNT(*) - COUNT(employee_id) FROM approved
    UNION ALL SELECT 'stg_src_timesheet_entries', 'not_null', 'entry_date', COUNT(*) - COUNT(entry_date) FROM approved
    UNION ALL SELECT 'stg_timesheet_entries', 'not_null', 'project_id', COUNT(*) - COUNT(projectid) FROM timesheet_entries
    UNION ALL SELECT 'stg_timesheet_entries', 'not_null', 'employee_id', COUNT(*) - COUNT(employeeid) FROM timesheet_entries
    UNION ALL SELECT 'fct_project_monthly', 'not_null', 'snapshot_month', COUNT(*) - COUNT(snapshot_month) FROM snap
    UNION ALL SELECT 'fct_project_monthly', 'not_null', 'project_id', COUNT(*) - COUNT(project_id) FROM snap
    UNION ALL SELECT 'fct_project_monthly', 'not_null', 'employee_id', COUNT(*) - COUNT(employee_id) FROM snap
    UNION ALL SELECT 'dim_project', 'not_null', 'project_key', COUNT(*) - COUNT(project_id) FROM src_projects
    UNION ALL SELECT 'dim_employee', 'not_null', 'employee_key', COUNT(*) - COUNT(employee_version_id) FROM src_employees
    UNION ALL SELECT 'dim_employee', 'not_null', 'employee_id', COUNT(*) - COUNT(employee_id) FROM src_employees
    UNION ALL SELECT 'dim_employee', 'not_null', 'valid_from', COUNT(*) - COUNT(valid_from) FROM src_employees
    UNION ALL SELECT 'dim_client', 'not_null', 'client_key', 0
    UNION ALL SELECT 'dim_office', 'not_null', 'office_key', 0
    UNION ALL SELECT 'dim_date', 'not_null', 'date_key', 0
    UNION ALL SELECT 'fct_timesheet_monthly', 'not_null', 'project_key', COUNT(*) - COUNT(project_key) FROM fct
    UNION ALL SELECT 'fct_timesheet_monthly', 'not_null', 'employee_key', COUNT(*) - COUNT(employee_key) FROM fct
    UNION ALL SELECT 'fct_timesheet_monthly', 'not_null', 'report_month', COUNT(*) - COUNT(report_month) FROM fct
),
fk_rows AS (
    SELECT 'fct_timesheet_monthly' AS relation, 'relationships' AS test, 'project_key' AS column_name,
           COUNT(*) FILTER (WHERE project_key IS NOT NULL AND project_key NOT IN (SELECT project_id FROM src_projects)) AS failures FROM fct
    UNION ALL SELECT 'fct_timesheet_monthly', 'relationships', 'employee_key',
           COUNT(*) FILTER (WHERE employee_key IS NOT NULL AND employee_key NOT IN (SELECT employee_version_id FROM src_employees)) FROM fct
    UNION ALL SELECT 'fct_timesheet_monthly', 'relationships', 'client_key',
           COUNT(*) FILTER (WHERE client_key IS NOT NULL AND client_key NOT IN (SELECT client_id FROM src_projects WHERE client_id IS NOT NULL)) FROM fct
    UNION ALL SELECT 'fct_timesheet_monthly', 'relationships', 'office_key',
           COUNT(*) FILTER (WHERE office_key IS NOT NULL AND office_key NOT IN (SELECT office_id FROM src_projects WHERE office_id IS NOT NULL)) FROM fct
),
daily_rows AS (
    SELECT 'stg_src_timesheet_entries' AS relation, 'daily_hours_lte_24' AS test, 'hours' AS column_name, COUNT(*) AS failures
    FROM (SELECT employee_id, entry_date FROM approved GROUP BY 1, 2 HAVING SUM(hours) > 24)
)
SELECT relation, test, column_name, CAST(failures AS BIGINT) AS failures FROM (
    SELECT * FROM unique_rows UNION ALL SELECT * FROM null_rows
    UNION ALL SELECT * FROM fk_rows UNION ALL SELECT * FROM daily_rows)
"""

SQL: dict[str, str] = {
    "unique_violations": UNIQUE_VIOLATIONS_SQL,
    "quality_report": QUALITY_REPORT_SQL,
    "entries_missing_required": ENTRIES_MISSING_REQUIRED_SQL,
    "orphan_references": ORPHAN_REFERENCES_SQL,
    "daily_hours_over_24": DAILY_HOURS_OVER_24_SQL,
    "fact_grain_duplicates": FACT_GRAIN_DUPLICATES_SQL,
    "version_chain_breaks": VERSION_CHAIN_BREAKS_SQL,
    "entries_without_version": ENTRIES_WITHOUT_VERSION_SQL,
    "entries_with_multiple_versions": ENTRIES_WITH_MULTIPLE_VERSIONS_SQL,
    "uncovered_days_by_employee_month": UNCOVERED_DAYS_BY_EMPLOYEE_MONTH_SQL,
    "entry_version_matches": ENTRY_VERSION_MATCHES_SQL,
    "legacy_flag_out_of_range": LEGACY_FLAG_OUT_OF_RANGE_SQL,
    "entry_redeliveries": ENTRY_REDELIVERIES_SQL,
    "late_entries_by_month": LATE_ENTRIES_BY_MONTH_SQL,
    "pending_approval_hours": PENDING_APPROVAL_HOURS_SQL,
    "roles_on_date": ROLES_ON_DATE_SQL,
    "current_version_conflicts": CURRENT_VERSION_CONFLICTS_SQL,
    "project_extract_conflicts": PROJECT_EXTRACT_CONFLICTS_SQL,
    "project_source_mismatch": PROJECT_SOURCE_MISMATCH_SQL,
}
