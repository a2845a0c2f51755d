"""Dashboard totals, histories, monthly ledgers and the legacy cutover, as jobs over a folder of source tables.

The ``*_SQL`` constants state the expected results in standard SQL over the source tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.functions.months import month_of
from hourglass.operators import cutover, dashboard, deliveries, forecast, history, snapshot
from hourglass.plans.inputs import approved_entries, employee_versions, star_projects
from hourglass.plans.jobs import month_range, published_root, snapshot_months
from hourglass.plans.star_queries import FCT_TIMESHEET_MONTHLY_SQL
from hourglass.plans.snapshot_queries import SNAPSHOT_BACKFILL_SQL
from hourglass.sources.schemas import SRC_PROJECTS
from hourglass.sources.sinks import VersionedTable, fresh_dir, materialize, publish_table
from hourglass.sources.tables import legacy_sources, read_source

# Projects with neighbouring ids share a part of the stored history, which is rewritten as a whole.
PROJECTS_PER_PART = 1_000_000

PROJECT_HISTORY_SCHEMA = T.StructType(
    [f for f in SRC_PROJECTS.fields if f.name != "updated_at"]
    + [T.StructField("valid_from", T.TimestampNTZType()), T.StructField("valid_to", T.TimestampNTZType()), T.StructField("is_current", T.BooleanType())]
)


def dashboard_totals(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publish the totals of all filter combinations as one table, replaced whole; returns it read back."""
    staffed = dashboard.staffed_projects(approved_entries(spark, tables_dir), employee_versions(spark, tables_dir), star_projects(spark, tables_dir))
    totals = dashboard.dashboard_totals(materialize(staffed, "staffed-projects"))
    return publish_table(totals, f"{root or published_root(spark)}/dashboard_totals", "dashboard_totals")


def employee_history_repair(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publish employee versions without gaps and overlaps, and the list of what changed.

    `src_employees` under `root` can take the delivered history's place in the star build;
    `employee_history_changes` has old and new values. Returns the repaired history, read back.
    """
    root = root or published_root(spark)
    versions = employee_versions(spark, tables_dir)
    repaired = history.repaired_versions(versions)
    publish_table(history.repair_changes(repaired), f"{root}/employee_history_changes", "employee_history_changes")
    return publish_table(repaired.select(versions.columns), f"{root}/src_employees")


def _part() -> Column:
    return F.floor(F.col("project_id") / PROJECTS_PER_PART)


def merge_project_extracts(extracts: DataFrame, root: str) -> None:
    """Merge arriving project extracts into the stored history under `root`.

    Only the parts that hold the extracts' projects are rewritten, from their versions and the new
    extracts together. So extracts may come in any order and batches, late ones included, and merging
    a batch again changes nothing. Extracts without `updated_at` are kept apart.
    """
    spark = extracts.sparkSession
    rows = extracts.select(*SRC_PROJECTS.names).withColumn("part", _part())
    for name, arrived in (("undated", rows.where("updated_at IS NULL")), ("history", rows.where("updated_at IS NOT NULL"))):
        parts = [row["part"] for row in arrived.select("part").distinct().collect()]
        if not parts:
            continue
        table = VersionedTable(f"{root}/{name}", "part")
        if name == "undated":
            merged = table.read(spark, SRC_PROJECTS, parts).unionByName(arrived.drop("part")).distinct()
        else:
            stored = table.read(spark, PROJECT_HISTORY_SCHEMA, parts).withColumnRenamed("valid_from", "updated_at")
            merged = history.project_versions(stored.select(*SRC_PROJECTS.names).unionByName(arrived.drop("part")))
        table.replace(merged.withColumn("part", _part()), parts)


def read_project_history(spark: SparkSession, root: str) -> DataFrame:
    """The history that `merge_project_extracts` keeps."""
    return VersionedTable(f"{root}/history", "part").read(spark, PROJECT_HISTORY_SCHEMA)


def undated_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Extracts that have no place in the history."""
    return VersionedTable(f"{root}/undated", "part").read(spark, SRC_PROJECTS)


def snapshot_month_over_month(spark: SparkSession, tables_dir: str, first: int = 201901, last: int = 202512) -> DataFrame:
    """Change of each project's snapshot between consecutive months that have rows."""
    return snapshot.month_over_month(snapshot_months(legacy_sources(spark, tables_dir), month_range(first, last)))


def legacy_cutover_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project days whose hours the legacy system and the star's entries record differently."""
    return cutover.hours_recorded_differently(read_source(spark, tables_dir, "timesheet_entries"), read_source(spark, tables_dir, "src_timesheet_entries"))


def legacy_time_migration(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publish the time that only the legacy system recorded, with the columns of src_timesheet_entries.

    Lines that lack a project, employee or day go to `legacy_time_quarantine`. Returns the carried
    lines, read back.
    """
    root = root or published_root(spark)
    lines = read_source(spark, tables_dir, "timesheet_entries")
    carried = cutover.lines_only_in_legacy(lines, read_source(spark, tables_dir, "src_timesheet_entries"))
    publish_table(cutover.lines_without_keys(lines), f"{root}/legacy_time_quarantine")
    return publish_table(carried, f"{root}/legacy_time")


def project_master_merge(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publish one row per project of both masters, which can take src_projects' place in the star build."""
    merged = cutover.merged_projects(star_projects(spark, tables_dir), read_source(spark, tables_dir, "projects"))
    return publish_table(merged, f"{root or published_root(spark)}/src_projects")


def missing_timesheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of working days on which employed people recorded no time."""
    return deliveries.days_without_entries(read_source(spark, tables_dir, "src_timesheet_entries"), employee_versions(spark, tables_dir))


def post_closed_months(entries: DataFrame, root: str) -> DataFrame:
    """Append the postings of all months of delivery that the ledger under `root` lacks; returns the ledger.

    Deliver months whole: what arrives for a posted month afterwards has a later `created_at`, so it
    is posted with its own month.
    """
    spark = entries.sparkSession
    ledger = VersionedTable(f"{root}/ledger", "posting_month")
    postings = deliveries.monthly_postings(entries)
    ledger.replace(_of_new_months(postings, "posting_month", ledger))
    return ledger.read(spark, postings.schema)


def _of_new_months(rows: DataFrame, month: str, table: VersionedTable) -> DataFrame:
    return rows.where(~F.col(month).cast("string").isin(list(table.current_loads(rows.sparkSession))))


def period_close_ledger(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Post every month's hours and revenue once, and what arrives or changes later as adjustments."""
    return post_closed_months(read_source(spark, tables_dir, "src_timesheet_entries"), root or fresh_dir(spark, "period-close"))


def add_checked_months(approved: DataFrame, root: str) -> DataFrame:
    """Add the months of delivery that the check history under `root` lacks; returns the history.

    Of the entries only the new months' are read. What earlier ones contribute is kept in two tables
    of partial results, by entry id and by employee and day.
    """
    spark = approved.sparkSession
    states = []
    for name, summed in (("entries", deliveries.entry_states), ("days", deliveries.day_states)):
        table = VersionedTable(f"{root}/{name}", "delivery_month")
        new = _of_new_months(approved.withColumn("month", month_of(F.col("created_at"))), "month", table)
        table.replace(summed(new))
        states.append(table.read(spark, summed(approved).schema))
    found = deliveries.check_history(*states)
    table = VersionedTable(f"{root}/history", "delivery_month")
    table.replace(_of_new_months(found, "delivery_month", table))
    return table.read(spark, found.schema)


def quality_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Failures of the star entries' checks after each month of delivery."""
    return add_checked_months(approved_entries(spark, tables_dir), root or fresh_dir(spark, "quality-history"))


def revenue_forecast(spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    """Billable revenue of each client for the six months from `start`."""
    return forecast.client_revenue_forecast(read_source(spark, tables_dir, "src_timesheet_entries"), star_projects(spark, tables_dir), start)


# Expected results in SQL --------------------------------------------------------------------------------------

DASHBOARD_TOTALS_SQL = f"""
WITH fact AS (
    SELECT DISTINCT project_key, employee_key, report_month, billable_hours, total_hours, revenue_usd
    FROM ({FCT_TIMESHEET_MONTHLY_SQL})
), latest AS (
    SELECT project_id, client_id, project_manager_id, office_id FROM src_projects
    QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY updated_at DESC NULLS LAST) = 1
)
SELECT client_id, project_manager_id, office_id, report_month,
       GROUPING(client_id) = 1 AS all_clients, GROUPING(project_manager_id) = 1 AS all_managers,
       GROUPING(office_id) = 1 AS all_offices, GROUPING(report_month) = 1 AS all_months,
       COUNT(DISTINCT project_key) AS projects, COUNT(DISTINCT employee_id) AS employees,
       SUM(billable_hours) AS billable_hours, SUM(total_hours) AS total_hours, SUM(revenue_usd) AS revenue_usd
FROM fact
JOIN latest ON latest.project_id = project_key
JOIN (SELECT DISTINCT employee_version_id, employee_id FROM src_employees) ON employee_version_id = employee_key
GROUP BY CUBE (client_id, project_manager_id, office_id, report_month)
"""

EMPLOYEE_HISTORY_REPAIR_SQL = """
SELECT * REPLACE (
    COALESCE(LEAD(valid_from) OVER w, valid_to) AS valid_to, COALESCE(LEAD(valid_from) OVER w, valid_to) IS NULL AS is_current)
FROM (SELECT * FROM src_employees QUALIFY row_number() OVER (PARTITION BY employee_version_id) = 1)
WINDOW w AS (PARTITION BY employee_id ORDER BY valid_from, employee_version_id)
"""

PROJECT_HISTORY_SQL = """
SELECT * EXCLUDE (updated_at) REPLACE (COALESCE(budget_usd, 0) AS budget_usd), updated_at AS valid_from,
       COALESCE(LEAD(updated_at) OVER w, TIMESTAMP '9999-12-31 00:00:00') AS valid_to, LEAD(updated_at) OVER w IS NULL AS is_current
FROM (SELECT * FROM src_projects WHERE updated_at IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY project_id, updated_at) = 1)
WINDOW w AS (PARTITION BY project_id ORDER BY updated_at)
"""

SNAPSHOT_MONTH_OVER_MONTH_SQL = f"""
WITH sums AS (
    SELECT project_id, snapshot_month, COALESCE(SUM(billable_hours), 0) AS b, COALESCE(SUM(non_billable_hours), 0) AS n,
           COALESCE(SUM(revenue_usd), 0) AS r
    FROM ({SNAPSHOT_BACKFILL_SQL}) GROUP BY ALL
), months AS (
    SELECT snapshot_month, LAG(snapshot_month) OVER (ORDER BY snapshot_month) AS previous_month
    FROM (SELECT DISTINCT snapshot_month FROM sums)
), pairs AS (
    SELECT DISTINCT s.project_id, m.snapshot_month, m.previous_month
    FROM months m JOIN sums s ON s.snapshot_month IN (m.snapshot_month, m.previous_month)
    WHERE m.previous_month IS NOT NULL
)
SELECT p.project_id, p.snapshot_month, p.previous_month, COALESCE(c.b, 0) AS billable_hours,
       COALESCE(c.n, 0) AS non_billable_hours, COALESCE(c.r, 0) AS revenue_usd,
       COALESCE(c.b, 0) - COALESCE(o.b, 0) AS billable_hours_change,
       COALESCE(c.n, 0) - COALESCE(o.n, 0) AS non_billable_hours_change,
       COALESCE(c.r, 0) - COALESCE(o.r, 0) AS revenue_change_usd
FROM pairs p
LEFT JOIN sums c ON c.project_id = p.project_id AND c.snapshot_month = p.snapshot_month
LEFT JOIN sums o ON o.project_id = p.project_id AND o.snapshot_month = p.previous_month
"""

LEGACY_CUTOVER_CHECK_SQL = """
WITH star AS (
    SELECT * FROM src_timesheet_entries QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY created_at DESC) = 1
), sides AS (
    SELECT projectid AS project_id, employeeid AS employee_id, entrydate AS entry_date, hours AS l, 0 AS s FROM timesheet_entries
    UNION ALL
    SELECT project_id, employee_id, entry_date, 0, hours FROM star
    WHERE entry_date <= (SELECT MAX(entrydate) FROM timesheet_entries)
)
SELECT project_id, employee_id, entry_date, COALESCE(SUM(l), 0) AS legacy_hours, COALESCE(SUM(s), 0) AS star_hours,
       COALESCE(SUM(s), 0) - COALESCE(SUM(l), 0) AS difference_hours
FROM sides WHERE entry_date IS NOT NULL GROUP BY 1, 2, 3 HAVING COALESCE(SUM(l), 0) <> COALESCE(SUM(s), 0)
"""

PROJECT_MASTER_MERGE_SQL = """
WITH star AS (
    SELECT * FROM src_projects QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY updated_at DESC NULLS LAST) = 1
), legacy AS (
    SELECT projectid,
           CASE WHEN COUNT(DISTINCT projectcode) = 1 THEN MIN(projectcode) END AS code, CASE WHEN COUNT(DISTINCT projectname) = 1 THEN MIN(projectname) END AS name,
           CASE WHEN COUNT(DISTINCT clientid) = 1 THEN MIN(clientid) END AS client, CASE WHEN COUNT(DISTINCT pmuserid) = 1 THEN MIN(pmuserid) END AS manager,
           CASE WHEN COUNT(DISTINCT officeid) = 1 THEN MIN(officeid) END AS office, CASE WHEN COUNT(DISTINCT budgetusd) = 1 THEN MIN(budgetusd) END AS budget,
           CASE WHEN COUNT(DISTINCT status) = 1 THEN MIN(status) END AS state, CASE WHEN COUNT(DISTINCT closeddate) = 1 THEN MIN(closeddate) END AS closed
    FROM projects GROUP BY 1
)
SELECT COALESCE(project_id, projectid) AS project_id, COALESCE(project_code, code) AS project_code, COALESCE(project_name, name) AS project_name,
       COALESCE(client_id, client) AS client_id, COALESCE(project_manager_id, manager) AS project_manager_id, COALESCE(office_id, office) AS office_id,
       start_date, planned_end_date,
       COALESCE(actual_end_date, CASE WHEN COALESCE(status, state) IN ('Closed', 'Cancelled') THEN closed END) AS actual_end_date,
       COALESCE(budget_usd, budget) AS budget_usd, COALESCE(status, state) AS status, updated_at
FROM star FULL JOIN legacy ON project_id = projectid
"""

MISSING_TIMESHEETS_SQL = """
WITH span AS (SELECT MIN(entry_date) AS lo, MAX(entry_date) AS hi FROM src_timesheet_entries),
days AS (SELECT CAST(UNNEST(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
expected AS (
    SELECT DISTINCT employee_id, day FROM src_employees
    JOIN days ON CAST(valid_from AS DATE) <= day AND (valid_to IS NULL OR day < CAST(valid_to AS DATE))
    WHERE isodow(day) <= 5
), flagged AS (
    SELECT e.*, r.employee_id IS NOT NULL AS recorded FROM expected e
    LEFT JOIN (SELECT DISTINCT employee_id, entry_date FROM src_timesheet_entries) r ON r.employee_id = e.employee_id AND entry_date = day
), runs AS (
    SELECT *, COUNT(*) FILTER (WHERE recorded) OVER (PARTITION BY employee_id ORDER BY day) AS run FROM flagged
)
SELECT employee_id, MIN(day) AS first_missing_day, MAX(day) AS last_missing_day, COUNT(*) AS missing_days
FROM runs WHERE NOT recorded GROUP BY employee_id, run
"""

# The state at each month's end, less the one a month earlier.
PERIOD_CLOSE_LEDGER_SQL = """
WITH entries AS (SELECT DISTINCT ON (entry_id, created_at) *, date_trunc('month', created_at) AS delivered FROM src_timesheet_entries),
months AS (SELECT DISTINCT UNNEST([delivered, delivered + INTERVAL 1 MONTH]) AS p FROM entries),
known AS (
    SELECT p, e.* FROM months JOIN (
        SELECT *, LEAD(delivered) OVER (PARTITION BY entry_id ORDER BY created_at) AS replaced FROM entries
    ) e ON delivered <= p AND (replaced IS NULL OR p < replaced)
), state AS (
    SELECT p, project_id, date_trunc('month', entry_date) AS m, SUM(CASE WHEN is_billable THEN COALESCE(hours, 0) ELSE 0 END) AS b,
           SUM(COALESCE(hours, 0)) AS t, SUM(CASE WHEN is_billable THEN COALESCE(hours * hourly_rate_usd, 0) ELSE 0 END) AS r
    FROM known WHERE is_approved AND entry_date IS NOT NULL GROUP BY ALL
), sides AS (
    SELECT * FROM state UNION ALL
    SELECT p + INTERVAL 1 MONTH, project_id, m, -b, -t, -r FROM state WHERE p < (SELECT MAX(delivered) FROM entries)
)
SELECT CAST(p AS DATE) AS posting_month, project_id, CAST(m AS DATE) AS report_month, p > m AS is_adjustment,
       SUM(b) AS billable_hours, SUM(t) AS total_hours, SUM(r) AS revenue_usd
FROM sides WHERE p <= (SELECT MAX(delivered) FROM entries) GROUP BY p, project_id, m
HAVING SUM(b) <> 0 OR SUM(t) <> 0 OR SUM(r) <> 0
"""

QUALITY_HISTORY_SQL = """
WITH approved AS (SELECT *, CAST(date_trunc('month', created_at) AS DATE) AS delivered FROM src_timesheet_entries WHERE is_approved),
months AS (SELECT DISTINCT delivered AS delivery_month FROM approved),
known AS (SELECT delivery_month, a.* FROM months JOIN approved a ON delivered <= delivery_month),
failures AS (
    SELECT delivery_month, 'unique' AS test, 'entry_id' AS column_name, COUNT(*) AS failures
    FROM (SELECT delivery_month, entry_id FROM known WHERE entry_id IS NOT NULL GROUP BY ALL HAVING COUNT(*) > 1) GROUP BY 1
    UNION ALL
    SELECT delivery_month, 'daily_hours_lte_24', 'hours', COUNT(*)
    FROM (SELECT delivery_month, employee_id, entry_date FROM known GROUP BY ALL HAVING SUM(hours) > 24) GROUP BY 1
    UNION ALL
    SELECT delivery_month, 'not_null', UNNEST(['entry_id', 'project_id', 'employee_id', 'entry_date']), UNNEST([
        COUNT(*) FILTER (WHERE entry_id IS NULL), COUNT(*) FILTER (WHERE project_id IS NULL),
        COUNT(*) FILTER (WHERE employee_id IS NULL), COUNT(*) FILTER (WHERE entry_date IS NULL)])
    FROM known GROUP BY delivery_month
), tests AS (SELECT DISTINCT test, column_name FROM failures UNION VALUES ('unique', 'entry_id'), ('daily_hours_lte_24', 'hours'))
SELECT delivery_month, test, column_name, COALESCE(failures, 0) AS failures,
       COALESCE(failures, 0) - COALESCE(LAG(COALESCE(failures, 0)) OVER (PARTITION BY test, column_name ORDER BY delivery_month), 0) AS new_failures
FROM months CROSS JOIN tests LEFT JOIN failures USING (delivery_month, test, column_name)
"""

SQL: dict[str, str] = {
    "project_master_merge": PROJECT_MASTER_MERGE_SQL,
    "missing_timesheets": MISSING_TIMESHEETS_SQL,
    "period_close_ledger": PERIOD_CLOSE_LEDGER_SQL,
    "quality_history": QUALITY_HISTORY_SQL,
    "dashboard_totals": DASHBOARD_TOTALS_SQL,
    "employee_history_repair": EMPLOYEE_HISTORY_REPAIR_SQL,
    "snapshot_month_over_month": SNAPSHOT_MONTH_OVER_MONTH_SQL,
    "legacy_cutover_check": LEGACY_CUTOVER_CHECK_SQL,
}
