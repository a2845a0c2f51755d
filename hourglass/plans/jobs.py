"""Jobs that publish tables: full builds, monthly loads and backfills.

Every job computes with DataFrames and writes through `sources.sinks.VersionedTable`, so a job
that fails or is stopped leaves every published table as it was, and rerunning it gives the same
tables. Month parameters are validated before any table is read or written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.functions.measures import monthly_budget, snapshot_measures
from hourglass.functions.months import DEFAULT_SNAPSHOT_MONTH, month_bounds, shift_months, validate_month, yyyymm
from hourglass.operators import quality, snapshot, staging, star
from hourglass.plans.relations import legacy_relations, star_relations
from hourglass.sources.sinks import VersionedTable, fresh_dir, publish_table, publish_view, work_dir
from hourglass.sources.tables import LegacySources, legacy_sources, star_sources

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_month", T.IntegerType()),
        T.StructField("project_id", T.LongType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("office_id", T.LongType()),
        T.StructField("department", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("billable_hours", T.DecimalType(22, 2)),
        T.StructField("non_billable_hours", T.DecimalType(22, 2)),
        T.StructField("revenue_usd", T.DecimalType(32, 4)),
        T.StructField("monthly_budget_usd", T.DecimalType(23, 6)),
    ]
)

STAR_FACT_SCHEMA = T.StructType(
    [
        T.StructField("project_key", T.LongType()),
        T.StructField("employee_key", T.LongType()),
        T.StructField("report_month", T.DateType()),
        T.StructField("client_key", T.LongType()),
        T.StructField("office_key", T.LongType()),
        T.StructField("billable_hours", T.DecimalType(22, 2)),
        T.StructField("non_billable_hours", T.DecimalType(22, 2)),
        T.StructField("total_hours", T.DecimalType(19, 2)),
        T.StructField("revenue_usd", T.DecimalType(32, 4)),
    ]
)


def published_root(spark: SparkSession) -> str:
    """Default home of published tables: ``tables`` under the session's shared work folder."""
    return f"{work_dir(spark)}/tables"


# Snapshot -------------------------------------------------------------------------------------------


def snapshot_build(
    spark: SparkSession, tables_dir: str, month: int = DEFAULT_SNAPSHOT_MONTH, root: str | None = None
) -> DataFrame:
    """Stage the legacy sources as views and publish the snapshot for `month` as a whole table.

    The published table holds `month` only; the previous version stays readable until readers
    move. An invalid month raises before anything is read.
    """
    validate_month(month)
    root = root or published_root(spark)
    relations = legacy_relations(legacy_sources(spark, tables_dir), month)
    for name in ("stg_projects", "stg_timesheet_entries", "stg_employees"):
        publish_view(relations[name], name)
    return publish_table(relations["fct_project_monthly"], f"{root}/fct_project_monthly", "fct_project_monthly")


def snapshot_load(
    sources: LegacySources, month: int, target_root: str, as_of: dt.datetime | None = None
) -> DataFrame:
    """Replace month `month` of an accumulating snapshot table; other months stay.

    The project lookback counts back from `as_of` (default: now), as the legacy loading job does.
    The month is cleared even when no rows qualify. Returns the target's rows for the month.
    """
    validate_month(month)
    fact = snapshot.fct_project_monthly(sources, month, snapshot.ProjectScope.as_of(as_of))
    table = VersionedTable(target_root, "snapshot_month")
    table.replace(fact, parts=[month])
    return table.read(fact.sparkSession, SNAPSHOT_SCHEMA, parts=[month])


def snapshot_months(sources: LegacySources, months: Sequence[int]) -> DataFrame:
    """The snapshot facts of many months in one pass, each month with its own lookback.

    Approved lines are aggregated per (month, project, employee) in a single aggregation; the
    scope test compares each project's close date with its own month's cutoff, so the result
    equals the union of the single-month snapshots without one scan per month.
    """
    for m in months:
        validate_month(m)
    first, _ = month_bounds(min(months))
    _, last = month_bounds(max(months))
    lines = staging.stg_timesheet_entries(sources.timesheet_entries)
    hours = (
        lines.where((F.col("is_approved") == 1) & F.col("entry_date").between(first, last))
        .withColumn("snapshot_month", yyyymm(F.col("entry_date")))
        .where(F.col("snapshot_month").isin(*months))
        .groupBy("snapshot_month", "project_id", "employee_id")
        .agg(*snapshot_measures())
    )
    projects = staging.stg_projects(sources.projects).select(
        "project_id", "client_id", "office_id", "budget_usd", "status", "closed_date"
    )
    month_start = F.make_date((F.col("snapshot_month") / 100).cast("int"), F.col("snapshot_month") % 100, F.lit(1))
    cutoff = F.add_months(month_start, -snapshot.LOOKBACK_MONTHS)
    in_scope = F.col("status").isin(*snapshot.OPEN_STATUSES) | (
        (F.col("status") == snapshot.CLOSED_STATUS) & (F.col("closed_date") >= cutoff)
    )
    employees = snapshot.int_employee_snapshot(staging.stg_employees(sources.employees)).select(
        "employee_id", "department", "role"
    )
    return (
        hours.join(projects, "project_id", "inner")
        .where(in_scope)
        .join(employees, "employee_id", "left")
        .select(
            F.col("snapshot_month").cast("int"),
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


# Month commits of a backfill published at once; each is a one-row write.
COMMIT_THREADS = 8


def month_range(first: int, last: int) -> list[int]:
    """All ``YYYYMM`` months from `first` to `last`, both included."""
    start, _ = month_bounds(first)
    end, _ = month_bounds(last)
    months = []
    while start <= end:
        months.append(start.year * 100 + start.month)
        start = shift_months(start, 1)
    return months


def snapshot_backfill(sources: LegacySources, months: Sequence[int], target_root: str, run_root: str) -> DataFrame:
    """Load every month of `months` into the accumulating table, month by month, resumably.

    All months are computed in one pass and written once as a staged load under `run_root`;
    the months are then published one by one, each in its own commit replacing only its own
    rows (commits of different months run concurrently). A restart with the same `run_root`
    reuses the staged load and publishes only the months not yet switched to it, so it ends
    with the same table.
    """
    spark = sources.projects.sparkSession
    target = VersionedTable(target_root, "snapshot_month")
    plan = VersionedTable(f"{run_root}/plan")
    if plan.exists(spark):
        entries = [(r.part_value, r.load_path) for r in plan.read(spark).collect()]
    else:
        entries = target.write_load(snapshot_months(sources, months), parts=months)
        plan.replace(spark.createDataFrame(entries, "part_value string, load_path string").coalesce(1))
    current = target.current_loads(spark)
    pending = [(v, p) for v, p in sorted(entries) if not (v in current and current[v] == p)]
    first_seq = target.next_seq(spark)
    with ThreadPoolExecutor(max_workers=COMMIT_THREADS) as pool:
        commits = [
            pool.submit(target.commit, spark, [entry], first_seq + i) for i, entry in enumerate(pending)
        ]
        for done in commits:
            done.result()
    return target.read(spark, SNAPSHOT_SCHEMA, parts=[str(m) for m in months])


# Star -----------------------------------------------------------------------------------------------

STAR_TABLES = ("dim_project", "dim_employee", "dim_client", "dim_office", "dim_date")


def star_build(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stage the star sources as views, publish the five dimensions and the fact.

    Each table is replaced whole and atomically; the fact is partitioned by report_month.
    Returns the published fact, read back.
    """
    root = root or published_root(spark)
    relations = star_relations(spark, star_sources(spark, tables_dir))
    for name in ("stg_src_projects", "stg_src_employees", "stg_src_timesheet_entries"):
        publish_view(relations[name], name)
    for name in STAR_TABLES:
        publish_table(relations[name], f"{root}/{name}", name)
    return publish_table(
        relations["fct_timesheet_monthly"], f"{root}/fct_timesheet_monthly", "fct_timesheet_monthly", ["report_month"]
    )


def atomic_publish(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publish the star fact as the next version of its stored table and return it, read back."""
    root = root or published_root(spark)
    fact = star.fct_timesheet_monthly(star_sources(spark, tables_dir))
    return publish_table(fact, f"{root}/fct_timesheet_monthly", "fct_timesheet_monthly", ["report_month"])


# Build and test -------------------------------------------------------------------------------------


@dataclass
class BuildReport:
    """Outcome of `build_and_test`: check rows, and the relations built and skipped."""

    checks: DataFrame
    built: list[str] = field(default_factory=list)
    skipped: list[str] = field(default_factory=list)


STAGING = (
    "stg_projects",
    "stg_timesheet_entries",
    "stg_employees",
    "stg_src_projects",
    "stg_src_employees",
    "stg_src_timesheet_entries",
)


def build_and_test(
    spark: SparkSession, tables_dir: str, root: str | None = None, month: int = DEFAULT_SNAPSHOT_MONTH
) -> BuildReport:
    """Build both pipelines relation by relation, checking each right after it is built.

    Staging relations are always built (as views). A mart is built only if every check on
    every relation it reads found no failure; a skipped mart writes nothing, keeps its previous
    published table, and reports its checks with NULL failures. Built marts are published and
    their checks run on the published table.
    """
    validate_month(month)
    root = root or published_root(spark)
    relations = legacy_relations(legacy_sources(spark, tables_dir), month)
    relations.update(star_relations(spark, star_sources(spark, tables_dir)))
    failed: dict[str, bool] = {}
    results: list[tuple[str, str, str, int | None]] = []
    built: list[str] = []
    skipped: list[str] = []

    def blocked(name: str) -> bool:
        for parent in quality.UPSTREAM[name]:
            if failed.get(parent, True) or blocked(parent):
                return True
        return False

    for name in quality.RELATIONS:
        own = [c for c in quality.CHECKS if c.relation == name]
        if name not in STAGING and blocked(name):
            skipped.append(name)
            failed[name] = True
            results += [(c.relation, c.test, c.column, None) for c in own]
            continue
        if name in STAGING:
            publish_view(relations[name], name)
        else:
            partition_by = ["report_month"] if name == "fct_timesheet_monthly" else []
            relations[name] = publish_table(relations[name], f"{root}/{name}", name, partition_by)
        built.append(name)
        rows = quality.quality_report(relations, own).collect() if own else []
        results += [(r.relation, r.test, r.column_name, r.failures) for r in rows]
        failed[name] = any(r.failures for r in rows)
    checks = spark.createDataFrame(results, "relation string, test string, column_name string, failures bigint")
    return BuildReport(checks, built, skipped)


def run_snapshot_backfill(spark: SparkSession, tables_dir: str, first: int = 201901, last: int = 202512) -> DataFrame:
    """Backfill every month from `first` to `last` into a fresh accumulating table."""
    run = fresh_dir(spark, "snapshot-backfill")
    return snapshot_backfill(legacy_sources(spark, tables_dir), month_range(first, last), f"{run}/table", run)


def run_snapshot_load(
    spark: SparkSession, tables_dir: str, month: int = DEFAULT_SNAPSHOT_MONTH, as_of: dt.datetime | None = None
) -> DataFrame:
    """Load one month into a fresh accumulating table and return that month's rows."""
    validate_month(month)
    run = fresh_dir(spark, "snapshot-load")
    return snapshot_load(legacy_sources(spark, tables_dir), month, f"{run}/table", as_of)


def run_build_and_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and test both pipelines into a fresh folder; returns the check rows."""
    return build_and_test(spark, tables_dir, fresh_dir(spark, "build-and-test")).checks


__all__ = [
    "BuildReport",
    "atomic_publish",
    "build_and_test",
    "month_range",
    "run_build_and_test",
    "run_snapshot_backfill",
    "run_snapshot_load",
    "snapshot_backfill",
    "snapshot_build",
    "snapshot_load",
    "snapshot_months",
    "star_build",
]
