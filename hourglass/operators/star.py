"""Star schema: project, employee, client, office and calendar dimensions, and the monthly fact.

The fact attributes each approved entry to every employee version valid on its work day
(`operators.joins.point_in_time_join`), rolls the result up per project x version x month, and
then copies the project's client and office keys so dashboards can slice without another join.
History is consumed as delivered: gaps drop hours, overlaps and repeated rows count them more
than once, and nothing is deduplicated. The checks in `operators.checks` report those cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.functions.measures import star_measures
from hourglass.functions.months import dim_date, month_of
from hourglass.operators.joins import point_in_time_join
from hourglass.operators.staging import stg_src_employees, stg_src_projects, stg_src_timesheet_entries
from hourglass.sources.tables import StarSources

FACT_COLUMNS = (
    "project_key",
    "employee_key",
    "report_month",
    "client_key",
    "office_key",
    "billable_hours",
    "non_billable_hours",
    "total_hours",
    "revenue_usd",
)

__all__ = [
    "FACT_COLUMNS",
    "dim_client",
    "dim_date",
    "dim_employee",
    "dim_office",
    "dim_project",
    "fct_timesheet_monthly",
    "monthly_rollup",
    "star_fact",
]


def dim_project(staged_projects: DataFrame) -> DataFrame:
    """Type 1 project dimension; the natural id is the key and nothing is deduplicated."""
    return staged_projects.select(F.col("project_id").alias("project_key"), *staged_projects.columns)


def dim_employee(staged_employees: DataFrame) -> DataFrame:
    """Type 2 employee dimension: one row per delivered version, the version id as key."""
    return staged_employees.select(
        F.col("employee_version_id").alias("employee_key"),
        "employee_id",
        "employee_code",
        "full_name",
        "email",
        "department",
        "role",
        "team_code",
        "hire_date",
        "termination_date",
        "valid_from",
        "valid_to",
        "is_current",
    )


def _stub_dimension(staged_projects: DataFrame, id_column: str, prefix: str) -> DataFrame:
    """Distinct non-NULL ids referenced by projects, with a NULL name since no source names them."""
    return (
        staged_projects.where(F.col(id_column).isNotNull())
        .select(F.col(id_column).alias(f"{prefix}_id"))
        .distinct()
        .select(
            F.col(f"{prefix}_id").alias(f"{prefix}_key"),
            f"{prefix}_id",
            F.lit(None).cast("string").alias(f"{prefix}_name"),
        )
    )


def dim_client(staged_projects: DataFrame) -> DataFrame:
    return _stub_dimension(staged_projects, "client_id", "client")


def dim_office(staged_projects: DataFrame) -> DataFrame:
    return _stub_dimension(staged_projects, "office_id", "office")


def monthly_rollup(
    approved_entries: DataFrame, versions: DataFrame
) -> DataFrame:
    """Hours and billable revenue per (project_key, employee_key, report_month).

    `versions` has employee_id, employee_version_id, valid_from and valid_to. Only the six entry
    columns the measures need are read. The aggregation runs partially before its shuffle, so a
    project holding a large share of all entries is combined map-side.
    """
    entries = approved_entries.select(
        "project_id", "employee_id", "entry_date", "hours", "is_billable", "hourly_rate_usd"
    )
    matched = point_in_time_join(entries, versions)
    return matched.groupBy(
        F.col("project_id").alias("project_key"),
        F.col("employee_version_id").alias("employee_key"),
        month_of(F.col("entry_date")).alias("report_month"),
    ).agg(*star_measures())


def star_fact(rollup: DataFrame, projects: DataFrame) -> DataFrame:
    """Attach client and office keys from every project row with the rollup's project id.

    Unknown projects drop; a project delivered in several rows repeats its fact rows.
    """
    keys = projects.select(
        F.col("project_id").alias("project_key"),
        F.col("client_id").alias("client_key"),
        F.col("office_id").alias("office_key"),
    )
    return rollup.join(keys, "project_key", "inner").select(*FACT_COLUMNS)


def fct_timesheet_monthly(sources: StarSources) -> DataFrame:
    """The star fact over all history, from the three raw star sources."""
    rollup = monthly_rollup(
        stg_src_timesheet_entries(sources.src_timesheet_entries),
        stg_src_employees(sources.src_employees),
    )
    return star_fact(rollup, stg_src_projects(sources.src_projects))
