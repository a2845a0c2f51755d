"""Named relations of both pipelines, built lazily from the sources.

These are the relations the checks and reports refer to by name. Nothing here reads data until a
query that uses a relation runs, and every relation composes into one Catalyst plan with its
sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourglass.functions.months import DEFAULT_SNAPSHOT_MONTH, dim_date
from hourglass.operators import snapshot, staging, star
from hourglass.sources.tables import LegacySources, StarSources, legacy_sources, star_sources


def star_relations(spark: SparkSession, sources: StarSources) -> dict[str, DataFrame]:
    projects = staging.stg_src_projects(sources.src_projects)
    employees = staging.stg_src_employees(sources.src_employees)
    entries = staging.stg_src_timesheet_entries(sources.src_timesheet_entries)
    return {
        "stg_src_projects": projects,
        "stg_src_employees": employees,
        "stg_src_timesheet_entries": entries,
        "dim_project": star.dim_project(projects),
        "dim_employee": star.dim_employee(employees),
        "dim_client": star.dim_client(projects),
        "dim_office": star.dim_office(projects),
        "dim_date": dim_date(spark),
        "fct_timesheet_monthly": star.star_fact(star.monthly_rollup(entries, employees), projects),
    }


def legacy_relations(sources: LegacySources, month: int = DEFAULT_SNAPSHOT_MONTH) -> dict[str, DataFrame]:
    projects = staging.stg_projects(sources.projects)
    entries = staging.stg_timesheet_entries(sources.timesheet_entries)
    employees = staging.stg_employees(sources.employees)
    fact = snapshot.snapshot_fact(
        snapshot.int_monthly_hours(entries, month),
        snapshot.int_active_projects(projects, month),
        snapshot.int_employee_snapshot(employees),
        month,
    )
    return {
        "stg_projects": projects,
        "stg_timesheet_entries": entries,
        "stg_employees": employees,
        "fct_project_monthly": fact,
    }


def all_relations(spark: SparkSession, tables_dir: str, month: int = DEFAULT_SNAPSHOT_MONTH) -> dict[str, DataFrame]:
    """All thirteen checked relations of both pipelines, the snapshot for `month`."""
    relations = legacy_relations(legacy_sources(spark, tables_dir), month)
    relations.update(star_relations(spark, star_sources(spark, tables_dir)))
    return relations
