"""Inputs shared by the queries: typed source reads and the star fact, from a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourglass.operators import staging, star
from hourglass.sources.tables import read_source, star_sources


def approved_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged star entries: approved rows only."""
    return staging.stg_src_timesheet_entries(read_source(spark, tables_dir, "src_timesheet_entries"))


def employee_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_source(spark, tables_dir, "src_employees")


def star_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_source(spark, tables_dir, "src_projects")


def star_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.fct_timesheet_monthly(star_sources(spark, tables_dir))
