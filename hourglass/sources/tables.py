"""Reading the six source tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.sources.schemas import SOURCES


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of source `name` in order, cast to their declared types.

    Casting makes the operators independent of how a store typed a column (a timestamp entry date
    would otherwise lose most of a month's last day in a date range). Extra columns are dropped.
    """
    schema = SOURCES[name]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_source(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan source `name` stored as Parquet under `tables_dir`.

    The read is lazy: Catalyst prunes the columns and pushes filters of whatever query uses the
    result into the Parquet scan.
    """
    if name not in SOURCES:
        raise KeyError(f"unknown source table {name!r}; expected one of {sorted(SOURCES)}")
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    return conform(spark.read.parquet(path), name)


@dataclass(frozen=True)
class LegacySources:
    """Inputs of the monthly snapshot."""

    projects: DataFrame
    timesheet_entries: DataFrame
    employees: DataFrame


@dataclass(frozen=True)
class StarSources:
    """Inputs of the star schema."""

    src_projects: DataFrame
    src_employees: DataFrame
    src_timesheet_entries: DataFrame


def legacy_sources(spark: SparkSession, tables_dir: str) -> LegacySources:
    return LegacySources(
        projects=read_source(spark, tables_dir, "projects"),
        timesheet_entries=read_source(spark, tables_dir, "timesheet_entries"),
        employees=read_source(spark, tables_dir, "employees"),
    )


def star_sources(spark: SparkSession, tables_dir: str) -> StarSources:
    return StarSources(
        src_projects=read_source(spark, tables_dir, "src_projects"),
        src_employees=read_source(spark, tables_dir, "src_employees"),
        src_timesheet_entries=read_source(spark, tables_dir, "src_timesheet_entries"),
    )
