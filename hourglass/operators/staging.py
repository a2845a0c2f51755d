"""Staging relations: renames and defaults over the raw sources, nothing deduplicated.

Staging is a lazy projection. Callers expose it as a temporary view (`sources.sinks.publish_view`)
or compose it straight into a mart, so Catalyst plans staging, intermediates and mart as one query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.functions.validity import close_open_interval

# Legacy snapshot sources ---------------------------------------------------------------------


def stg_projects(projects: DataFrame) -> DataFrame:
    """Legacy project master in snake case; a missing budget becomes 0. Repeats are kept."""
    return projects.select(
        F.col("projectid").alias("project_id"),
        F.col("projectcode").alias("project_code"),
        F.col("projectname").alias("project_name"),
        F.col("clientid").alias("client_id"),
        F.col("pmuserid").alias("pm_user_id"),
        F.col("officeid").alias("office_id"),
        F.coalesce(F.col("budgetusd"), F.lit(0)).cast("decimal(18,2)").alias("budget_usd"),
        F.col("status"),
        F.col("closeddate").alias("closed_date"),
    )


def stg_timesheet_entries(entries: DataFrame) -> DataFrame:
    """Legacy time lines in snake case; no filter and no cast, so flags stay integers."""
    return entries.select(
        F.col("projectid").alias("project_id"),
        F.col("employeeid").alias("employee_id"),
        F.col("entrydate").alias("entry_date"),
        F.col("hours"),
        F.col("hourlyrate").alias("hourly_rate"),
        F.col("isbillable").alias("is_billable"),
        F.col("isapproved").alias("is_approved"),
    )


def stg_employees(employees: DataFrame) -> DataFrame:
    """Legacy current-state employee list in snake case."""
    return employees.select(
        F.col("employeeid").alias("employee_id"),
        F.col("employeename").alias("employee_name"),
        F.col("department"),
        F.col("role"),
        F.col("teamcode").alias("team_code"),
        F.col("isactive").alias("is_active"),
    )


# Star sources --------------------------------------------------------------------------------


def stg_src_projects(src_projects: DataFrame) -> DataFrame:
    """All twelve project columns unchanged, except that a missing budget becomes 0."""
    return src_projects.withColumn(
        "budget_usd", F.coalesce(F.col("budget_usd"), F.lit(0)).cast("decimal(18,2)")
    )


def stg_src_employees(src_employees: DataFrame) -> DataFrame:
    """Every employee version; open versions are closed with the 9999-12-31 sentinel."""
    return src_employees.withColumn("valid_to", close_open_interval(F.col("valid_to")))


def stg_src_timesheet_entries(src_entries: DataFrame) -> DataFrame:
    """Approved entries only (false and NULL drop); repeats and corrections all stay."""
    return src_entries.where(F.col("is_approved"))
