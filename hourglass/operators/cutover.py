"""Comparing the legacy system with the star's sources before the legacy one is retired."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_deliveries(entries: DataFrame, *columns: str) -> DataFrame:
    """`columns` of the row with the greatest created_at per entry_id; rows equal in both are copies."""
    return entries.groupBy("entry_id").agg(F.max_by(F.struct(*columns), "created_at").alias("row")).select("row.*")


def hours_recorded_differently(lines: DataFrame, entries: DataFrame) -> DataFrame:
    """Days on which the legacy lines and the star entries of a project and employee differ in hours.

    Every legacy line counts, and of each star entry its latest delivery, up to the last day that the
    legacy system has. Approval plays no part. Rows without a day are left out; a missing project or
    employee is a value, and missing hours are 0. Both sides are summed in one aggregation, so a key
    with many rows is combined before the shuffle.
    """
    last_day = lines.agg(F.max("entrydate")).scalar()
    names = {"projectid": "project_id", "employeeid": "employee_id", "entrydate": "entry_date", "hours": "legacy"}
    legacy = lines.select(*(F.col(name).alias(shared) for name, shared in names.items()))
    star = latest_deliveries(entries, "project_id", "employee_id", "entry_date", F.col("hours").alias("star")).where(F.col("entry_date") <= last_day)
    total = lambda side: F.coalesce(F.sum(side), F.lit(0)).cast("decimal(19,2)").alias(f"{side}_hours")
    sums = (
        legacy.unionByName(star, allowMissingColumns=True).where("entry_date IS NOT NULL")
        .groupBy("project_id", "employee_id", "entry_date").agg(total("legacy"), total("star"))
    )
    return sums.where("legacy_hours <> star_hours").withColumn("difference_hours", (F.col("star_hours") - F.col("legacy_hours")).cast("decimal(20,2)"))


def lines_only_in_legacy(lines: DataFrame, entries: DataFrame) -> DataFrame:
    """Legacy lines whose project, employee and day no star entry has, as star entries.

    Equal lines each count. An entry's id is made from its line's values and its number among equal
    lines, so another run gives the same ids; their prefix keeps them apart from delivered ones.
    `created_at` is the start of the work day. Lines that lack a project, employee or day are left
    out (`lines_without_keys`).
    """
    keys = {"projectid": "project_id", "employeeid": "employee_id", "entrydate": "entry_date"}
    flag = lambda column: F.when(column == 1, True).when(column == 0, False)
    known = entries.select(*(F.col(star).alias(legacy) for legacy, star in keys.items()))
    alike = Window.partitionBy(*lines.columns).orderBy(F.lit(1))
    carried = lines.dropna(subset=list(keys)).join(known, list(keys), "left_anti").withColumn("copy", F.row_number().over(alike))
    return carried.select(
        F.concat(F.lit("legacy-"), F.sha2(F.to_json(F.struct(*carried.columns)), 256)).alias("entry_id"),
        *(F.col(legacy).alias(star) for legacy, star in keys.items()),
        "hours",
        flag(F.col("isbillable")).alias("is_billable"),
        F.col("hourlyrate").alias("hourly_rate_usd"),
        flag(F.col("isapproved")).alias("is_approved"),
        F.lit(None).cast("timestamp_ntz").alias("approved_at"),
        F.col("entrydate").cast("timestamp_ntz").alias("created_at"),
    )


def lines_without_keys(lines: DataFrame) -> DataFrame:
    """Legacy lines that can't be carried over, since they lack a project, employee or day."""
    return lines.where("projectid IS NULL OR employeeid IS NULL OR entrydate IS NULL")


# Columns of the star's projects and those of the legacy master that fill their gaps.
_FILLED = {
    "project_code": "projectcode",
    "project_name": "projectname",
    "client_id": "clientid",
    "project_manager_id": "pmuserid",
    "office_id": "officeid",
    "budget_usd": "budgetusd",
    "status": "status",
}


def merged_projects(extracts: DataFrame, legacy: DataFrame) -> DataFrame:
    """One row per project of either master: the latest extract, its gaps filled by the legacy master.

    A legacy value counts only if all rows of the project that have one agree. The closing date fills
    the actual end of closed and cancelled projects. Of the extracts, one without a date is the oldest.
    """
    latest = extracts.groupBy("project_id").agg(F.max_by(F.struct(*extracts.columns), F.struct("updated_at")).alias("star"))
    agreed = lambda name: F.when(F.min(name) == F.max(name), F.min(name)).alias(name)
    others = legacy.groupBy(F.col("projectid").alias("project_id")).agg(*map(agreed, [*_FILLED.values(), "closeddate"]))
    both = latest.join(others.select("project_id", F.struct("*").alias("legacy")), "project_id", "full")
    filled = both.select("project_id", "star", "legacy", *(F.coalesce(f"star.{name}", f"legacy.{other}").alias(name) for name, other in _FILLED.items()))
    ended = F.when(F.col("status").isin("Closed", "Cancelled"), F.col("legacy.closeddate"))
    own = {"actual_end_date": F.coalesce("star.actual_end_date", ended)} | {name: F.col(f"star.{name}") for name in ("start_date", "planned_end_date", "updated_at")}
    return filled.withColumns(own).select(extracts.columns)
