"""Totals for every combination of a dashboard's filters.

Hours and revenue of single groups add up to those of larger ones; numbers of people don't, since one
person works for several clients. So each group keeps the set of its employees as bitmaps of 64
neighbouring ids, which can be merged: the groups that leave a filter open are made from those that
set it, filter by filter. A group of few people has few bitmaps, a large one 64 people in each.
Projects need no sets: each belongs to one client, manager and office, so their numbers add up once
months are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.functions.measures import star_measures
from hourglass.functions.months import month_of
from hourglass.operators.joins import point_in_time_join

# Each filter's column and the flag of rows that leave it open.
FILTERS = {"client_id": "all_clients", "project_manager_id": "all_managers", "office_id": "all_offices", "report_month": "all_months"}
SUMS = {"billable_hours": "decimal(32,2)", "total_hours": "decimal(29,2)", "revenue_usd": "decimal(38,4)"}


def _sums() -> list[Column]:
    return [F.sum(name).cast(kind).alias(name) for name, kind in SUMS.items()]


def latest_project_labels(projects: DataFrame) -> DataFrame:
    """Client, manager and office of each project's latest extract; one without a date is the oldest."""
    labels = F.struct("client_id", "project_manager_id", "office_id")
    return projects.groupBy("project_id").agg(F.max_by(labels, F.struct("updated_at")).alias("labels")).select("project_id", "labels.*")


def with_filter_open(groups: DataFrame, column: str, merged: list[Column]) -> DataFrame:
    """Add to groups the ones that leave the filter on `column` open; `merged` combines their values."""
    flag = FILTERS[column]
    keys = [name for name in groups.columns if name in FILTERS or name in FILTERS.values() or name == "bucket"]
    opened = groups.withColumn(column, F.lit(None).cast(groups.schema[column].dataType)).groupBy(*keys).agg(*merged)
    # Groups that set the filter are complete, so only the others are shuffled.
    return groups.withColumn(flag, F.lit(False)).unionByName(opened.withColumn(flag, F.lit(True)))


def staffed_projects(approved_entries: DataFrame, versions: DataFrame, projects: DataFrame) -> DataFrame:
    """The star fact's measures per project, employee and month, with the project's latest labels.

    Hours count as in the star fact, but once for a project with several extracts.
    """
    matched = point_in_time_join(approved_entries, versions)
    staffed = matched.groupBy("project_id", "employee_id", month_of(F.col("entry_date")).alias("report_month")).agg(*star_measures())
    return staffed.join(latest_project_labels(projects), "project_id")


def dashboard_totals(staffed: DataFrame) -> DataFrame:
    """Projects, employees, hours and revenue for each of the 16 sets of filters and all their values,
    from `staffed_projects`, which is read several times.

    A column whose `all_` flag is true is NULL; otherwise NULL is a value, such as no client. Without
    entries there are no rows.
    """
    labels = ["client_id", "project_manager_id", "office_id"]
    monthly = staffed.groupBy("project_id", *labels, "report_month").agg(*_sums()).withColumn("all_months", F.lit(False))
    ever = staffed.groupBy("project_id", *labels).agg(*_sums()).withColumns({"report_month": F.lit(None).cast("date"), "all_months": F.lit(True)})
    totals = monthly.unionByName(ever).groupBy(*labels, "report_month", "all_months").agg(F.count(F.lit(1)).alias("projects"), *_sums())

    people = F.bit_or("people").alias("people")
    bit = F.expr("shiftleft(1L, CAST(pmod(employee_id, 64) AS INT))").alias("people")
    staff = staffed.select(*labels, "report_month", F.expr("shiftright(employee_id, 6)").alias("bucket"), bit)
    staff = with_filter_open(staff.groupBy(*labels, "report_month", "bucket").agg(people), "report_month", [people])
    for column in labels:
        totals = with_filter_open(totals, column, [F.sum("projects").alias("projects"), *_sums()])
        staff = with_filter_open(staff, column, [people])

    keys = [*FILTERS, *FILTERS.values()]
    employees = staff.select(*keys, F.bit_count("people").alias("employees"))
    sides = totals.unionByName(employees, allowMissingColumns=True)
    most = {name: F.max(name).alias(name) for name in ("projects", *SUMS)}
    # Dealt to a fixed number of partitions, which bounds the groups that one task holds.
    partitions = int(staffed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return sides.repartition(partitions, *keys).groupBy(*keys).agg(most.pop("projects"), F.sum("employees").alias("employees"), *most.values())
