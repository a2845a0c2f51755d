"""The star fact kept up to date by differences, and its sources stored for joins without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions.measures import when_else_zero
from hourglass.functions.months import month_of
from hourglass.operators import checks, star
from hourglass.operators.joins import point_in_time_join
from hourglass.plans.inputs import approved_entries, employee_versions
from hourglass.sources.schemas import SRC_TIMESHEET_ENTRIES
from hourglass.sources.sinks import VersionedTable, fresh_dir, materialize

EMPLOYEE_BUCKETS = 64

GROUP = ["project_key", "employee_key", "report_month"]


def _terms() -> dict[str, Column]:
    """What each entry adds to the fact's measures; NULL adds nothing."""
    billable, hours = F.col("is_billable"), F.col("hours")
    return {
        "billable_hours": when_else_zero(billable, hours),
        "non_billable_hours": when_else_zero(~billable, hours),
        "total_hours": hours,
        "revenue_usd": when_else_zero(billable, hours * F.col("hourly_rate_usd")),
    }


def _kinds() -> dict[str, str]:
    return {"billable_hours": "decimal(22,2)", "non_billable_hours": "decimal(22,2)", "total_hours": "decimal(19,2)", "revenue_usd": "decimal(32,4)"}


def _combined(groups: DataFrame) -> DataFrame:
    sums = [F.sum(name).cast(kind).alias(name) for name, kind in _kinds().items()]
    return groups.groupBy(*GROUP).agg(F.sum("n").alias("n"), *sums, *(F.sum(f"{name}_terms").alias(f"{name}_terms") for name in _kinds()))


def fact_groups(removed: DataFrame, added: DataFrame, versions: DataFrame) -> DataFrame:
    """What approved entries that go and come change in each group of the fact: its measures, its
    number of entries (`n`) and, per measure, of entries that have a value (`_terms`)."""
    sign = F.col("sign")
    columns = ("project_id", "employee_id", "entry_date", "hours", "is_billable", "hourly_rate_usd")
    sides = [entries.where("is_approved").select(*columns, F.lit(value).alias("sign")) for entries, value in ((removed, -1), (added, 1))]
    matched = point_in_time_join(sides[0].unionByName(sides[1]), versions)
    keys = [F.col("project_id").alias("project_key"), F.col("employee_version_id").alias("employee_key"), month_of(F.col("entry_date")).alias("report_month")]
    sums = [F.coalesce(F.sum(F.when(sign > 0, term).otherwise(-term)), F.lit(0)).cast(_kinds()[name]).alias(name) for name, term in _terms().items()]
    counts = [F.sum(F.when(term.isNotNull(), sign).otherwise(0)).alias(f"{name}_terms") for name, term in _terms().items()]
    return matched.groupBy(*keys).agg(F.sum(sign).alias("n"), *sums, *counts)


def apply_entry_changes(removed: DataFrame, added: DataFrame, versions: DataFrame, root: str, batch: int) -> None:
    """Bring the fact stored under `root` up to date with entries that went and came.

    A corrected entry goes with its old values and comes with its new ones. Entries that stayed are not
    read; of the fact, only the months that change. Batches are numbered from 1 and applied in order;
    applying one again changes nothing.
    """
    spark = added.sparkSession
    table = VersionedTable(f"{root}/fact_groups", "report_month")
    if batch < table.next_seq(spark):
        return
    # Read twice: for the months it touches and for the groups themselves.
    changes = materialize(fact_groups(removed, added, versions), "fact-changes")
    months = [str(row[0]) for row in changes.select("report_month").distinct().collect()]
    merged = _combined(table.read(spark, changes.schema, months).unionByName(changes)).where("n > 0")
    # A batch without changes still takes its number.
    table.commit(spark, table.write_load(merged, months) or [("none", None)], batch)


def fact_by_differences(spark: SparkSession, root: str, versions: DataFrame, projects: DataFrame) -> DataFrame:
    """The star fact from its stored groups; a measure is NULL if none of its entries has a value."""
    nothing = spark.createDataFrame([], SRC_TIMESHEET_ENTRIES)
    groups = VersionedTable(f"{root}/fact_groups", "report_month").read(spark, fact_groups(nothing, nothing, versions).schema)
    measures = {name: F.when(F.col(f"{name}_terms") > 0, F.col(name)) for name in _kinds()}
    return star.star_fact(groups.withColumns(measures), projects)


def save_by_employee(rows: DataFrame, table: str, folder: str, buckets: int = EMPLOYEE_BUCKETS) -> DataFrame:
    """Store rows as the catalog table `table`, cut into buckets by employee and sorted within them.

    Tables with as many buckets are joined by employee bucket by bucket, without a shuffle. Use it for
    histories too large to broadcast that are joined often; one employee's rows stay in one bucket.
    """
    cut = rows.repartition(buckets, "employee_id").write.bucketBy(buckets, "employee_id").sortBy("employee_id")
    cut.option("path", folder).saveAsTable(table)
    return rows.sparkSession.table(table)


def stored_version_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every approved entry with the versions valid on its day, from tables stored by employee."""
    run = fresh_dir(spark, "by_employee")
    name = run.rsplit("/", 1)[-1].replace("-", "_")
    sources = {"entries": approved_entries(spark, tables_dir), "versions": employee_versions(spark, tables_dir)}
    entries, versions = (save_by_employee(rows, f"{name}_{kind}", f"{run}/{kind}") for kind, rows in sources.items())
    return checks.entry_version_matches(entries, versions.hint("merge"))
