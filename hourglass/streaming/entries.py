"""Structured Streaming over delivered timesheet entries.

Entries arrive as Parquet files in a landing folder and are read with the declared ten-column
schema. Each pipeline runs stateful work in Spark's state store (aggregations, deduplication)
and writes its sink from ``foreachBatch`` through `sources.sinks.VersionedTable`, keyed so that
replaying a micro-batch after a restart rewrites the same partitions instead of appending again.
Together with the checkpoint this gives exactly-once results: a restart neither loses nor
doubles entries. No watermark is set: an entry, however late, updates its work day or month.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hourglass.functions.measures import star_measures
from hourglass.functions.months import month_of
from hourglass.operators import staging
from hourglass.operators.checks import REQUIRED_ENTRY_COLUMNS
from hourglass.operators.joins import point_in_time_join
from hourglass.plans.incremental import upsert_entries
from hourglass.plans.jobs import STAR_FACT_SCHEMA
from hourglass.sources.schemas import SRC_TIMESHEET_ENTRIES
from hourglass.sources.sinks import VersionedTable
from hourglass.sources.tables import StarSources

DAY_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("employee_id", T.LongType()),
        T.StructField("entry_date", T.DateType()),
        T.StructField("total_daily_hours", T.DecimalType(19, 2)),
    ]
)

LATE_MONTHS_SCHEMA = T.StructType(
    [
        T.StructField("entry_month", T.DateType()),
        T.StructField("late_entries", T.LongType()),
        T.StructField("late_hours", T.DecimalType(19, 2)),
        T.StructField("last_created_at", T.TimestampNTZType()),
    ]
)

NO_MONTH = "none"


def read_entry_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files under `landing_dir` (a folder or a glob) with the declared entry schema."""
    reader = spark.readStream.schema(SRC_TIMESHEET_ENTRIES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def _run(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    mode: str,
    available_now: bool,
) -> StreamingQuery:
    writer = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_persisted(handler))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _month_part(date_column: str) -> F.Column:
    return F.coalesce(month_of(F.col(date_column)).cast("string"), F.lit(NO_MONTH))


def _null_safe_match(left: DataFrame, right: DataFrame, keys: list[str]) -> F.Column:
    match = None
    for k in keys:
        cond = left[k].eqNullSafe(right[k])
        match = cond if match is None else match & cond
    return match


def _replace_keyed_rows(
    table: VersionedTable, updates: DataFrame, keys: list[str], part_expr: F.Column, schema: T.StructType
) -> None:
    """Replace the rows of `updates`' keys within the partitions they fall in.

    Keys compare NULL-safely, so a NULL employee or day is a key like any other. Only the
    touched partitions are read and rewritten.
    """
    spark = updates.sparkSession
    updates = updates.select([F.col(f.name).cast(f.dataType) for f in schema.fields])
    parts = sorted(r[0] for r in updates.select(part_expr).distinct().collect())
    if not parts:
        return
    if table.exists(spark):
        current = table.read(spark, schema, parts=parts)
    else:
        current = spark.createDataFrame([], schema)
    kept = current.join(updates.select(*keys), _null_safe_match(current, updates, keys), "left_anti")
    table.replace(kept.unionByName(updates), parts=parts)


def _persisted(handler: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Run a micro-batch handler on the batch computed once, since it acts on it several times."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    return run


# Ingest -------------------------------------------------------------------------------------------


def ingest_entries(
    stream: DataFrame,
    clean_root: str,
    quarantine_root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Quarantine entries missing a required value and upsert the rest by entry_id.

    Quarantined rows keep all ten columns plus the list of missing columns, partitioned by
    micro-batch so a replayed batch replaces its own rows.
    """
    quarantine = VersionedTable(quarantine_root, "batch_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        invalid = F.lit(False)
        for c in REQUIRED_ENTRY_COLUMNS:
            invalid = invalid | F.col(c).isNull()
        missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_ENTRY_COLUMNS]))
        bad = batch.where(invalid).withColumn("missing_columns", missing).withColumn("batch_id", F.lit(batch_id))
        quarantine.replace(bad, parts=[batch_id])
        upsert_entries(batch.where(~invalid), clean_root)

    return _run(stream, handle, checkpoint, "append", available_now)


def read_quarantine(spark: SparkSession, quarantine_root: str) -> DataFrame:
    table = VersionedTable(quarantine_root, "batch_id")
    missing = T.StructField("missing_columns", T.ArrayType(T.StringType()))
    schema = T.StructType(SRC_TIMESHEET_ENTRIES.fields + [missing])
    return table.read(spark, schema)


# Star fact ----------------------------------------------------------------------------------------


def maintain_star_fact(
    stream: DataFrame, sources: StarSources, fact_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the star fact current from the entry stream.

    Approved entries join the static employee versions (a stream-static join) and aggregate
    per project, version and month in the state store. Each micro-batch emits the new totals of
    the groups it changed; these get their project's client and office keys and replace the
    group's rows in its month partition, so late entries update months already written.
    """
    versions = staging.stg_src_employees(sources.src_employees)
    projects = staging.stg_src_projects(sources.src_projects).select(
        F.col("project_id").alias("project_key"),
        F.col("client_id").alias("client_key"),
        F.col("office_id").alias("office_key"),
    )
    approved = staging.stg_src_timesheet_entries(stream).select(
        "project_id", "employee_id", "entry_date", "hours", "is_billable", "hourly_rate_usd"
    )
    totals = (
        point_in_time_join(approved, versions)
        .groupBy(
            F.col("project_id").alias("project_key"),
            F.col("employee_version_id").alias("employee_key"),
            month_of(F.col("entry_date")).alias("report_month"),
        )
        .agg(*star_measures())
    )
    fact = VersionedTable(fact_root, "report_month")
    grain = ["project_key", "employee_key", "report_month"]

    def handle(updated: DataFrame, batch_id: int) -> None:
        rows = updated.join(projects, "project_key", "inner").select(*[f.name for f in STAR_FACT_SCHEMA.fields])
        _replace_keyed_rows(fact, rows, grain, F.col("report_month").cast("string"), STAR_FACT_SCHEMA)

    return _run(totals, handle, checkpoint, "update", available_now)


def read_stream_fact(spark: SparkSession, fact_root: str) -> DataFrame:
    return VersionedTable(fact_root, "report_month").read(spark, STAR_FACT_SCHEMA)


# Daily limit alerts --------------------------------------------------------------------------------


def daily_hours_alerts(
    stream: DataFrame, over_root: str, alerts_root: str, checkpoint: str, limit: int = 24, available_now: bool = True
) -> StreamingQuery:
    """Maintain the employee-days above `limit` approved hours and log when a day first exceeds it.

    Day totals live in the state store; each micro-batch replaces the changed days in the
    table of days over the limit (a day brought back to the limit leaves it) and logs an alert
    for each day that no earlier micro-batch alerted. A micro-batch repeated after a stop thus
    logs the same alerts again in place of its own, and a day alerts once however often it
    passes the limit.
    """
    over = VersionedTable(over_root, "part")
    alerts = VersionedTable(alerts_root, "batch_id")
    days = (
        staging.stg_src_timesheet_entries(stream)
        .groupBy("employee_id", "entry_date")
        .agg(F.sum("hours").alias("total_daily_hours"))
    )
    keys = ["employee_id", "entry_date"]

    def handle(updated: DataFrame, batch_id: int) -> None:
        updated = updated.select("employee_id", "entry_date", F.col("total_daily_hours").cast("decimal(19,2)"))
        spark = updated.sparkSession
        parts = sorted(r[0] for r in updated.select(_month_part("entry_date")).distinct().collect())
        if over.exists(spark):
            before = over.read(spark, DAY_TOTALS_SCHEMA, parts=parts)
        else:
            before = spark.createDataFrame([], DAY_TOTALS_SCHEMA)
        now_over = updated.where(F.col("total_daily_hours") > limit)
        alerted = read_alerts(spark, alerts_root).where(F.col("batch_id") < batch_id)
        first_time = now_over.join(alerted, _null_safe_match(now_over, alerted, keys), "left_anti")
        alerts.replace(first_time.withColumn("batch_id", F.lit(batch_id)), parts=[batch_id])
        kept = before.join(updated.select(*keys), _null_safe_match(before, updated, keys), "left_anti")
        over.replace(kept.unionByName(now_over).withColumn("part", _month_part("entry_date")), parts=parts)

    return _run(days, handle, checkpoint, "update", available_now)


def read_days_over(spark: SparkSession, over_root: str) -> DataFrame:
    return VersionedTable(over_root, "part").read(spark, DAY_TOTALS_SCHEMA)


def read_alerts(spark: SparkSession, alerts_root: str) -> DataFrame:
    schema = T.StructType(DAY_TOTALS_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
    return VersionedTable(alerts_root, "batch_id").read(spark, schema)


# Late entries ---------------------------------------------------------------------------------------


def late_entry_months(
    stream: DataFrame, months_root: str, signals_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Track, per work month, approved entries created after the month ended.

    The table holds one row per month with a late entry; a signal row is logged when a month
    receives its first late entry, to trigger its reload. As with the daily alerts, only signals
    of earlier micro-batches count as given, so a repeated micro-batch keeps its own.
    """
    months = VersionedTable(months_root, "entry_month")
    signals = VersionedTable(signals_root, "batch_id")
    late = staging.stg_src_timesheet_entries(stream).where(
        F.col("entry_date").isNotNull() & (F.to_date("created_at") > F.last_day("entry_date"))
    )
    totals = late.groupBy(month_of(F.col("entry_date")).alias("entry_month")).agg(
        F.count(F.lit(1)).alias("late_entries"),
        F.sum("hours").alias("late_hours"),
        F.max("created_at").alias("last_created_at"),
    )

    def handle(updated: DataFrame, batch_id: int) -> None:
        spark = updated.sparkSession
        late_months = updated.select(F.col("entry_month").cast("string"))
        given = read_late_signals(spark, signals_root).where(F.col("batch_id") < batch_id)
        fresh = late_months.join(given, "entry_month", "left_anti")
        signals.replace(fresh.withColumn("batch_id", F.lit(batch_id)), parts=[batch_id])
        parts = [r[0] for r in late_months.collect()]
        months.replace(updated.select(*[f.name for f in LATE_MONTHS_SCHEMA.fields]), parts=parts)

    return _run(totals, handle, checkpoint, "update", available_now)


def read_late_months(spark: SparkSession, months_root: str) -> DataFrame:
    return VersionedTable(months_root, "entry_month").read(spark, LATE_MONTHS_SCHEMA)


def read_late_signals(spark: SparkSession, signals_root: str) -> DataFrame:
    """The months that received a late entry, each with the micro-batch that signalled it."""
    schema = T.StructType([T.StructField("entry_month", T.StringType()), T.StructField("batch_id", T.LongType())])
    return VersionedTable(signals_root, "batch_id").read(spark, schema)


# Running checks --------------------------------------------------------------------------------------

CHECK_NAMES = (
    "rows",
    "approved_rows",
    "missing_required",
    "unknown_project",
    "unknown_employee",
    "repeated_entry_id",
    "days_over_24",
)


def entry_check_counts(
    stream: DataFrame, sources: StarSources, root: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Running data-quality counts over the entry stream; read them with `read_entry_checks`.

    Three queries share the stream, each writing its own table: additive counts per micro-batch
    (rows, approved rows, approved rows missing a required value, rows naming an unknown project
    or employee), the number of new distinct entry ids (deduplicated in the
    state store), and the employee-days over 24 hours.
    """
    additive_counts = VersionedTable(f"{root}/counts_additive", "part")
    distinct_counts = VersionedTable(f"{root}/counts_distinct", "part")
    project_ids = sources.src_projects.select(F.col("project_id").alias("_pid")).distinct()
    employee_ids = sources.src_employees.select(F.col("employee_id").alias("_eid")).distinct()

    def unknown(batch: DataFrame, column: str, known: DataFrame, key: str, name: str) -> DataFrame:
        """Rows whose key is not known, counted per key first so that a frequent key joins as one row."""
        per_key = batch.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        missing = per_key.join(known, F.col(column) == F.col(key), "left_anti")
        return missing.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).select(F.lit(name).alias("check_name"), "n")

    def additive(batch: DataFrame, batch_id: int) -> None:
        approved = F.coalesce(F.col("is_approved"), F.lit(False))
        missing = F.lit(False)
        for c in REQUIRED_ENTRY_COLUMNS:
            missing = missing | F.col(c).isNull()
        counts = batch.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(approved).alias("approved_rows"),
            F.count_if(approved & missing).alias("missing_required"),
        )
        rows = (
            counts.unpivot([], counts.columns, "check_name", "n")
            .unionByName(unknown(batch, "project_id", project_ids, "_pid", "unknown_project"))
            .unionByName(unknown(batch, "employee_id", employee_ids, "_eid", "unknown_employee"))
        )
        part = f"additive-{batch_id}"
        additive_counts.replace(rows.withColumn("part", F.lit(part)), parts=[part])

    def distinct_ids(new_ids: DataFrame, batch_id: int) -> None:
        part = f"distinct-{batch_id}"
        row = new_ids.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit("distinct_entry_ids").alias("check_name"), "n", F.lit(part).alias("part")
        )
        distinct_counts.replace(row, parts=[part])

    new_ids = stream.select("entry_id").dropDuplicates(["entry_id"])
    return [
        _run(stream, additive, f"{root}/checkpoints/additive", "append", available_now),
        _run(new_ids, distinct_ids, f"{root}/checkpoints/distinct", "append", available_now),
        daily_hours_alerts(
            stream, f"{root}/days_over", f"{root}/alerts", f"{root}/checkpoints/days", available_now=available_now
        ),
    ]


def read_entry_checks(spark: SparkSession, root: str) -> DataFrame:
    """Final counts, one row per check, zeros included.

    The tables are summed with Spark; only the seven resulting numbers reach the driver.
    """
    schema = T.StructType([T.StructField("check_name", T.StringType()), T.StructField("n", T.LongType())])
    counts = VersionedTable(f"{root}/counts_additive", "part").read(spark, schema).unionByName(
        VersionedTable(f"{root}/counts_distinct", "part").read(spark, schema)
    )
    if VersionedTable(f"{root}/days_over", "part").exists(spark):
        over = read_days_over(spark, f"{root}/days_over").select(
            F.lit("days_over_24").alias("check_name"), F.lit(1).cast("long").alias("n")
        )
        counts = counts.unionByName(over)
    totals = {r.check_name: r.n for r in counts.groupBy("check_name").agg(F.sum("n").alias("n")).collect()}
    totals["repeated_entry_id"] = totals.get("rows", 0) - totals.get("distinct_entry_ids", 0)
    rows = [(name, int(totals.get(name) or 0)) for name in CHECK_NAMES]
    return spark.createDataFrame(rows, "check_name string, failures bigint")
