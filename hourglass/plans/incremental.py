"""Incremental maintenance: the merged entry table and the month-by-month star refresh.

A stopped or repeated batch neither loses nor doubles rows: of repeated entries readers see one, and
the fact's months are rewritten as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions.months import month_of
from hourglass.operators import staging, star
from hourglass.plans.jobs import STAR_FACT_SCHEMA
from hourglass.sources.schemas import SRC_TIMESHEET_ENTRIES
from hourglass.sources.sinks import VersionedTable
from hourglass.sources.tables import StarSources


def latest_per_entry(rows: DataFrame) -> DataFrame:
    """One row per entry_id: the delivered row with the greatest created_at.

    Rows equal in entry_id and created_at are identical, so the pick is deterministic. It is a
    plain aggregation, combined map-side before its shuffle.
    """
    columns = [f.name for f in SRC_TIMESHEET_ENTRIES.fields]
    picked = rows.groupBy("entry_id").agg(F.max_by(F.struct(*columns), F.col("created_at")).alias("r"))
    return picked.select("r.*")


def upsert_entries(batch: DataFrame, table_root: str) -> None:
    """Add a batch of delivered entries to the Parquet table that `read_entries` reads.

    Batches are only appended. Readers take the latest delivery of each entry, so neither the order of
    batches matters nor whether one is written again after a stop.
    """
    batch.select(*SRC_TIMESHEET_ENTRIES.names).write.mode("append").parquet(table_root)


def read_entries(spark: SparkSession, table_root: str) -> DataFrame:
    """One current row per entry id: the delivered row with the greatest `created_at`."""
    return latest_per_entry(spark.read.schema(SRC_TIMESHEET_ENTRIES).parquet(table_root))


def fold_entries(spark: SparkSession, table_root: str, new_root: str) -> None:
    """Write the current entries alone to a new table, which can take the old one's place once
    corrections and repeated deliveries make up much of it."""
    read_entries(spark, table_root).write.mode("errorifexists").parquet(new_root)


def _dims_fingerprint(employees: DataFrame, projects: DataFrame) -> tuple[int, int, int, int]:
    """Order-independent content hash and row counts of the two dimension sources.

    The hash function skips NULLs, so each column's NULL flag is hashed as well.
    """
    def digest(df: DataFrame) -> tuple[int, int]:
        row = df.agg(F.sum(F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns]).cast("decimal(38,0)")), F.count(F.lit(1))).first()
        return int(row[0] or 0) % (2**61), int(row[1])

    e, ne = digest(employees)
    p, np_ = digest(projects)
    return e, ne, p, np_


RECEIVED_COMPACT_AFTER = 16


def _month_key() -> F.Column:
    return F.coalesce(month_of(F.col("entry_date")).cast("string"), F.lit("none"))


def compact_received(spark: SparkSession, root: str, min_batches: int = RECEIVED_COMPACT_AFTER) -> None:
    """Fold each month's received batch partitions into one once it has `min_batches` of them.

    The combined partition and the retirement of the ones it replaces are committed in one
    manifest append, so readers and a restarted refresh see either the old partitions or the
    new one, never both or neither.
    """
    received = VersionedTable(f"{root}/received", "part")
    by_month: dict[str, list[str]] = {}
    for key, path in received.current_loads(spark).items():
        if path:
            by_month.setdefault(key.split("@")[0], []).append(key)
    targets = {month: keys for month, keys in by_month.items() if len(keys) >= min_batches}
    if not targets:
        return
    old_keys = [k for keys in targets.values() for k in keys]
    tag = f"@c{received.next_seq(spark)}"
    rows = received.read(spark, parts=old_keys).withColumn("part", F.concat(_month_key(), F.lit(tag)))
    entries = received.write_load(rows, parts=[f"{month}{tag}" for month in targets])
    received.commit(spark, entries + [(k, None) for k in old_keys])


def refresh_star_fact(
    batch: DataFrame,
    batch_id: int,
    sources: StarSources,
    root: str,
    compact_after: int = RECEIVED_COMPACT_AFTER,
) -> None:
    """Apply one batch of delivered entries to the published star fact, rewriting touched months.

    Received entries are kept, every delivery counted, under ``root/received`` partitioned by
    entry month and batch; the fact under ``root/fact`` is partitioned by report_month. Months
    the batch's approved entries fall in are recomputed from all entries received for them.
    When the employee or project sources changed since the last refresh, every month is
    rebuilt, also if the batch itself was already applied. Otherwise such a batch is skipped, and a stopped batch is redone on restart
    without doubling, since every write is keyed by month and batch. A month's received
    partitions are compacted once `compact_after` batches have added to it.
    """
    spark = batch.sparkSession
    received = VersionedTable(f"{root}/received", "part")
    fact = VersionedTable(f"{root}/fact", "report_month")
    done = VersionedTable(f"{root}/batches", "batch_id")
    dims = VersionedTable(f"{root}/dims")
    fingerprint = _dims_fingerprint(sources.src_employees, sources.src_projects)
    previous = dims.read(spark).first() if dims.exists(spark) else None
    dims_changed = previous is None or tuple(previous) != fingerprint
    applied = str(batch_id) in done.current_loads(spark)
    if applied and not dims_changed:
        return

    if not applied:
        keyed = batch.select(*[f.name for f in SRC_TIMESHEET_ENTRIES.fields]).withColumn(
            "part", F.concat(_month_key(), F.lit("@"), F.lit(str(batch_id)))
        )
        received.replace(keyed, parts=sorted(r[0] for r in keyed.select("part").distinct().collect()))

    if dims_changed:
        months = sorted({k.split("@")[0] for k in received.current_loads(spark)} - {"none"})
    else:
        approved = staging.stg_src_timesheet_entries(batch).where(F.col("entry_date").isNotNull())
        touched = approved.select(month_of(F.col("entry_date")).cast("string")).distinct()
        months = sorted(r[0] for r in touched.collect())
    if months:
        parts = [k for k in received.current_loads(spark) if k.split("@")[0] in set(months)]
        entries = received.read(spark, parts=parts).drop("part")
        recomputed = star.star_fact(
            star.monthly_rollup(
                staging.stg_src_timesheet_entries(entries), staging.stg_src_employees(sources.src_employees)
            ),
            staging.stg_src_projects(sources.src_projects),
        )
        fact.replace(recomputed, parts=months)
    dims.replace(spark.createDataFrame([fingerprint], "e bigint, ne bigint, p bigint, np bigint").coalesce(1))
    done.replace(spark.createDataFrame([(batch_id,)], "batch_id bigint"), parts=[batch_id])
    compact_received(spark, root, compact_after)


def read_star_fact(spark: SparkSession, root: str) -> DataFrame:
    """Current fact of a star maintained by `refresh_star_fact`."""
    return VersionedTable(f"{root}/fact", "report_month").read(spark, STAR_FACT_SCHEMA)
