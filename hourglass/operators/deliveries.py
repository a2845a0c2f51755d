"""What each month's deliveries of timesheet entries change: posted figures, failed checks, open days.

A month's effect is found from differences, so what has been reported for earlier months stays.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.functions.months import month_of
from hourglass.functions.validity import version_windows
from hourglass.operators.checks import DAILY_HOURS_LIMIT

# Nine weeks of days fit into the bits of a long. Day 0 of the calendar, 1970-01-01, was a Thursday.
BLOCK_DAYS = 63
WORKING_DAYS = sum(1 << day for day in range(BLOCK_DAYS) if (day + 3) % 7 < 5)

POSTED = {"billable_hours": "decimal(20,2)", "total_hours": "decimal(20,2)", "revenue_usd": "decimal(33,4)"}


def monthly_postings(entries: DataFrame) -> DataFrame:
    """What to post per month of delivery, project and month of work, so that all postings up to a
    month add up to the approved entries known at its end.

    Each delivery of an entry posts its own hours and takes back those of the delivery before it,
    where that one was posted. Copies of a delivery count once; missing values are 0.
    """
    billable = F.coalesce(F.when(F.col("is_billable"), F.col("hours")), F.lit(0))
    posted = F.when(F.col("is_approved") & F.col("entry_date").isNotNull(), F.struct(
        F.col("project_id"),
        month_of(F.col("entry_date")).alias("report_month"),
        billable.cast("decimal(9,2)").alias("billable_hours"),
        F.coalesce("hours", F.lit(0)).cast("decimal(9,2)").alias("total_hours"),
        (billable.cast("decimal(9,2)") * F.coalesce("hourly_rate_usd", F.lit(0)).cast("decimal(12,2)")).alias("revenue_usd"),
    ))
    deliveries = entries.dropDuplicates(["entry_id", "created_at"]).select("entry_id", "created_at", posted.alias("new"))
    deliveries = deliveries.withColumn("old", F.lag("new").over(Window.partitionBy("entry_id").orderBy("created_at")))
    signed = lambda row, sign: F.struct(F.col(row).alias("row"), F.lit(sign).alias("sign"))
    sides = deliveries.select(month_of(F.col("created_at")).alias("posting_month"), F.inline(F.array(signed("new", 1), signed("old", -1)))).where("row IS NOT NULL")
    sums = [F.sum(F.when(F.col("sign") > 0, F.col(f"row.{name}")).otherwise(-F.col(f"row.{name}"))).cast(kind).alias(name) for name, kind in POSTED.items()]
    postings = sides.groupBy("posting_month", "row.project_id", "row.report_month").agg(*sums)
    changed = reduce(lambda a, b: a | b, (F.col(name) != 0 for name in POSTED))
    return postings.where(changed).select("posting_month", "project_id", "report_month", (F.col("posting_month") > F.col("report_month")).alias("is_adjustment"), *POSTED)


def entry_states(approved: DataFrame) -> DataFrame:
    """How many rows of each entry id every month delivered; enough to count repeated ids later."""
    return approved.groupBy(month_of(F.col("created_at")).alias("delivery_month"), "entry_id").agg(F.count(F.lit(1)).alias("rows"))


def day_states(approved: DataFrame) -> DataFrame:
    """Rows, hours and missing projects that every month delivered for each employee and work day."""
    return approved.groupBy(month_of(F.col("created_at")).alias("delivery_month"), "employee_id", "entry_date").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("hours").alias("hours"), F.count_if(F.col("project_id").isNull()).alias("no_project")
    )


def check_history(entries: DataFrame, days: DataFrame) -> DataFrame:
    """Failures of the entry checks after each month of delivery, from the months' stored states.

    An id fails once its second row arrives; an employee's day fails while its hours so far exceed
    the limit. Zeros are listed.
    """
    so_far = lambda *keys: Window.partitionBy(*keys).orderBy("delivery_month").rowsBetween(Window.unboundedPreceding, 0)
    rows = entries.withColumn("total", F.sum("rows").over(so_far("entry_id")))
    repeated = (F.col("entry_id").isNotNull() & (F.col("total") > 1) & (F.col("total") - F.col("rows") < 2)).cast("long")
    hours = days.withColumn("total", F.sum("hours").over(so_far("employee_id", "entry_date")))
    over = lambda total: F.coalesce(total > DAILY_HOURS_LIMIT, F.lit(False)).cast("long")
    before = F.lag("total").over(Window.partitionBy("employee_id", "entry_date").orderBy("delivery_month"))
    hours = hours.withColumn("new_over", over(F.col("total")) - over(before))
    missing = lambda name: F.when(F.col(name).isNull(), F.col("rows")).otherwise(0)

    def changes(states: DataFrame, found: dict[tuple[str, str], Column]) -> DataFrame:
        sums = states.groupBy("delivery_month").agg(*(F.sum(value).alias(f"c{i}") for i, value in enumerate(found.values())))
        listed = [
            F.struct(F.lit(test).alias("test"), F.lit(column).alias("column_name"), F.col(f"c{i}").alias("new_failures"))
            for i, (test, column) in enumerate(found)
        ]
        return sums.select("delivery_month", F.inline(F.array(*listed)))

    changed = changes(rows, {("unique", "entry_id"): repeated, ("not_null", "entry_id"): missing("entry_id")}).unionByName(
        changes(hours, {
            ("not_null", "project_id"): F.col("no_project"),
            ("not_null", "employee_id"): missing("employee_id"),
            ("not_null", "entry_date"): missing("entry_date"),
            ("daily_hours_lte_24", "hours"): F.col("new_over"),
        })
    )
    return changed.select("delivery_month", "test", "column_name", F.sum("new_failures").over(so_far("test", "column_name")).alias("failures"), "new_failures")


def _day_bits(first: Column, last: Column) -> Column:
    """Bits `first` to `last` of a block of days."""
    return F.call_function("shiftleft", F.lit(-1).cast("long"), first).bitwiseAND(
        F.call_function("shiftrightunsigned", F.lit(-1).cast("long"), 63 - last)
    )


def days_without_entries(entries: DataFrame, versions: DataFrame) -> DataFrame:
    """Longest runs of working days on which an employed person recorded no time.

    Working days are Monday to Friday from the first to the last day of all entries, while a version
    of the employee is valid. Weekends and days without a version neither count nor end a run.

    An employee's days are kept as bits, one row for each block of nine weeks, and only missing days
    become rows. A run is known by the number of recorded working days before it.
    """
    first, last = (entries.agg(bound("entry_date")).scalar() for bound in (F.min, F.max))
    windows = version_windows(versions).where((F.col("from_date") <= last) & (F.col("to_date") > first))
    windows = windows.select(
        "employee_id",
        F.unix_date(F.greatest("from_date", first)).alias("start"),
        F.unix_date(F.least(F.date_sub("to_date", 1), last)).alias("stop"),
    ).where("start <= stop")
    block_of = lambda day: day - F.pmod(day, F.lit(BLOCK_DAYS))
    blocks = windows.withColumn("block", F.explode(F.sequence(block_of(F.col("start")), block_of(F.col("stop")), F.lit(BLOCK_DAYS))))
    covered = _day_bits(F.greatest(F.col("start") - F.col("block"), F.lit(0)), F.least(F.col("stop") - F.col("block"), F.lit(BLOCK_DAYS - 1)))
    none = F.lit(0).cast("long")
    expected = blocks.select("employee_id", "block", covered.bitwiseAND(F.lit(WORKING_DAYS)).alias("expected"), none.alias("recorded"))
    day = F.unix_date("entry_date")
    place = F.pmod(day, F.lit(BLOCK_DAYS))
    recorded = entries.where("employee_id IS NOT NULL AND entry_date IS NOT NULL").select(
        "employee_id", block_of(day).alias("block"), none.alias("expected"), _day_bits(place, place).alias("recorded")
    )
    by_block = expected.unionByName(recorded).groupBy("employee_id", "block").agg(F.bit_or("expected").alias("expected"), F.bit_or("recorded").alias("recorded"))
    # A fixed number of partitions: the few bytes of the blocks say little about the number of runs.
    partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    before = Window.partitionBy("employee_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    worked = F.col("expected").bitwiseAND(F.col("recorded"))
    states = by_block.where("expected <> 0").repartition(partitions, "employee_id").select(
        "employee_id", "block", worked.alias("worked"), F.col("expected").bitwiseXOR(worked).alias("missing"),
        F.coalesce(F.sum(F.bit_count(worked)).over(before), F.lit(0)).alias("worked_before"),
    )
    missing = states.withColumn("place", F.explode(F.expr(f"filter(sequence(0, {BLOCK_DAYS - 1}), i -> getbit(missing, i) = 1)")))
    run = F.col("worked_before") + F.bit_count(F.col("worked").bitwiseAND(_day_bits(F.lit(0), F.col("place"))))
    days = missing.select("employee_id", run.alias("run"), F.date_from_unix_date(F.col("block") + F.col("place")).alias("day"))
    return days.groupBy("employee_id", "run").agg(
        F.min("day").alias("first_missing_day"), F.max("day").alias("last_missing_day"), F.count(F.lit(1)).alias("missing_days")
    ).drop("run")
