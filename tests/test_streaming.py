"""Streaming pipelines end equal to the batch queries, also across a restart from checkpoint."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from hourglass.operators import checks, staging, star
from hourglass.plans import incremental
from hourglass.sources.sinks import VersionedTable
from hourglass.streaming import entries as streams
from tests import fixtures


def _land(df, folder: str, name: str) -> None:
    df.coalesce(1).write.parquet(f"{folder}/{name}")


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _stop_after_write(monkeypatch, root: str) -> None:
    """Let a stream fail right after it has written the table at `root`, before its checkpoint."""
    replace = VersionedTable.replace

    def write_and_stop(self, df, parts=None):
        replace(self, df, parts)
        if self.root == root:
            raise RuntimeError("stopped before the checkpoint")

    monkeypatch.setattr(VersionedTable, "replace", write_and_stop)


def test_star_fact_stream_survives_a_restart(spark, scratch):
    sources = fixtures.star_sources(spark)
    entries = sources.src_timesheet_entries
    landing = f"{scratch}/landing"
    _land(entries.where("entry_id IN ('1', '2', '9')"), landing, "a")
    args = (sources, f"{scratch}/fact", f"{scratch}/checkpoint")
    streams.maintain_star_fact(streams.read_entry_stream(spark, f"{landing}/*", 1), *args).awaitTermination()
    _land(entries.where("entry_id NOT IN ('1', '2', '9')"), landing, "b")
    _land(entries.where("entry_id = '2'"), landing, "c")  # a re-delivery counts again
    streams.maintain_star_fact(streams.read_entry_stream(spark, f"{landing}/*", 1), *args).awaitTermination()
    with_repeat = sources.src_timesheet_entries.unionByName(entries.where("entry_id = '2'"))
    expected = star.fct_timesheet_monthly(fixtures.StarSources(sources.src_projects, sources.src_employees, with_repeat))
    assert _bag(streams.read_stream_fact(spark, f"{scratch}/fact")) == _bag(expected)


def test_daily_alerts_fire_once_and_late_corrections_clear_a_day(spark, scratch):
    sources = fixtures.star_sources(spark)
    entries = sources.src_timesheet_entries
    landing = f"{scratch}/landing"
    _land(entries, landing, "a")
    # Made-up reversal that brings employee 2's 24.25-hour day back under the limit.
    reversal = entries.where("entry_id = '10'").withColumn("hours", F.lit(-1).cast("decimal(9,2)"))
    _land(reversal, landing, "b")
    query = streams.daily_hours_alerts(
        streams.read_entry_stream(spark, f"{landing}/*", 1), f"{scratch}/over", f"{scratch}/alerts", f"{scratch}/cp"
    )
    query.awaitTermination()
    assert streams.read_days_over(spark, f"{scratch}/over").count() == 0
    alerts = streams.read_alerts(spark, f"{scratch}/alerts").collect()
    assert [(r.employee_id, str(r.total_daily_hours)) for r in alerts] == [(2, "24.25")]
    expected = checks.daily_hours_over(staging.stg_src_timesheet_entries(entries.unionByName(reversal)))
    assert expected.count() == 0


def test_ingest_quarantines_and_keeps_latest_valid_row(spark, scratch):
    sources = fixtures.star_sources(spark)
    entries = sources.src_timesheet_entries
    landing = f"{scratch}/landing"
    _land(entries, landing, "a")
    # Made-up later correction of entry 1 that lacks its project: quarantined, entry 1 stays.
    broken = entries.where("entry_id = '1'").withColumn("project_id", F.lit(None).cast("bigint")).withColumn(
        "created_at", F.col("created_at") + F.expr("interval 1 day")
    )
    _land(broken, landing, "b")
    query = streams.ingest_entries(
        streams.read_entry_stream(spark, f"{landing}/*", 1), f"{scratch}/clean", f"{scratch}/quarantine", f"{scratch}/cp"
    )
    query.awaitTermination()
    clean = incremental.read_entries(spark, f"{scratch}/clean")
    assert clean.count() == 10
    assert clean.where("entry_id = '1'").first().project_id == 1
    quarantined = streams.read_quarantine(spark, f"{scratch}/quarantine").collect()
    assert [(r.entry_id, r.missing_columns) for r in quarantined] == [("1", ["project_id"])]


def test_late_months_signal_once_and_survive_a_restart(spark, scratch):
    sources = fixtures.star_sources(spark)
    # Made-up creation stamps: entries 1 and 2 arrive in December (late for October), entry 9 on time.
    entries = sources.src_timesheet_entries.withColumn(
        "created_at",
        F.when(F.col("entry_id").isin("1", "2"), F.lit("2024-12-05 10:00:00").cast("timestamp_ntz")).otherwise(
            F.lit("2024-10-31 18:00:00").cast("timestamp_ntz")
        ),
    )
    landing = f"{scratch}/landing"
    args = (f"{scratch}/months", f"{scratch}/signals", f"{scratch}/cp")
    _land(entries.where("entry_id IN ('1', '9')"), landing, "a")
    streams.late_entry_months(streams.read_entry_stream(spark, f"{landing}/*", 1), *args).awaitTermination()
    _land(entries.where("entry_id = '2'"), landing, "b")
    streams.late_entry_months(streams.read_entry_stream(spark, f"{landing}/*", 1), *args).awaitTermination()
    months = {r.entry_month: r for r in streams.read_late_months(spark, f"{scratch}/months").collect()}
    october = months[dt.date(2024, 10, 1)]
    assert (october.late_entries, str(october.late_hours)) == (2, "14.00")
    signals = streams.read_late_signals(spark, f"{scratch}/signals").collect()
    assert [r.entry_month for r in signals] == ["2024-10-01"]


def test_alerts_survive_a_stop_before_the_checkpoint(spark, scratch, monkeypatch):
    entries = fixtures.star_sources(spark).src_timesheet_entries
    _land(entries, f"{scratch}/landing", "a")

    def run():
        stream = streams.read_entry_stream(spark, f"{scratch}/landing/*", 1)
        streams.daily_hours_alerts(stream, f"{scratch}/over", f"{scratch}/alerts", f"{scratch}/cp").awaitTermination()
        return [(r.employee_id, r.entry_date) for r in streams.read_alerts(spark, f"{scratch}/alerts").collect()]

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        _stop_after_write(patched, f"{scratch}/over")
        run()
    assert run() == [(2, dt.date(2024, 10, 21))]
    # Made-up corrections: the day falls to the limit, then exceeds it again.
    for name, hours in (("b", -1), ("c", 2)):
        change = entries.where("entry_id = '10'").withColumn("hours", F.lit(hours).cast("decimal(9,2)"))
        _land(change, f"{scratch}/landing", name)
        assert run() == [(2, dt.date(2024, 10, 21))]
    assert streams.read_days_over(spark, f"{scratch}/over").count() == 1


def test_late_months_survive_a_stop_before_the_checkpoint(spark, scratch, monkeypatch):
    # All entries of the fixture were created in December, after their months ended.
    _land(fixtures.star_sources(spark).src_timesheet_entries, f"{scratch}/landing", "a")

    def run():
        stream = streams.read_entry_stream(spark, f"{scratch}/landing/*", 1)
        streams.late_entry_months(stream, f"{scratch}/months", f"{scratch}/signals", f"{scratch}/cp").awaitTermination()

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        _stop_after_write(patched, f"{scratch}/months")
        run()
    run()
    signals = streams.read_late_signals(spark, f"{scratch}/signals").collect()
    assert sorted(r.entry_month for r in signals) == ["2024-10-01", "2024-11-01"]


def test_running_checks_count_each_fault(spark, scratch):
    sources = fixtures.star_sources(spark)
    entries = sources.src_timesheet_entries
    _land(entries, f"{scratch}/landing", "a")
    # Made-up faults: entry 1 again without its project, and entry 2 again by an unknown employee.
    faults = entries.where("entry_id = '1'").withColumn("project_id", F.lit(None).cast("bigint")).unionByName(
        entries.where("entry_id = '2'").withColumn("employee_id", F.lit(99).cast("bigint"))
    )
    _land(faults, f"{scratch}/landing", "b")
    stream = streams.read_entry_stream(spark, f"{scratch}/landing/*", 1)
    for query in streams.entry_check_counts(stream, sources, f"{scratch}/checks"):
        query.awaitTermination()
    found = {r.check_name: r.failures for r in streams.read_entry_checks(spark, f"{scratch}/checks").collect()}
    assert found == {
        "rows": 12,
        "approved_rows": 11,
        "missing_required": 1,
        "unknown_project": 1,
        "unknown_employee": 1,
        "repeated_entry_id": 2,
        "days_over_24": 1,
    }
