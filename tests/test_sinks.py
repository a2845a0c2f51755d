"""Publishing semantics: atomic versions, month replacement, merges and resumable backfills.

Small tables built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from hourglass.plans import incremental, jobs
from hourglass.sources.sinks import VersionedTable, publish_table, read_table
from hourglass.sources.tables import read_source
from tests import fixtures


def test_publish_switches_versions_and_keeps_the_previous_files(spark, scratch):
    root = f"{scratch}/t"
    first = publish_table(spark.createDataFrame([(1,), (2,)], "x int"), root)
    old_paths = first.inputFiles()
    publish_table(spark.createDataFrame([(3,)], "x int"), root)
    assert [r.x for r in read_table(spark, root).collect()] == [3]
    assert sorted(r.x for r in spark.read.parquet(*old_paths).collect()) == [1, 2]


def test_failed_publish_leaves_the_published_version(spark, scratch):
    root = f"{scratch}/t"
    publish_table(spark.createDataFrame([(1,)], "x int"), root)
    failing = spark.createDataFrame([(5,)], "x int").select(
        F.when(F.col("x") > 0, F.raise_error(F.lit("computation failed"))).otherwise(F.col("x")).cast("int").alias("x")
    )
    with pytest.raises(Exception):
        publish_table(failing, root)
    assert [r.x for r in read_table(spark, root).collect()] == [1]


def _snapshot(df):
    return sorted((r.snapshot_month, r.project_id, r.employee_id) for r in df.collect())


def test_snapshot_load_replaces_only_its_month_and_clears_empty_reruns(spark, scratch):
    target = f"{scratch}/snapshot"
    sources = fixtures.legacy_sources(spark)
    as_of = dt.datetime(2025, 1, 15)
    october = jobs.snapshot_load(sources, 202410, target, as_of)
    assert _snapshot(october) == [(202410, 1, 1), (202410, 1, 2), (202410, 2, 2)]
    november = jobs.snapshot_load(sources, 202411, target, as_of)
    assert _snapshot(november) == [(202411, 1, 1)]
    table = VersionedTable(target, "snapshot_month")
    before = _snapshot(table.read(spark, jobs.SNAPSHOT_SCHEMA))
    jobs.snapshot_load(sources, 202411, target, as_of)
    assert _snapshot(table.read(spark, jobs.SNAPSHOT_SCHEMA)) == before
    without_entry_5 = fixtures.legacy_sources(spark, [e for e in fixtures.ENTRIES if e[0] != "5"])
    assert jobs.snapshot_load(without_entry_5, 202411, target, as_of).count() == 0
    assert _snapshot(table.read(spark, jobs.SNAPSHOT_SCHEMA)) == [(202410, 1, 1), (202410, 1, 2), (202410, 2, 2)]


@pytest.mark.parametrize("bad", [202413, 999999, 0])
def test_invalid_month_touches_nothing(spark, scratch, bad):
    target = f"{scratch}/snapshot"
    with pytest.raises(ValueError):
        jobs.snapshot_load(fixtures.legacy_sources(spark), bad, target)
    assert not os.path.exists(target)


def test_backfill_equals_single_month_loads_and_resumes(spark, scratch, data_root):
    from hourglass.sources.tables import legacy_sources
    from hourglass.operators.snapshot import fct_project_monthly

    tables = os.path.join(data_root, "sf0.001")
    sources = legacy_sources(spark, tables)
    months = jobs.month_range(202405, 202412)
    run = f"{scratch}/run"
    target = f"{scratch}/backfill"
    # A first run that stopped after staging and two published months.
    table = VersionedTable(target, "snapshot_month")
    entries = table.write_load(jobs.snapshot_months(sources, months), parts=months)
    plan = VersionedTable(f"{run}/plan")
    plan.replace(spark.createDataFrame(entries, "part_value string, load_path string"))
    table.commit(spark, entries[:2])
    resumed = jobs.snapshot_backfill(sources, months, target, run)
    expected = None
    for m in months:
        one = fct_project_monthly(sources, m)
        expected = one if expected is None else expected.unionByName(one)
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, expected.collect()))


def test_upsert_is_idempotent_and_independent_of_batching(spark, scratch, data_root):
    entries = read_source(spark, os.path.join(data_root, "odd"), "src_timesheet_entries")
    expected = sorted(map(tuple, incremental.latest_per_entry(entries).collect()))
    one = f"{scratch}/one"
    incremental.upsert_entries(entries, one)
    incremental.upsert_entries(entries, one)
    incremental.upsert_entries(entries.where("created_at < '2021-01-01'"), one)
    assert sorted(map(tuple, incremental.read_entries(spark, one).collect())) == expected
    incremental.fold_entries(spark, one, f"{one}-folded")
    assert spark.read.parquet(f"{one}-folded").count() == len(expected)
    assert sorted(map(tuple, incremental.read_entries(spark, f"{one}-folded").collect())) == expected
    halves = f"{scratch}/halves"
    late, early = entries.where("created_at >= '2023-01-01'"), entries.where("created_at < '2023-01-01'")
    incremental.upsert_entries(late, halves)
    incremental.upsert_entries(early, halves)
    assert sorted(map(tuple, incremental.read_entries(spark, halves).collect())) == expected


def test_incremental_refresh_matches_a_full_build(spark, scratch):
    sources = fixtures.star_sources(spark)
    root = f"{scratch}/star"
    entries = sources.src_timesheet_entries
    first, second = entries.where("entry_id IN ('1', '2', '7')"), entries.where("entry_id NOT IN ('1', '2', '7')")
    incremental.refresh_star_fact(first, 0, sources, root)
    incremental.refresh_star_fact(second, 1, sources, root)
    incremental.refresh_star_fact(second, 1, sources, root)
    from hourglass.operators.star import fct_timesheet_monthly

    full = sorted(map(tuple, fct_timesheet_monthly(sources).collect()))
    assert sorted(map(tuple, incremental.read_star_fact(spark, root).collect())) == full


def test_refresh_notices_changed_projects_without_new_entries(spark, scratch):
    """The client's id moves to the empty manager column beside it, which keeps the same values."""
    from dataclasses import replace

    from pyspark.sql import functions as F

    from hourglass.operators.star import fct_timesheet_monthly

    sources, root = fixtures.star_sources(spark), f"{scratch}/star"
    columns = sources.src_projects.columns
    before = sources.src_projects.withColumn("project_manager_id", F.lit(None).cast("bigint")).select(*columns)
    after = before.withColumn("project_manager_id", F.col("client_id")).withColumn("client_id", F.lit(None).cast("bigint")).select(*columns)
    for projects in (before, after):
        changed = replace(sources, src_projects=projects)
        incremental.refresh_star_fact(sources.src_timesheet_entries, 0, changed, root)
        full = sorted(map(tuple, fct_timesheet_monthly(changed).collect()), key=repr)
        assert sorted(map(tuple, incremental.read_star_fact(spark, root).collect()), key=repr) == full


def test_star_build_publishes_dimensions_and_fact(spark, scratch, data_root):
    tables = os.path.join(data_root, "sf0.001")
    fact = jobs.star_build(spark, tables, f"{scratch}/star")
    assert fact.columns == [f.name for f in jobs.STAR_FACT_SCHEMA.fields]
    for name in jobs.STAR_TABLES:
        assert read_table(spark, f"{scratch}/star/{name}").count() > 0


def test_build_and_test_skips_relations_downstream_of_failures(spark, scratch, data_root):
    report = jobs.build_and_test(spark, os.path.join(data_root, "odd"), f"{scratch}/bt")
    rows = {(r.relation, r.test, r.column_name): r.failures for r in report.checks.collect()}
    assert len(rows) == 39
    assert "dim_date" in report.built and "stg_src_projects" in report.built
    assert {"dim_project", "dim_client", "dim_office", "fct_timesheet_monthly"} <= set(report.skipped)
    assert rows[("dim_project", "unique", "project_key")] is None
    assert not os.path.exists(f"{scratch}/bt/dim_project")


def test_refresh_with_compaction_matches_a_full_build(spark, scratch):
    from hourglass.operators.star import fct_timesheet_monthly

    sources = fixtures.star_sources(spark)
    root = f"{scratch}/star"
    for i, entry_id in enumerate(["1", "2", "3", "4", "5", "7", "8", "9", "10", "6"]):
        batch = sources.src_timesheet_entries.where(f"entry_id = '{entry_id}'")
        incremental.refresh_star_fact(batch, i, sources, root, compact_after=2)
    received = VersionedTable(f"{root}/received", "part").current_loads(spark)
    live = [k for k, path in received.items() if path]
    assert all("@c" in k for k in live if k.startswith("2024-10"))
    full = sorted(map(tuple, fct_timesheet_monthly(sources).collect()))
    assert sorted(map(tuple, incremental.read_star_fact(spark, root).collect())) == full


def test_local_session_without_a_checkpoint_folder_gets_one(scratch):
    import subprocess
    import sys
    import textwrap

    script = textwrap.dedent(
        """
        from pyspark.sql import SparkSession
        from hourglass.sources.sinks import publish_table, read_table, work_dir
        spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
        first = work_dir(spark)
        assert work_dir(spark) == first
        publish_table(spark.createDataFrame([(1,)], "x int"), first + "/t")
        print("ROWS", read_table(spark, first + "/t").count())
        """
    )
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, SPARK_CONF_DIR=scratch, PYTHONPATH=repo)
    done = subprocess.run([sys.executable, "-c", script], env=env, capture_output=True, text=True, timeout=300)
    assert "ROWS 1" in done.stdout, done.stderr[-2000:]


def test_manifest_snapshots_keep_the_current_state(spark, scratch):
    from hourglass.sources import sinks

    table = VersionedTable(f"{scratch}/t", "k")
    for i in range(sinks.MANIFEST_SNAPSHOT_EVERY + 3):
        table.replace(spark.createDataFrame([(i % 5, i)], "k int, v int"), parts=[i % 5])
    kinds = {kind for kind, _, _ in table._manifest_files(spark)}
    assert kinds == {"commit", "snapshot"}
    got = sorted((r.k, r.v) for r in table.read(spark).collect())
    last = sinks.MANIFEST_SNAPSHOT_EVERY + 2
    assert got == sorted((k, max(i for i in range(last + 1) if i % 5 == k)) for k in range(5))
    assert table.next_seq(spark) == sinks.MANIFEST_SNAPSHOT_EVERY + 4


def test_snapshot_stops_below_a_commit_still_in_flight(spark, scratch):
    table = VersionedTable(f"{scratch}/t", "k")
    table.replace(spark.createDataFrame([(1, 1)], "k int, v int"), parts=[1])
    late = table.write_load(spark.createDataFrame([(2, 2)], "k int, v int"), parts=[2])
    table.commit(spark, table.write_load(spark.createDataFrame([(3, 3)], "k int, v int"), parts=[3]), seq=3)
    table.snapshot_manifest(spark)
    table.commit(spark, late, seq=2)
    assert sorted((r.k, r.v) for r in table.read(spark).collect()) == [(1, 1), (2, 2), (3, 3)]


def _write_tables(sources_legacy, sources_star, folder):
    for name, df in (
        ("projects", sources_legacy.projects),
        ("timesheet_entries", sources_legacy.timesheet_entries),
        ("employees", sources_legacy.employees),
        ("src_projects", sources_star.src_projects),
        ("src_employees", sources_star.src_employees),
        ("src_timesheet_entries", sources_star.src_timesheet_entries),
    ):
        df.write.parquet(f"{folder}/{name}.parquet")


def test_build_and_test_keeps_a_skipped_relation_as_published(spark, scratch):
    clean_entries = [e for e in fixtures.ENTRIES if e[0] != "10"]
    _write_tables(fixtures.legacy_sources(spark, clean_entries), fixtures.star_sources(spark, clean_entries), f"{scratch}/good")
    root = f"{scratch}/published"
    first = jobs.build_and_test(spark, f"{scratch}/good", root)
    assert not first.skipped
    before = sorted(map(tuple, read_table(spark, f"{root}/dim_project").collect()))

    star = fixtures.star_sources(spark, clean_entries)
    repeated = star.src_projects.unionByName(star.src_projects.where("project_id = 1"))
    _write_tables(
        fixtures.legacy_sources(spark, clean_entries),
        fixtures.StarSources(repeated, star.src_employees, star.src_timesheet_entries),
        f"{scratch}/bad",
    )
    second = jobs.build_and_test(spark, f"{scratch}/bad", root)
    assert {"dim_project", "dim_client", "dim_office", "fct_timesheet_monthly"} <= set(second.skipped)
    assert "dim_employee" in second.built and "dim_date" in second.built
    assert sorted(map(tuple, read_table(spark, f"{root}/dim_project").collect())) == before


def test_snapshot_build_rejects_a_bad_month_and_keeps_the_table(spark, scratch, data_root):
    tables = os.path.join(data_root, "sf0.001")
    root = f"{scratch}/published"
    first = sorted(map(tuple, jobs.snapshot_build(spark, tables, 202410, root).collect()))
    with pytest.raises(ValueError):
        jobs.snapshot_build(spark, tables, 202413, root)
    assert sorted(map(tuple, read_table(spark, f"{root}/fct_project_monthly").collect())) == first
    assert all(row[0] == 202410 for row in first)


def test_partition_values_with_special_characters_and_nulls(spark, scratch):
    table = VersionedTable(f"{scratch}/special", "batch")
    table.replace(spark.createDataFrame([("2024-10-01T10:00", 1), ("a b/c%", 2)], "batch string, n int"))
    assert sorted(r.n for r in table.read(spark).collect()) == [1, 2]
    assert table.read(spark, parts=["2024-10-01T10:00"]).first().n == 1
    with pytest.raises(ValueError, match="NULL"):
        table.replace(spark.createDataFrame([(None, 3)], "batch string, n int"))
