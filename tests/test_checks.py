"""Each check fails on input built to break it, and the report agrees with the checks one by one.

The small tables built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from hourglass.operators import checks, quality
from hourglass.plans.relations import all_relations
from hourglass.sources.schemas import PROJECTS, SRC_EMPLOYEES, SRC_PROJECTS, TIMESHEET_ENTRIES
from tests import fixtures

D = dt.date
TS = dt.datetime


def test_unique_reports_repeats_but_not_nulls(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "k bigint")
    assert [tuple(r) for r in checks.unique(df, "k").collect()] == [(1, 2)]


def test_not_null_and_relationships_fail_on_bad_rows(spark):
    child = spark.createDataFrame([(1,), (5,), (None,)], "k bigint")
    parent = spark.createDataFrame([(1,), (2,)], "id bigint")
    assert checks.not_null(child, "k").count() == 1
    assert [r.k for r in checks.relationships(child, "k", parent, "id").collect()] == [5]


def test_quality_report_has_39_rows_and_matches_each_check(spark, data_root):
    relations = all_relations(spark, os.path.join(data_root, "odd"))
    report = {(r.relation, r.test, r.column_name): r.failures for r in quality.quality_report(relations).collect()}
    assert len(report) == 39
    for check in quality.CHECKS:
        one = quality.check_failures(check, relations).collect()[0]
        assert report[(check.relation, check.test, check.column)] == one.failures, check
    assert report[("stg_src_projects", "unique", "project_id")] > 0
    assert report[("stg_src_timesheet_entries", "daily_hours_lte_24", "hours")] > 0


def test_version_chain_breaks(spark):
    def v(vid, emp, start, end):
        return (vid, emp, None, None, None, None, None, None, None, None, start, end, None)

    rows = [
        v(1, 1, TS(2024, 1, 1), TS(2024, 2, 1)),
        v(2, 1, TS(2024, 2, 2), TS(2024, 3, 1)),  # gap after 1
        v(3, 1, TS(2024, 2, 15), None),  # overlaps 2
        v(4, 2, TS(2024, 1, 1), TS(2024, 2, 1)),
        v(5, 2, TS(2024, 2, 1), None),  # seamless
        v(5, 2, TS(2024, 2, 1), None),  # exact repeat counts once
    ]
    breaks = checks.version_chain_breaks(spark.createDataFrame(rows, SRC_EMPLOYEES))
    assert sorted((r.employee_version_id, r.next_version_id, r.kind) for r in breaks.collect()) == [
        (1, 2, "gap"),
        (2, 3, "overlap"),
    ]


def test_entries_with_multiple_versions_keeps_repeats(spark):
    sources = fixtures.star_sources(spark, fixtures.ENTRIES + [fixtures.ENTRIES[8]])
    approved = sources.src_timesheet_entries.where(F.col("is_approved"))
    out = checks.entries_with_multiple_versions(approved, sources.src_employees)
    assert sorted((r.entry_id, r.matches) for r in out.collect()) == [("9", 2), ("9", 2)]
    gaps = checks.entries_without_version(approved, sources.src_employees)
    assert sorted(r.entry_id for r in gaps.collect()) == ["7"]


def test_project_source_mismatch_compares_every_pair(spark):
    legacy = [
        (1, None, None, 10, None, 100, Decimal("5"), "Active", None),
        (2, None, None, 10, None, 100, Decimal("5"), "Active", None),
        (2, None, None, 11, None, 100, Decimal("5"), "Active", None),
        (3, None, None, None, None, 100, Decimal("5"), "Active", None),
        (4, None, None, 10, None, 100, None, "Active", None),
    ]
    star = [
        (1, None, None, 10, None, 100, None, None, None, Decimal("5"), "Active", None),
        (2, None, None, 10, None, 100, None, None, None, Decimal("5"), "Active", None),
        (3, None, None, None, None, 101, None, None, None, Decimal("5"), "Active", None),
        (4, None, None, 10, None, 100, None, None, None, Decimal("0"), "Active", None),
        (5, None, None, 10, None, 100, None, None, None, Decimal("5"), "Active", None),
    ]
    out = checks.project_source_mismatch(spark.createDataFrame(legacy, PROJECTS), spark.createDataFrame(star, SRC_PROJECTS))
    got = sorted(tuple(r) for r in out.collect())
    assert got == [
        (2, True, True, True, False, False),
        (3, True, True, False, True, False),
        (4, True, True, False, False, True),
        (5, False, True, False, False, False),
    ]


def test_legacy_flags_outside_zero_and_one(spark):
    rows = [(1, 1, D(2024, 1, 1), None, None, v, a) for v, a in [(1, 1), (2, 1), (None, -1), (0, None), (2, 0)]]
    out = checks.legacy_flag_out_of_range(spark.createDataFrame(rows, TIMESHEET_ENTRIES))
    assert {(r.flag, r.flag_value): r.lines for r in out.collect()} == {
        ("isbillable", 2): 2,
        ("isbillable", None): 1,
        ("isapproved", -1): 1,
        ("isapproved", None): 1,
    }


def test_conservation_breakdown_explains_the_difference(spark, data_root):
    from hourglass.plans import star_queries

    tables = os.path.join(data_root, "odd")
    breakdown = {r.report_month: r for r in star_queries.conservation_breakdown(spark, tables).collect()}
    conservation = star_queries.hours_conservation(spark, tables).collect()
    assert conservation
    for row in conservation:
        b = breakdown.get(row.report_month)
        explained = Decimal(0) if b is None else b.extra_hours - b.no_version_hours - b.unknown_project_hours
        assert row.difference_hours == explained, row.report_month
