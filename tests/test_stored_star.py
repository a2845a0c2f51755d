from __future__ import annotations

import os
import random

from hourglass.operators import star
from hourglass.plans import check_queries, stored_star
from hourglass.sources.tables import StarSources
from tests.compare import assert_same_bag
from tests.fixtures import ENTRIES, star_sources


def test_differences_equal_a_full_build(spark, scratch):
    draw, sources = random.Random(4), star_sources(spark)
    frame = lambda rows: star_sources(spark, rows).src_timesheet_entries
    current = {}
    for batch in range(1, 6):
        new = {e[0]: (*e[:4], draw.choice([None, "1", "7.25"]), draw.choice([True, False, None]), draw.choice([None, "10"]), draw.random() < 0.8) for e in draw.sample(ENTRIES, 4)}
        removed, added = frame([current[i] for i in new if i in current]), frame(list(new.values()))
        current |= new
        for _ in range(2):
            stored_star.apply_entry_changes(removed, added, sources.src_employees, scratch, batch)
        fact = stored_star.fact_by_differences(spark, scratch, sources.src_employees, sources.src_projects)
        whole = star.fct_timesheet_monthly(StarSources(sources.src_projects, sources.src_employees, frame(list(current.values()))))
        assert fact.schema == whole.schema
        assert sorted(fact.collect(), key=str) == sorted(whole.collect(), key=str)
    nothing = frame([])
    stored_star.apply_entry_changes(frame(list(current.values())), nothing, sources.src_employees, scratch, 6)
    stored_star.apply_entry_changes(nothing, nothing, sources.src_employees, scratch, 7)
    assert stored_star.fact_by_differences(spark, scratch, sources.src_employees, sources.src_projects).count() == 0


def test_only_months_that_change_are_rewritten(spark, scratch):
    sources, table = star_sources(spark), stored_star.VersionedTable(f"{scratch}/fact_groups", "report_month")
    entries = sources.src_timesheet_entries
    stored_star.apply_entry_changes(entries.limit(0), entries, sources.src_employees, scratch, 1)
    before = table.current_loads(spark)
    stored_star.apply_entry_changes(entries.where("entry_id = '5'"), entries.limit(0), sources.src_employees, scratch, 2)
    after = table.current_loads(spark)
    assert {month for month in before if before[month] != after[month]} == {"2024-11-01"}


def test_tables_stored_by_employee_are_joined_without_a_shuffle(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    matches = stored_star.stored_version_matches(spark, tables)
    assert_same_bag(matches, tables, check_queries.ENTRY_VERSION_MATCHES_SQL)
    plan = matches._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_changes_are_computed_once(spark, scratch):
    sources, read = star_sources(spark), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    entries = sources.src_timesheet_entries
    stored_star.apply_entry_changes(entries.limit(0), entries.mapInArrow(counted, entries.schema), sources.src_employees, scratch, 1)
    assert read.value == len(ENTRIES)
