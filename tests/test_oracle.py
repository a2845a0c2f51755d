"""Every query with an SQL statement of its expected result matches DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest

from hourglass.plans import check_queries, history_queries, snapshot_queries, star_queries
from tests.compare import assert_exactly_same_bag, assert_same_bag

CASES = [(module, name) for module in (star_queries, snapshot_queries, check_queries, history_queries) for name in module.SQL]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[name for _, name in CASES])
def test_matches_expected_sql(spark, data_root, folder, module, name):
    tables = os.path.join(data_root, folder)
    assert_same_bag(getattr(module, name)(spark, tables), tables, module.SQL[name])


@pytest.mark.parametrize(
    "module,name",
    [
        (snapshot_queries, "fct_project_monthly"),
        (star_queries, "fct_timesheet_monthly"),
        (history_queries, "snapshot_month_over_month"),
        (history_queries, "period_close_ledger"),
        (history_queries, "legacy_cutover_check"),
    ],
)
def test_amounts_match_to_the_last_digit(spark, data_root, module, name):
    tables = os.path.join(data_root, "odd")
    assert_exactly_same_bag(getattr(module, name)(spark, tables), tables, module.SQL[name])
