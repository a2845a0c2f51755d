"""Properties of the star fact on generated inputs.

With gap-free, non-overlapping version chains and known, unrepeated projects, every approved hour
reaches the fact exactly once; the fact's grain is unique; and results do not depend on how the
inputs are partitioned. Inputs are generated for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hourglass.operators import star
from hourglass.sources.schemas import SRC_EMPLOYEES, SRC_PROJECTS, SRC_TIMESHEET_ENTRIES
from hourglass.sources.tables import StarSources

START = dt.date(2024, 1, 1)

entry = st.tuples(
    st.integers(1, 4),  # project
    st.integers(1, 3),  # employee
    st.integers(0, 150),  # day offset
    st.integers(-8, 48),  # quarter hours
    st.sampled_from([True, False, None]),  # billable
    st.sampled_from([None, 50, 125]),  # rate
    st.sampled_from([True, False, None]),  # approved
)
chain = st.lists(st.integers(1, 120), min_size=0, max_size=3, unique=True)


def _sources(spark, entries, chains):
    projects = [
        (p, None, None, 100 + p, None, p % 2, None, None, None, Decimal("1000"), "Active", None) for p in range(1, 5)
    ]
    versions = []
    for employee, cuts in zip(range(1, 4), chains):
        bounds = [dt.datetime(2023, 12, 1)] + [
            dt.datetime.combine(START + dt.timedelta(days=c), dt.time(9, 30)) for c in sorted(cuts)
        ] + [None]
        for i in range(len(bounds) - 1):
            versions.append(
                (employee * 10 + i, employee, None, None, None, None, None, None, None, None, bounds[i], bounds[i + 1], None)
            )
    rows = [
        (f"e{i}", p, e, START + dt.timedelta(days=d), Decimal(q) / 4, b, None if r is None else Decimal(r), a, None, dt.datetime(2024, 6, 1))
        for i, (p, e, d, q, b, r, a) in enumerate(entries)
    ]
    return StarSources(
        spark.createDataFrame(projects, SRC_PROJECTS),
        spark.createDataFrame(versions, SRC_EMPLOYEES),
        spark.createDataFrame(rows, SRC_TIMESHEET_ENTRIES),
    )


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(entries=st.lists(entry, min_size=1, max_size=40), chains=st.lists(chain, min_size=3, max_size=3))
def test_clean_chains_conserve_hours_and_keep_the_grain_unique(spark, entries, chains):
    sources = _sources(spark, entries, chains)
    fact = star.fct_timesheet_monthly(sources).collect()
    approved = sum((Decimal(q) / 4 for _, _, _, q, _, _, a in entries if a), Decimal(0))
    assert sum((r.total_hours or 0 for r in fact), Decimal(0)) == approved
    grain = [(r.project_key, r.employee_key, r.report_month) for r in fact]
    assert len(grain) == len(set(grain))


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(entries=st.lists(entry, min_size=1, max_size=40), chains=st.lists(chain, min_size=3, max_size=3), parts=st.integers(1, 7))
def test_results_do_not_depend_on_partitioning(spark, entries, chains, parts):
    sources = _sources(spark, entries, chains)
    shuffled = StarSources(
        sources.src_projects.repartition(parts),
        sources.src_employees.repartition(parts),
        sources.src_timesheet_entries.repartition(parts, "entry_date"),
    )
    one = sorted(map(tuple, star.fct_timesheet_monthly(sources).collect()), key=repr)
    other = sorted(map(tuple, star.fct_timesheet_monthly(shuffled).collect()), key=repr)
    assert one == other
