"""Small hand-made source rows covering the pipelines' edge cases.

All rows are made up for the tests. Entry 1 to 10 exercise a role change day, a month end, a
NULL billable flag, an unapproved row, a version gap and an overlap, a NULL rate, an unknown
project and a 24.25-hour day.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from hourglass.sources.schemas import EMPLOYEES, PROJECTS, SRC_EMPLOYEES, SRC_PROJECTS, SRC_TIMESHEET_ENTRIES, TIMESHEET_ENTRIES
from hourglass.sources.tables import LegacySources, StarSources

D = dt.date
TS = dt.datetime

# (entry_id, project_id, employee_id, entry_date, hours, is_billable, rate, is_approved)
ENTRIES = [
    ("1", 1, 1, D(2024, 10, 14), "8", True, "100", True),
    ("2", 1, 1, D(2024, 10, 15), "6", True, "150", True),
    ("3", 1, 1, D(2024, 10, 31), "2", False, "150", True),
    ("4", 1, 1, D(2024, 10, 31), "1", None, "150", True),
    ("5", 1, 1, D(2024, 11, 1), "4", True, "150", True),
    ("6", 1, 1, D(2024, 10, 14), "20", True, "100", False),
    ("7", 1, 2, D(2024, 10, 12), "5", True, "80", True),
    ("8", 2, 2, D(2024, 10, 21), "3", True, None, True),
    ("9", 3, 3, D(2024, 10, 15), "24", True, "50", True),
    ("10", 4, 2, D(2024, 10, 21), "21.25", True, "80", True),
]


def _dec(v):
    return None if v is None else Decimal(v)


def star_sources(spark: SparkSession, entries=ENTRIES) -> StarSources:
    entry_rows = [
        (eid, p, e, d, _dec(h), b, _dec(r), a, None, TS(2024, 12, 1)) for eid, p, e, d, h, b, r, a in entries
    ]
    projects = [
        (1, "P1", "One", 10, 7, 100, D(2024, 1, 1), None, None, Decimal("120000"), "Active", TS(2024, 1, 1)),
        (2, "P2", "Two", 10, 7, None, D(2024, 1, 1), None, None, None, "Cancelled", TS(2024, 1, 1)),
        (3, "P3", "Three", None, 8, 200, D(2024, 1, 1), None, None, Decimal("100"), "Closed", TS(2024, 1, 1)),
    ]

    def version(vid, emp, start, end):
        return (vid, emp, f"E{emp}", f"Employee {emp}", None, f"D{vid}", f"R{vid}", "T", D(2024, 1, 1), None, start, end, end is None)

    versions = [
        version(11, 1, TS(2024, 1, 1), TS(2024, 10, 15, 9, 30)),
        version(12, 1, TS(2024, 10, 15, 9, 30), None),
        version(21, 2, TS(2024, 1, 1), TS(2024, 10, 10)),
        version(22, 2, TS(2024, 10, 20), None),
        version(31, 3, TS(2024, 1, 1), TS(2024, 10, 20)),
        version(32, 3, TS(2024, 10, 10), None),
    ]
    return StarSources(
        src_projects=spark.createDataFrame(projects, SRC_PROJECTS),
        src_employees=spark.createDataFrame(versions, SRC_EMPLOYEES),
        src_timesheet_entries=spark.createDataFrame(entry_rows, SRC_TIMESHEET_ENTRIES),
    )


def _flag(b):
    return None if b is None else int(b)


def legacy_sources(spark: SparkSession, entries=ENTRIES) -> LegacySources:
    lines = [(p, e, d, _dec(h), _dec(r), _flag(b), _flag(a)) for _, p, e, d, h, b, r, a in entries]
    projects = [
        (1, "P1", "One", 10, 7, 100, Decimal("120000"), "Active", None),
        (2, "P2", "Two", 10, 7, None, None, "OnHold", None),
        (3, "P3", "Three", None, 8, 200, Decimal("100"), "Closed", D(2024, 7, 1)),
        (4, "P4", "Four", 10, 7, 100, Decimal("100"), "Closed", D(2024, 6, 30)),
        (5, "P5", "Five", 10, 7, 100, Decimal("100"), "Closed", None),
        (6, "P6", "Six", 10, 7, 100, Decimal("100"), "Closed", D(2025, 2, 1)),
        (7, "P7", "Seven", 10, 7, 100, Decimal("100"), "Cancelled", None),
    ]
    employees = [
        (1, "Employee 1", "Advisory", "Lead", "T1", 1),
        (2, "Employee 2", "Design", "Engineer", "T2", 0),
    ]
    return LegacySources(
        projects=spark.createDataFrame(projects, PROJECTS),
        timesheet_entries=spark.createDataFrame(lines, TIMESHEET_ENTRIES),
        employees=spark.createDataFrame(employees, EMPLOYEES),
    )
