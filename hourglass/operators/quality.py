"""The project's 39 declared data checks, and a report of their failure counts.

`CHECKS` lists every check as (relation, test, column) plus, for a foreign key, the parent
relation and field. `quality_report` evaluates them over named relations and returns one row per
check with its failure count: for `unique` the number of distinct non-NULL values seen twice or
more, for `not_null` the NULL rows, for `relationships` the child rows whose non-NULL key the
parent lacks, and for `daily_hours_lte_24` the employee-days above 24 approved hours.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.operators.checks import daily_hours_over, relationships, unique


@dataclass(frozen=True)
class Check:
    relation: str
    test: str
    column: str
    parent: str | None = None
    field: str | None = None


def _declared_checks() -> tuple[Check, ...]:
    unique_columns = [
        ("stg_projects", "project_id"),
        ("stg_employees", "employee_id"),
        ("stg_src_projects", "project_id"),
        ("stg_src_employees", "employee_version_id"),
        ("stg_src_timesheet_entries", "entry_id"),
        ("dim_project", "project_key"),
        ("dim_employee", "employee_key"),
        ("dim_client", "client_key"),
        ("dim_office", "office_key"),
        ("dim_date", "date_key"),
    ]
    other_not_null = [
        ("stg_timesheet_entries", "project_id"),
        ("stg_timesheet_entries", "employee_id"),
        ("fct_project_monthly", "snapshot_month"),
        ("fct_project_monthly", "project_id"),
        ("fct_project_monthly", "employee_id"),
        ("stg_src_employees", "employee_id"),
        ("stg_src_timesheet_entries", "project_id"),
        ("stg_src_timesheet_entries", "employee_id"),
        ("stg_src_timesheet_entries", "entry_date"),
        ("dim_employee", "employee_id"),
        ("dim_employee", "valid_from"),
        ("fct_timesheet_monthly", "project_key"),
        ("fct_timesheet_monthly", "employee_key"),
        ("fct_timesheet_monthly", "report_month"),
    ]
    foreign_keys = [
        ("project_key", "dim_project", "project_key"),
        ("employee_key", "dim_employee", "employee_key"),
        ("client_key", "dim_client", "client_key"),
        ("office_key", "dim_office", "office_key"),
    ]
    checks = [Check(r, "unique", c) for r, c in unique_columns]
    checks += [Check(r, "not_null", c) for r, c in unique_columns + other_not_null]
    checks += [Check("fct_timesheet_monthly", "relationships", c, p, f) for c, p, f in foreign_keys]
    checks.append(Check("stg_src_timesheet_entries", "daily_hours_lte_24", "hours"))
    return tuple(checks)


CHECKS: tuple[Check, ...] = _declared_checks()

# Relations each relation reads, directly or through ephemeral intermediates.
UPSTREAM: dict[str, tuple[str, ...]] = {
    "stg_projects": (),
    "stg_timesheet_entries": (),
    "stg_employees": (),
    "fct_project_monthly": ("stg_projects", "stg_timesheet_entries", "stg_employees"),
    "stg_src_projects": (),
    "stg_src_employees": (),
    "stg_src_timesheet_entries": (),
    "dim_project": ("stg_src_projects",),
    "dim_employee": ("stg_src_employees",),
    "dim_client": ("stg_src_projects",),
    "dim_office": ("stg_src_projects",),
    "dim_date": (),
    "fct_timesheet_monthly": ("stg_src_timesheet_entries", "dim_employee", "dim_project"),
}

RELATIONS: tuple[str, ...] = tuple(UPSTREAM)


def _one_row(check: Check, failures: DataFrame) -> DataFrame:
    """`failures` is a one-row, one-column count; label it with its check."""
    return failures.select(
        F.lit(check.relation).alias("relation"),
        F.lit(check.test).alias("test"),
        F.lit(check.column).alias("column_name"),
        F.col(failures.columns[0]).cast("bigint").alias("failures"),
    )


def check_failures(check: Check, relations: Mapping[str, DataFrame]) -> DataFrame:
    """A one-row DataFrame (relation, test, column_name, failures) for `check`."""
    df = relations[check.relation]
    count = F.count(F.lit(1)).alias("n")
    if check.test == "unique":
        return _one_row(check, unique(df.select(check.column), check.column).agg(count))
    if check.test == "not_null":
        nulls = F.sum(F.when(F.col(check.column).isNull(), 1).otherwise(0))
        return _one_row(check, df.agg(F.coalesce(nulls, F.lit(0)).alias("n")))
    if check.test == "relationships":
        parent = relations[check.parent]
        return _one_row(check, relationships(df.select(check.column), check.column, parent, check.field).agg(count))
    if check.test == "daily_hours_lte_24":
        return _one_row(check, daily_hours_over(df).agg(count))
    raise ValueError(f"unknown test {check.test!r}")


def _stack(relation: str, counts: DataFrame, labels: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Turn a one-row DataFrame of counts into one row per (test, column), in `labels` order."""
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(test).alias("test"),
                    F.lit(column).alias("column_name"),
                    F.coalesce(F.col(alias), F.lit(0)).cast("bigint").alias("failures"),
                )
                for test, column, alias in labels
            ]
        )
    ).alias("r")
    return counts.select(rows).select(F.lit(relation).alias("relation"), "r.test", "r.column_name", "r.failures")


def _relation_counts(relation: str, checks: Sequence[Check], df: DataFrame) -> DataFrame:
    """Unique and not-NULL failures of one relation from a single scan.

    With a unique column, rows are grouped on it once: groups of two or more non-NULL rows
    are the duplicates, the NULL group's size is that column's NULL count, and the other
    columns' NULL counts are summed per group along the way.
    """
    key = next((c.column for c in checks if c.test == "unique"), None)
    nulls = [c.column for c in checks if c.test == "not_null" and c.column != key]
    labels = []
    if key is None:
        counts = df.agg(*[F.sum(F.col(c).isNull().cast("long")).alias(f"n{i}") for i, c in enumerate(nulls)])
    else:
        groups = df.groupBy(key).agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.sum(F.col(c).isNull().cast("long")).alias(f"n{i}") for i, c in enumerate(nulls)],
        )
        is_null = F.col(key).isNull()
        counts = groups.agg(
            F.sum((~is_null & (F.col("_rows") > 1)).cast("long")).alias("dup"),
            F.sum(F.when(is_null, F.col("_rows")).otherwise(0)).alias("key_nulls"),
            *[F.sum(f"n{i}").alias(f"n{i}") for i in range(len(nulls))],
        )
    for c in checks:
        if c.test == "unique":
            labels.append(("unique", c.column, "dup"))
        elif c.column == key:
            labels.append(("not_null", c.column, "key_nulls"))
        else:
            labels.append(("not_null", c.column, f"n{nulls.index(c.column)}"))
    return _stack(relation, counts, labels)


def _relationship_counts(relation: str, checks: Sequence[Check], relations: Mapping[str, DataFrame]) -> DataFrame:
    """All foreign-key checks of one child relation in a single pass over it.

    The rows of each set key are counted before they meet the parent's keys, so a key that many
    rows hold is compared once; rows without a key take no part.
    """

    def keys(columns: Sequence[tuple[int, str]]) -> Column:
        return F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col(c).cast("string").alias("key")) for i, c in columns]))

    child = relations[relation].select(keys([(i, c.column) for i, c in enumerate(checks)]).alias("k")).select("k.*")
    missing = child.where("key IS NOT NULL").groupBy("i", "key").agg(F.count(F.lit(1)).alias("n"))
    parents = [relations[c.parent].select(keys([(i, c.field)]).alias("k")).select("k.*") for i, c in enumerate(checks)]
    missing = missing.join(reduce(DataFrame.unionByName, parents), ["i", "key"], "left_anti")
    counts = missing.agg(*[F.sum(F.when(F.col("i") == i, F.col("n"))).alias(f"r{i}") for i in range(len(checks))])
    return _stack(relation, counts, [("relationships", c.column, f"r{i}") for i, c in enumerate(checks)])


def quality_report(relations: Mapping[str, DataFrame], checks: Sequence[Check] = CHECKS) -> DataFrame:
    """One row per check with its failure count, zeros included.

    Each relation is scanned once for its unique and not-NULL checks and once for its
    foreign keys; the daily limit is one aggregation of the approved entries.
    """
    parts: list[DataFrame] = []
    by_relation: dict[str, list[Check]] = {}
    foreign: dict[str, list[Check]] = {}
    for check in checks:
        if check.test in ("unique", "not_null"):
            by_relation.setdefault(check.relation, []).append(check)
        elif check.test == "relationships":
            foreign.setdefault(check.relation, []).append(check)
        else:
            parts.append(check_failures(check, relations))
    for relation, group in by_relation.items():
        parts.append(_relation_counts(relation, group, relations[relation]))
    for relation, group in foreign.items():
        parts.append(_relationship_counts(relation, group, relations))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
