"""Data checks as distributed queries: each returns its violations, and no rows is a pass.

The project's declared tests (uniqueness, not-NULL, foreign keys and the 24-hours-a-day rule)
are `unique`, `not_null`, `relationships` and `daily_hours_over`; `quality_report` runs all 39
of them and counts failures. The other functions diagnose what those tests miss: version gaps
and overlaps, entries the star silently drops or double-counts, re-delivered entries, conflicting
extracts and flags outside their domain.

Checks aggregate before they compare. Repeated values are grouped with map-side partial
aggregation first, so a value that holds a large share of all rows (a hot project, a common
NULL) is combined inside each task before any shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.functions.months import month_of
from hourglass.functions.validity import valid_on, version_windows
from hourglass.operators.joins import point_in_time_join

REQUIRED_ENTRY_COLUMNS = ("entry_id", "project_id", "employee_id", "entry_date")
DAILY_HOURS_LIMIT = 24


# Declared tests --------------------------------------------------------------------------------


def unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of `column` occurring more than once, with their number of rows."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where `column` is NULL."""
    return df.where(F.col(column).isNull())


def relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL `column` matches no parent `field`.

    An anti join never repeats a child row, so the parent keys need no deduplication.
    """
    keys = parent.select(F.col(field).alias("_parent_key"))
    return child.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("_parent_key"), "left_anti"
    )


def daily_hours_over(approved_entries: DataFrame, limit: int = DAILY_HOURS_LIMIT) -> DataFrame:
    """Employee-days whose approved hours, across all projects, sum to more than `limit`.

    Exactly `limit` passes; NULL employee or date values form their own groups; NULL hours are
    ignored and negative hours reduce the sum.
    """
    return (
        approved_entries.groupBy("employee_id", "entry_date")
        .agg(F.sum("hours").alias("total_daily_hours"))
        .where(F.col("total_daily_hours") > limit)
    )


# Diagnostics -------------------------------------------------------------------------------------


def unique_violations(checked: Sequence[tuple[str, str, DataFrame]]) -> DataFrame:
    """Every repeated non-NULL value of each (relation, column, relation's DataFrame)."""
    parts = [
        unique(df.select(column), column).select(
            F.lit(relation).alias("relation"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("value"),
            F.col("occurrences"),
        )
        for relation, column, df in checked
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def entries_missing_required(
    approved_entries: DataFrame, required: Sequence[str] = REQUIRED_ENTRY_COLUMNS
) -> DataFrame:
    """Approved entries lacking a required value, listing the NULL columns in order."""
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]))
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | F.col(c).isNull()
    return approved_entries.where(any_null).select("entry_id", "created_at", missing.alias("missing_columns"))


def _orphans(name: str, referring: DataFrame, column: str, referenced: DataFrame, field: str) -> DataFrame:
    counts = (
        referring.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("missing_id"))
        .agg(F.count(F.lit(1)).alias("referring_rows"))
    )
    known = referenced.select(F.col(field).alias("missing_id"))
    return counts.join(known, "missing_id", "left_anti").select(
        F.lit(name).alias("check_name"), "missing_id", "referring_rows"
    )


def orphan_references(entries: DataFrame, projects: DataFrame, employees: DataFrame) -> DataFrame:
    """Per check and missing id, the number of rows that reference an id absent from its source.

    Referring rows are counted per id before the anti join, so the join sees one row per
    distinct id however many entries book it; the referenced side needs no deduplication, since
    an anti join never repeats a row.
    """
    return (
        _orphans("entry_project", entries, "project_id", projects, "project_id")
        .unionByName(_orphans("entry_employee", entries, "employee_id", employees, "employee_id"))
        .unionByName(_orphans("project_manager", projects, "project_manager_id", employees, "employee_id"))
    )


def fact_grain_duplicates(fact: DataFrame) -> DataFrame:
    """Grain keys (project, employee version, month) carried by more than one fact row."""
    return (
        fact.groupBy("project_key", "employee_key", "report_month")
        .agg(F.count(F.lit(1)).alias("fact_rows"))
        .where(F.col("fact_rows") > 1)
    )


def version_chain_breaks(employees: DataFrame) -> DataFrame:
    """Gaps and overlaps between each version and the next one of the same employee.

    The window is partitioned by employee, whose history has a handful of versions.
    """
    versions = employees.select("employee_id", "employee_version_id", "valid_from", "valid_to").distinct()
    order = Window.partitionBy("employee_id").orderBy("valid_from", "employee_version_id")
    pairs = versions.select(
        "employee_id",
        "employee_version_id",
        F.lead("employee_version_id").over(order).alias("next_version_id"),
        "valid_to",
        F.lead("valid_from").over(order).alias("next_valid_from"),
    ).where(F.col("next_version_id").isNotNull())
    kind = (
        F.when(F.col("valid_to").isNull() | (F.col("next_valid_from") < F.col("valid_to")), F.lit("overlap"))
        .when(F.col("next_valid_from") > F.col("valid_to"), F.lit("gap"))
    )
    return pairs.withColumn("kind", kind).where(F.col("kind").isNotNull())


def entries_without_version(approved_entries: DataFrame, employees: DataFrame) -> DataFrame:
    """Approved entries that no employee version covers on their work day.

    Entries with a NULL employee or day can match nothing, so they bypass the anti join rather
    than all hashing to one partition of it.
    """
    entries = approved_entries.select("entry_id", "employee_id", "entry_date", "hours")
    keyed = F.col("employee_id").isNotNull() & F.col("entry_date").isNotNull()
    windows = version_windows(employees).withColumnRenamed("employee_id", "_v_employee_id")
    condition = (F.col("employee_id") == F.col("_v_employee_id")) & valid_on(
        F.col("entry_date"), F.col("from_date"), F.col("to_date")
    )
    uncovered = entries.where(keyed).join(windows, condition, "left_anti")
    return uncovered.unionByName(entries.where(~keyed))


def uncovered_days_by_employee_month(approved_entries: DataFrame, employees: DataFrame) -> DataFrame:
    """Per employee and work month, the days and hours of approved work no version covers.

    The hours the star fact drops, grouped where they are fixed: in the employee's version
    history. Entries without an employee or a day are left out, since no history can cover them.
    """
    keyed = approved_entries.where(F.col("employee_id").isNotNull() & F.col("entry_date").isNotNull())
    uncovered = entries_without_version(keyed, employees)
    return uncovered.groupBy("employee_id", month_of(F.col("entry_date")).alias("entry_month")).agg(
        F.countDistinct("entry_date").alias("uncovered_days"),
        F.count(F.lit(1)).alias("entries"),
        F.sum("hours").alias("hours"),
    )


def entries_with_multiple_versions(approved_entries: DataFrame, employees: DataFrame) -> DataFrame:
    """Approved entries covered by two or more version rows, with the number of matches.

    Matches depend only on (employee, day), so they are counted once per distinct employee-day
    and joined back to the entries; entries are never paired with their versions wholesale.
    """
    days = approved_entries.select("employee_id", "entry_date").distinct()
    covered = (
        point_in_time_join(days, employees)
        .groupBy("employee_id", "entry_date")
        .agg(F.count(F.lit(1)).alias("matches"))
        .where(F.col("matches") >= 2)
    )
    return approved_entries.select("entry_id", "employee_id", "entry_date", "hours").join(
        covered, ["employee_id", "entry_date"], "inner"
    ).select("entry_id", "employee_id", "entry_date", "hours", "matches")


def entry_version_matches(approved_entries: DataFrame, employees: DataFrame) -> DataFrame:
    """Each approved entry with every version valid on its work day, and that version's role."""
    entries = approved_entries.select("entry_id", "project_id", "employee_id", "entry_date", "hours")
    return point_in_time_join(entries, employees, "role", "department").select(
        "entry_id",
        "project_id",
        "employee_id",
        "entry_date",
        "hours",
        F.col("employee_version_id").alias("employee_key"),
        "role",
        "department",
    )


def roles_on_date(employees: DataFrame, day: dt.date) -> DataFrame:
    """Versions valid on `day`, exact repeats once: the role the star attributes that day."""
    windows = version_windows(employees, "employee_version_id", "role", "department", "team_code")
    return (
        windows.where(valid_on(F.lit(day), F.col("from_date"), F.col("to_date")))
        .select("employee_version_id", "employee_id", "role", "department", "team_code")
        .distinct()
    )


def current_version_conflicts(employees: DataFrame) -> DataFrame:
    """Employees whose is_current flags disagree with which of their versions are open-ended.

    A version id is in the current set when any of its rows is flagged current and in the open
    set when any has no end. The two sets are equal exactly when both have the size of their
    intersection, so they are compared by three counts instead of being collected.
    """
    per_version = employees.groupBy("employee_id", "employee_version_id").agg(
        F.max(F.coalesce(F.col("is_current"), F.lit(False)).cast("int")).alias("flagged"),
        F.max(F.col("valid_to").isNull().cast("int")).alias("open"),
    )
    counts = per_version.groupBy("employee_id").agg(
        F.sum("flagged").cast("bigint").alias("current_versions"),
        F.sum("open").cast("bigint").alias("open_versions"),
        F.sum(F.col("flagged") * F.col("open")).cast("bigint").alias("_both"),
    )
    agree = (F.col("current_versions") == F.col("_both")) & (F.col("open_versions") == F.col("_both"))
    return counts.where(~agree).drop("_both")


def project_extract_conflicts(projects: DataFrame) -> DataFrame:
    """Projects delivered in two or more rows, with their distinct rows, statuses and latest extract."""
    per_row = projects.groupBy(*projects.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_row.groupBy("project_id")
        .agg(
            F.sum("_copies").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            # The status vocabulary is small, so each project's set of statuses is bounded.
            F.size(F.collect_set("status")).cast("bigint").alias("statuses"),
            F.max_by("status", "updated_at").alias("latest_status"),
            F.max("updated_at").alias("latest_updated_at"),
        )
        .where(F.col("rows") >= 2)
    )


def entry_redeliveries(entries: DataFrame) -> DataFrame:
    """Entry ids delivered more than once; corrected when the deliveries differ.

    Deliveries of an entry with the same `created_at` are copies, so no other column is read.
    """
    per_row = entries.groupBy("entry_id", "created_at").agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_row.groupBy("entry_id")
        .agg(
            F.sum("_copies").alias("deliveries"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
        )
        .where(F.col("deliveries") >= 2)
        .select(
            "entry_id",
            "deliveries",
            "distinct_rows",
            (F.col("distinct_rows") > 1).alias("is_corrected"),
            "first_created_at",
            "last_created_at",
        )
    )


def legacy_flag_out_of_range(legacy_entries: DataFrame) -> DataFrame:
    """Legacy lines per flag value other than 0 and 1 (NULL included) for both flags."""
    flags = legacy_entries.select(
        F.explode(
            F.array(
                F.struct(F.lit("isbillable").alias("flag"), F.col("isbillable").alias("flag_value")),
                F.struct(F.lit("isapproved").alias("flag"), F.col("isapproved").alias("flag_value")),
            )
        ).alias("f")
    ).select("f.flag", "f.flag_value")
    in_domain = F.col("flag_value").isin(0, 1)
    return (
        flags.where(F.col("flag_value").isNull() | ~in_domain)
        .groupBy("flag", "flag_value")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def late_entries_by_month(approved_entries: DataFrame) -> DataFrame:
    """Approved entries created after their work month ended, per work month."""
    late = approved_entries.where(
        F.col("entry_date").isNotNull() & (F.to_date("created_at") > F.last_day("entry_date"))
    )
    return late.groupBy(month_of(F.col("entry_date")).alias("entry_month")).agg(
        F.count(F.lit(1)).alias("late_entries"),
        F.sum("hours").alias("late_hours"),
        F.max("created_at").alias("last_created_at"),
    )


def pending_approval_hours(entries: DataFrame) -> DataFrame:
    """Hours both facts leave out per work month: not approved, or approval unknown."""
    state = F.when(F.col("is_approved").isNull(), F.lit("unknown")).when(~F.col("is_approved"), F.lit("not_approved"))
    return (
        entries.where(F.col("entry_date").isNotNull())
        .withColumn("approval_state", state)
        .where(F.col("approval_state").isNotNull())
        .groupBy(month_of(F.col("entry_date")).alias("entry_month"), "approval_state")
        .agg(F.count(F.lit(1)).alias("entries"), F.sum("hours").alias("hours"))
    )


def project_source_mismatch(legacy_projects: DataFrame, star_projects: DataFrame) -> DataFrame:
    """Projects present in one master only, or whose client, office or budget disagree.

    Every legacy row of an id is compared with every star row of it. No pair differs exactly
    when each side holds a single value (all NULL, or no NULL and minimum equal to maximum) and
    the two are equal; that needs only each side's minimum, maximum and NULL and non-NULL
    counts, so rows of both sides are tagged, unioned and aggregated once per id rather than
    paired.
    """
    attrs = ("client", "office", "budget")
    legacy = legacy_projects.select(
        F.col("projectid").alias("project_id"),
        F.lit(True).alias("legacy"),
        F.col("clientid").alias("client"),
        F.col("officeid").alias("office"),
        F.col("budgetusd").alias("budget"),
    )
    star = star_projects.select(
        "project_id",
        F.lit(False).alias("legacy"),
        F.col("client_id").alias("client"),
        F.col("office_id").alias("office"),
        F.col("budget_usd").alias("budget"),
    )
    sides = (("l", F.col("legacy")), ("s", ~F.col("legacy")))
    aggs: list[Column] = [F.sum(flag.cast("long")).alias(f"{side}_rows") for side, flag in sides]
    for attr in attrs:
        for side, flag in sides:
            value = F.when(flag, F.col(attr))
            aggs += [
                F.min(value).alias(f"{attr}_{side}_min"),
                F.max(value).alias(f"{attr}_{side}_max"),
                F.count(value).alias(f"{attr}_{side}_set"),
                F.sum((flag & F.col(attr).isNull()).cast("long")).alias(f"{attr}_{side}_null"),
            ]
    per_id = legacy.unionByName(star).groupBy("project_id").agg(*aggs)
    in_legacy = F.col("l_rows") > 0
    in_star = F.col("s_rows") > 0

    def single(attr: str, side: str) -> Column:
        all_null = F.col(f"{attr}_{side}_set") == 0
        one_value = (F.col(f"{attr}_{side}_null") == 0) & (F.col(f"{attr}_{side}_min") == F.col(f"{attr}_{side}_max"))
        return all_null | one_value

    def differs(attr: str) -> Column:
        equal = F.col(f"{attr}_l_min").eqNullSafe(F.col(f"{attr}_s_min"))
        return in_legacy & in_star & ~(single(attr, "l") & single(attr, "s") & equal)

    out = per_id.select(
        "project_id",
        in_legacy.alias("in_legacy"),
        in_star.alias("in_star"),
        differs("client").alias("client_differs"),
        differs("office").alias("office_differs"),
        differs("budget").alias("budget_differs"),
    )
    return out.where(
        ~F.col("in_legacy")
        | ~F.col("in_star")
        | F.col("client_differs")
        | F.col("office_differs")
        | F.col("budget_differs")
    )
