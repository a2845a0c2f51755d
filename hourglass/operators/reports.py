"""Dashboard aggregates over the star and snapshot facts.

Every report groups an already aggregated fact, so each is one partial and one final hash
aggregate. Sums ignore NULLs and are NULL only when every term is; repeated fact rows (from
repeated project rows) are summed as they are, exactly as a dashboard over the fact would.
Comparisons of two sides (work-day versus latest role, snapshot versus star, entered versus
attributed hours) tag the rows of both sides and aggregate them in a single pass rather than
joining two aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.functions.months import CALENDAR_END, CALENDAR_START, month_bounds, month_of
from hourglass.functions.validity import close_open_interval
from hourglass.operators.joins import point_in_time_join


def _sums(*columns: str) -> list[Column]:
    return [F.sum(c).alias(c) for c in columns]


def _side_sum(flag: Column, column: str, dtype: str) -> Column:
    """Sum of `column` over the rows where `flag` holds, 0 when there are none."""
    return F.coalesce(F.sum(F.when(flag, F.col(column))), F.lit(0)).cast(dtype)


def revenue_by_client_month(fact: DataFrame) -> DataFrame:
    return fact.groupBy("client_key", "report_month").agg(
        *_sums("billable_hours", "non_billable_hours", "total_hours", "revenue_usd"),
        F.countDistinct("project_key").alias("projects"),
    )


def hours_by_office_quarter(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Quarterly totals per office through the calendar; fact months outside it drop.

    The calendar has one row per month, a fixed and small size, so it is broadcast.
    """
    months = F.broadcast(calendar.select("report_month", "year", "quarter"))
    return (
        fact.join(months, "report_month", "inner")
        .groupBy("office_key", "year", "quarter")
        .agg(*_sums("total_hours", "billable_hours", "revenue_usd"))
    )


def hours_by_role_month(fact: DataFrame, employees: DataFrame) -> DataFrame:
    """Totals per role and department of the version held on the work day."""
    roles = employees.select("employee_key", "role", "department")
    return (
        fact.join(roles, "employee_key", "inner")
        .groupBy("role", "department", "report_month")
        .agg(*_sums("total_hours", "billable_hours", "revenue_usd"))
    )


def manager_portfolio_month(fact: DataFrame, projects: DataFrame) -> DataFrame:
    """Totals per project manager; a project listed with two managers counts for both."""
    managers = projects.select(F.col("project_id").alias("project_key"), "project_manager_id").distinct()
    return (
        fact.join(managers, "project_key", "inner")
        .groupBy("project_manager_id", "report_month")
        .agg(F.countDistinct("project_key").alias("projects"), *_sums("total_hours", "revenue_usd"))
    )


def version_owners(employees: DataFrame) -> DataFrame:
    """Distinct (employee_key, employee_id) pairs of the employee versions."""
    return employees.select(F.col("employee_version_id").alias("employee_key"), "employee_id").distinct()


def billable_utilization(fact: DataFrame, employees: DataFrame) -> DataFrame:
    """Billable share of each employee's attributed hours per month (NULL when total is 0)."""
    totals = (
        fact.join(version_owners(employees), "employee_key", "inner")
        .groupBy("employee_id", "report_month")
        .agg(*_sums("billable_hours", "total_hours"))
    )
    ratio = F.col("billable_hours").cast("double") / F.col("total_hours").cast("double")
    return totals.withColumn(
        "utilization", F.when(F.col("total_hours") != 0, ratio)
    )


def latest_extract(projects: DataFrame, *columns: str) -> DataFrame:
    """Per project_id, the named columns of its row with the greatest updated_at."""
    return projects.groupBy("project_id").agg(
        *[F.max_by(c, "updated_at").alias(c) for c in columns]
    )


def project_budget_burn(fact: DataFrame, projects: DataFrame) -> DataFrame:
    """Cumulative billable revenue per project and month against its latest total budget.

    The running sum is a window per project over its months, which holds one row per month of
    the project, so even the busiest project's partition stays small.
    """
    monthly = fact.groupBy("project_key", "report_month").agg(
        F.sum(F.coalesce(F.col("revenue_usd"), F.lit(0))).alias("revenue_usd")
    )
    running = Window.partitionBy("project_key").orderBy("report_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    budgets = latest_extract(projects, "budget_usd").select(
        F.col("project_id").alias("project_key"),
        F.coalesce(F.col("budget_usd"), F.lit(0)).cast("decimal(18,2)").alias("budget_usd"),
    )
    return (
        monthly.withColumn("cumulative_revenue_usd", F.sum("revenue_usd").over(running))
        .join(budgets, "project_key", "inner")
        .withColumn(
            "burn_ratio",
            F.when(
                F.col("budget_usd") != 0,
                F.col("cumulative_revenue_usd").cast("double") / F.col("budget_usd").cast("double"),
            ),
        )
        .select("project_key", "report_month", "revenue_usd", "cumulative_revenue_usd", "budget_usd", "burn_ratio")
    )


def _duration_plan(projects: DataFrame) -> DataFrame:
    """Per project, from its latest extract: start, end, duration in months and monthly budget."""
    latest = latest_extract(projects, "start_date", "planned_end_date", "actual_end_date", "budget_usd")
    end = F.coalesce(F.col("actual_end_date"), F.col("planned_end_date"))
    start = F.col("start_date")
    months = ((F.year(end) * 12 + F.month(end)) - (F.year(start) * 12 + F.month(start)) + 1).cast("int")
    budget = F.coalesce(F.col("budget_usd"), F.lit(0)).cast("decimal(18,2)")
    return latest.select(
        "project_id",
        "start_date",
        end.alias("end_date"),
        months.alias("duration_months"),
        F.when(months >= 1, F.round(budget / months, 6)).cast("decimal(24,6)").alias("monthly_budget_usd"),
    )


def budget_spread_by_duration(projects: DataFrame) -> DataFrame:
    """Budget per month over the project's actual (else planned) duration, latest extract.

    Months are counted from the start month to the end month, both included; the twelfth of
    the snapshot ignores project length, this spreads the budget over it instead.
    """
    return _duration_plan(projects).select("project_id", "end_date", "duration_months", "monthly_budget_usd")


def budget_burn_against_plan(fact: DataFrame, projects: DataFrame) -> DataFrame:
    """Cumulative billable revenue per project and month against the budget planned so far.

    The plan spreads the latest extract's budget evenly over the project's duration (see
    `budget_spread_by_duration`); by a given month it has released one monthly share per month
    from the start month on, at most the whole budget. `ahead_of_plan` is true when revenue to
    date exceeds the released budget; it is NULL when the project has no usable duration.
    """
    monthly = fact.groupBy("project_key", "report_month").agg(
        F.sum(F.coalesce(F.col("revenue_usd"), F.lit(0))).alias("revenue_usd")
    )
    running = Window.partitionBy("project_key").orderBy("report_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    plan = _duration_plan(projects).select(
        F.col("project_id").alias("project_key"), "start_date", "duration_months", "monthly_budget_usd"
    )
    elapsed = (
        (F.year("report_month") * 12 + F.month("report_month"))
        - (F.year("start_date") * 12 + F.month("start_date"))
        + 1
    )
    released = F.least(F.greatest(elapsed, F.lit(0)), F.col("duration_months"))
    planned = (F.col("monthly_budget_usd") * released).cast("decimal(38,6)")
    return (
        monthly.withColumn("cumulative_revenue_usd", F.sum("revenue_usd").over(running))
        .join(plan, "project_key", "inner")
        .select(
            "project_key",
            "report_month",
            F.col("cumulative_revenue_usd").cast("decimal(38,4)").alias("cumulative_revenue_usd"),
            planned.alias("planned_budget_usd"),
            (F.col("cumulative_revenue_usd") > planned).alias("ahead_of_plan"),
        )
    )


def project_month_totals(fact: DataFrame) -> DataFrame:
    """Totals and number of employee versions per project and month.

    Telling versions apart takes about as much memory as the fact itself. So the fact is dealt anew
    before that, to a fixed number of partitions, rather than held twice more in the tasks that build it.
    """
    partitions = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return fact.repartition(partitions, "project_key", "report_month").groupBy("project_key", "report_month").agg(
        F.countDistinct("employee_key").alias("employee_versions"),
        *_sums("billable_hours", "non_billable_hours", "total_hours", "revenue_usd"),
    )


def top_projects_by_month(fact: DataFrame, k: int = 10) -> DataFrame:
    """The `k` projects with the highest billable revenue in each month, ties by smaller key.

    A rank filter over a window lets Spark insert a per-partition group limit before the
    shuffle, so each month moves at most `k` rows per task instead of all its projects.
    """
    per_project = fact.groupBy("report_month", "project_key").agg(
        F.sum(F.coalesce(F.col("revenue_usd"), F.lit(0))).alias("revenue_usd"),
        F.sum(F.coalesce(F.col("total_hours"), F.lit(0))).alias("total_hours"),
    )
    order = Window.partitionBy("report_month").orderBy(F.col("revenue_usd").desc(), F.col("project_key").asc())
    return (
        per_project.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("report_month", F.col("rank").cast("int"), "project_key", "revenue_usd", "total_hours")
    )


def role_attribution_shift(fact: DataFrame, employees: DataFrame) -> DataFrame:
    """Hours per role held on the work day versus per the employee's latest role.

    Each fact row joins every version row with its key (work-day role) and the latest role of
    that version's employee (greatest valid_from, then greatest version id). Both roles of a
    joined row are emitted as tagged rows and summed in one aggregation.
    """
    work = employees.select(
        F.col("employee_version_id").alias("employee_key"), "employee_id", F.col("role").alias("work_role")
    )
    latest = employees.groupBy("employee_id").agg(
        F.max_by("role", F.struct("valid_from", "employee_version_id")).alias("latest_role")
    )
    joined = fact.select("employee_key", "total_hours").join(work, "employee_key").join(latest, "employee_id")
    sides = joined.select(
        F.col("total_hours"),
        F.explode(
            F.array(
                F.struct(F.lit(True).alias("at_work"), F.col("work_role").alias("role")),
                F.struct(F.lit(False).alias("at_work"), F.col("latest_role").alias("role")),
            )
        ).alias("side"),
    )
    at_work = F.col("side.at_work")
    return sides.groupBy(F.col("side.role").alias("role")).agg(
        _side_sum(at_work, "total_hours", "decimal(29,2)").alias("hours_at_work_role"),
        _side_sum(~at_work, "total_hours", "decimal(29,2)").alias("hours_latest_role"),
    )


def hours_conservation(approved_entries: DataFrame, fact: DataFrame) -> DataFrame:
    """Per month, approved hours entered versus hours attributed in the star fact."""
    entered = approved_entries.where(F.col("entry_date").isNotNull()).select(
        month_of(F.col("entry_date")).alias("report_month"),
        F.col("hours").cast("decimal(19,2)").alias("hours"),
        F.lit(False).alias("in_fact"),
    )
    attributed = fact.select("report_month", F.col("total_hours").alias("hours"), F.lit(True).alias("in_fact"))
    sums = entered.unionByName(attributed).groupBy("report_month").agg(
        _side_sum(~F.col("in_fact"), "hours", "decimal(29,2)").alias("approved_hours"),
        _side_sum(F.col("in_fact"), "hours", "decimal(29,2)").alias("fact_hours"),
    )
    return sums.withColumn(
        "difference_hours", (F.col("fact_hours") - F.col("approved_hours")).cast("decimal(29,2)")
    )


def conservation_breakdown(approved_entries: DataFrame, employees: DataFrame, projects: DataFrame) -> DataFrame:
    """Why the star fact's hours differ from the approved hours entered, per work month.

    An entry reaches the fact once per matching version row times once per project row with its
    id. Per month: `no_version_hours` is dropped for lack of a version, `unknown_project_hours`
    matched a version but names no project, and `extra_hours` is counted more than once
    (hours x (matches x project rows - 1)). The fact minus the entries is exactly
    ``extra_hours - no_version_hours - unknown_project_hours``.

    Matches are counted once per distinct employee-day and joined back to the entries. Hours are
    then summed per project, month and number of matches before they meet the project rows, so a
    project with a large share of all entries joins as a few rows.
    """
    entries = approved_entries.where(F.col("entry_date").isNotNull()).select(
        "project_id", "employee_id", "entry_date", "hours"
    )
    days = entries.select("employee_id", "entry_date").where(F.col("employee_id").isNotNull()).distinct()
    matches = point_in_time_join(days, employees).groupBy("employee_id", "entry_date").agg(
        F.count(F.lit(1)).alias("matches")
    )
    copies = projects.groupBy("project_id").agg(F.count(F.lit(1)).alias("project_rows"))
    # Entries without an employee match no version; they skip the join instead of all
    # hashing to one of its partitions.
    keyed = F.col("employee_id").isNotNull()
    with_matches = entries.where(keyed).join(matches, ["employee_id", "entry_date"], "left").unionByName(
        entries.where(~keyed).withColumn("matches", F.lit(None).cast("bigint"))
    )
    joined = (
        with_matches.groupBy(
            "project_id",
            month_of(F.col("entry_date")).alias("report_month"),
            F.coalesce(F.col("matches"), F.lit(0)).alias("m"),
        )
        .agg(F.sum("hours").alias("hours"))
        .join(copies, "project_id", "left")
        .select("report_month", "hours", "m", F.coalesce(F.col("project_rows"), F.lit(0)).alias("p"))
    )
    m, p, h = F.col("m"), F.col("p"), F.col("hours")

    def total(condition: Column, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0)).cast("decimal(29,2)")

    return joined.groupBy("report_month").agg(
        total(F.lit(True), h).alias("approved_hours"),
        total(m == 0, h).alias("no_version_hours"),
        total((m > 0) & (p == 0), h).alias("unknown_project_hours"),
        total(m * p > 1, h * (m * p - 1)).alias("extra_hours"),
    )


def headcount_by_month(
    employees: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """Distinct employees with a version valid on the first day of each calendar month.

    Each version expands to the months between `start` and `end` whose first day it covers (a
    generator over its own interval), so no version is paired with every month. Repeated
    version rows need no deduplication: employees are counted distinctly.
    """
    versions = employees.select(
        "employee_id",
        "department",
        F.to_date("valid_from").alias("from_date"),
        F.to_date(close_open_interval(F.col("valid_to"))).alias("to_date"),
    )
    first_month = F.when(F.dayofmonth("from_date") == 1, F.col("from_date")).otherwise(
        F.add_months(F.trunc("from_date", "month"), 1)
    )
    last_month = F.trunc(F.date_sub(F.col("to_date"), 1), "month")
    clipped = versions.select(
        "employee_id",
        "department",
        F.greatest(first_month, F.lit(start)).alias("m_lo"),
        F.least(last_month, F.lit(end)).alias("m_hi"),
    )
    months = clipped.where(F.col("m_lo") <= F.col("m_hi")).select(
        "employee_id",
        "department",
        F.explode(F.sequence("m_lo", "m_hi", F.expr("interval 1 month"))).alias("report_month"),
    )
    return months.groupBy("report_month", "department").agg(F.countDistinct("employee_id").alias("headcount"))


def snapshot_department_totals(snapshot: DataFrame) -> DataFrame:
    """One snapshot month's totals per current department; the budget repeats, so it is left out."""
    return snapshot.groupBy("department").agg(
        F.countDistinct("project_id").alias("projects"),
        *_sums("billable_hours", "non_billable_hours", "revenue_usd"),
    )


def snapshot_star_reconciliation(snapshot: DataFrame, fact: DataFrame, employees: DataFrame, month: int) -> DataFrame:
    """Snapshot versus star billable hours and revenue per project and employee for one month."""
    start, _ = month_bounds(month)
    legacy = snapshot.select(
        "project_id",
        "employee_id",
        F.lit(False).alias("is_star"),
        "billable_hours",
        "revenue_usd",
    )
    star = (
        fact.where(F.col("report_month") == F.lit(start))
        .join(version_owners(employees), "employee_key", "inner")
        .select(
            F.col("project_key").alias("project_id"),
            "employee_id",
            F.lit(True).alias("is_star"),
            "billable_hours",
            "revenue_usd",
        )
    )

    is_star = F.col("is_star")
    signed = F.when(is_star, F.col("revenue_usd")).otherwise(-F.col("revenue_usd"))
    return (
        legacy.unionByName(star)
        .groupBy("project_id", "employee_id")
        .agg(
            _side_sum(~is_star, "billable_hours", "decimal(32,2)").alias("snapshot_billable_hours"),
            _side_sum(is_star, "billable_hours", "decimal(32,2)").alias("star_billable_hours"),
            _side_sum(~is_star, "revenue_usd", "decimal(38,4)").alias("snapshot_revenue_usd"),
            _side_sum(is_star, "revenue_usd", "decimal(38,4)").alias("star_revenue_usd"),
            F.coalesce(F.sum(signed), F.lit(0)).cast("decimal(38,4)").alias("revenue_difference_usd"),
        )
    )
