"""The point-in-time (version) join."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hourglass.functions.validity import valid_on, version_windows

def point_in_time_join(
    entries: DataFrame,
    versions: DataFrame,
    *version_columns: str,
    key: str = "employee_version_id",
    day: str = "entry_date",
    how: str = "inner",
) -> DataFrame:
    """Match each entry with every version of its employee valid on the entry's day.

    An equi-join on ``employee_id`` with the half-open date interval as residual condition, so
    Spark plans a hash or sort-merge join rather than a nested loop. Every matching version is
    returned: gaps drop entries and overlaps repeat them. The result carries the entry's columns
    plus the version's `key` column and `version_columns`.
    """
    windows = version_windows(versions, key, *version_columns).withColumnRenamed("employee_id", "_v_employee_id")
    condition = (entries["employee_id"] == windows["_v_employee_id"]) & valid_on(
        entries[day], windows["from_date"], windows["to_date"]
    )
    return entries.join(windows, condition, how).drop("_v_employee_id", "from_date", "to_date")
