"""Histories without gaps and overlaps: project versions from extracts, and repaired employee versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourglass.functions.validity import close_open_interval


def project_versions(extracts: DataFrame) -> DataFrame:
    """One version per project and distinct `updated_at`, valid until the next one.

    Extracts that repeat a project and time are copies. Those without a time are left out, and a
    missing budget is 0. A project has few extracts, so its versions are ordered in one window.
    """
    placed = extracts.where(F.col("updated_at").isNotNull()).dropDuplicates(["project_id", "updated_at"])
    later = F.lead("updated_at").over(Window.partitionBy("project_id").orderBy("updated_at"))
    return (
        placed.withColumn("later", later)
        .withColumn("budget_usd", F.coalesce("budget_usd", F.lit(0).cast("decimal(18,2)")))
        .select(
            *[name for name in extracts.columns if name != "updated_at"],
            F.col("updated_at").alias("valid_from"),
            close_open_interval(F.col("later")).alias("valid_to"),
            F.col("later").isNull().alias("is_current"),
        )
    )


def repaired_versions(versions: DataFrame) -> DataFrame:
    """Employee versions that each end where the next one starts, with what was delivered beside it.

    An employee's last version keeps its end, and versions without an end are the current ones. No
    version is dropped but copies of an `employee_version_id`. `delivered_valid_to` and
    `delivered_is_current` hold the values before the repair.
    """
    order = Window.partitionBy("employee_id").orderBy("valid_from", "employee_version_id")
    return (
        versions.dropDuplicates(["employee_version_id"])
        .withColumns({"delivered_valid_to": F.col("valid_to"), "delivered_is_current": F.col("is_current")})
        .withColumn("valid_to", F.coalesce(F.lead("valid_from").over(order), F.col("valid_to")))
        .withColumn("is_current", F.col("valid_to").isNull())
    )


def repair_changes(repaired: DataFrame) -> DataFrame:
    """Versions whose end or current flag the repair changed, with old and new values."""
    same = F.col("valid_to").eqNullSafe(F.col("delivered_valid_to")) & F.col("is_current").eqNullSafe(F.col("delivered_is_current"))
    return repaired.where(~same).select(
        "employee_id", "employee_version_id", "valid_from", "delivered_valid_to", "valid_to", "delivered_is_current", "is_current"
    )
