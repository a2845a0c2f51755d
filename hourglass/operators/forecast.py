"""Revenue forecast per client from the timesheet history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.functions.months import shift_months
from hourglass.operators.cutover import latest_deliveries
from hourglass.operators.dashboard import latest_project_labels

HORIZON_MONTHS = 6
HISTORY_MONTHS = 6


def client_revenue_forecast(entries: DataFrame, projects: DataFrame, start: dt.date) -> DataFrame:
    """Billable revenue of every client for the six months from `start`, the first day of a month.

    Each month's forecast is the client's mean monthly revenue over HISTORY_MONTHS months, as known
    before `start`. The month just before `start` is left out, because many of its entries are still
    to come. Clients without revenue in that time are forecast to have none.
    """
    if start.day != 1:
        raise ValueError(f"expected the first day of a month, got {start}")
    first, past = shift_months(start, -HISTORY_MONTHS - 1), shift_months(start, -1)
    known = latest_deliveries(
        entries.where(F.col("created_at") < F.lit(start).cast("timestamp_ntz")),
        *("project_id", "entry_date", "is_approved", "is_billable"),
        (F.col("hours") * F.col("hourly_rate_usd")).alias("revenue"),
    )
    recent = known.where(F.col("is_approved") & F.col("is_billable") & (F.col("entry_date") >= first) & (F.col("entry_date") < past))
    revenue = recent.groupBy("project_id").agg(F.sum("revenue").alias("revenue"))
    clients = latest_project_labels(projects).where("client_id IS NOT NULL").join(revenue, "project_id", "left").groupBy("client_id")
    monthly = F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)) / HISTORY_MONTHS
    months = F.explode(F.array(*(F.lit(shift_months(start, i)) for i in range(HORIZON_MONTHS))))
    return clients.agg(monthly.alias("forecast_revenue_usd")).select("client_id", months.alias("report_month"), "forecast_revenue_usd")
