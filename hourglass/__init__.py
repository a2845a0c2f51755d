"""Timesheet and project-profitability analytics on Spark.

Two pipelines turn raw project, employee and timesheet extracts into reporting tables:

* the monthly *snapshot* (`operators.snapshot`): approved hours, revenue and a twelfth of the
  budget per in-scope project and employee for one ``YYYYMM`` month, loaded into an
  accumulating table one month at a time;
* the *star* (`operators.star`): five dimensions and a fact per project x employee version x
  month that attributes every hour to the role its employee held on the day of work.

`operators.checks` and `operators.quality` run the data checks as distributed queries, and
`operators.reports` builds dashboard aggregates on top of the facts. `plans` holds the query
entry points and the publishing jobs, `plans.incremental` keeps the entry table and the star
fact current batch by batch, and `streaming` does the same continuously. Everything is a
DataFrame transformation; only `sources.tables` and `sources.sinks` touch storage.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
