"""Declared schemas of the six source tables.

Every field is nullable so that checks can see bad rows; keys are tested, not enforced.
"""

from __future__ import annotations

from pyspark.sql import types as T

_LONG = T.LongType()
_INT = T.IntegerType()
_STR = T.StringType()
_DATE = T.DateType()
_TS = T.TimestampNTZType()
_BOOL = T.BooleanType()
HOURS = T.DecimalType(9, 2)
RATE = T.DecimalType(12, 2)
BUDGET = T.DecimalType(18, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Legacy snapshot sources.
PROJECTS = _struct(
    ("projectid", _LONG),
    ("projectcode", _STR),
    ("projectname", _STR),
    ("clientid", _LONG),
    ("pmuserid", _LONG),
    ("officeid", _LONG),
    ("budgetusd", BUDGET),
    ("status", _STR),
    ("closeddate", _DATE),
)

TIMESHEET_ENTRIES = _struct(
    ("projectid", _LONG),
    ("employeeid", _LONG),
    ("entrydate", _DATE),
    ("hours", HOURS),
    ("hourlyrate", RATE),
    ("isbillable", _INT),
    ("isapproved", _INT),
)

EMPLOYEES = _struct(
    ("employeeid", _LONG),
    ("employeename", _STR),
    ("department", _STR),
    ("role", _STR),
    ("teamcode", _STR),
    ("isactive", _INT),
)

# Star sources.
SRC_PROJECTS = _struct(
    ("project_id", _LONG),
    ("project_code", _STR),
    ("project_name", _STR),
    ("client_id", _LONG),
    ("project_manager_id", _LONG),
    ("office_id", _LONG),
    ("start_date", _DATE),
    ("planned_end_date", _DATE),
    ("actual_end_date", _DATE),
    ("budget_usd", BUDGET),
    ("status", _STR),
    ("updated_at", _TS),
)

SRC_EMPLOYEES = _struct(
    ("employee_version_id", _LONG),
    ("employee_id", _LONG),
    ("employee_code", _STR),
    ("full_name", _STR),
    ("email", _STR),
    ("department", _STR),
    ("role", _STR),
    ("team_code", _STR),
    ("hire_date", _DATE),
    ("termination_date", _DATE),
    ("valid_from", _TS),
    ("valid_to", _TS),
    ("is_current", _BOOL),
)

SRC_TIMESHEET_ENTRIES = _struct(
    ("entry_id", _STR),
    ("project_id", _LONG),
    ("employee_id", _LONG),
    ("entry_date", _DATE),
    ("hours", HOURS),
    ("is_billable", _BOOL),
    ("hourly_rate_usd", RATE),
    ("is_approved", _BOOL),
    ("approved_at", _TS),
    ("created_at", _TS),
)

SOURCES: dict[str, T.StructType] = {
    "projects": PROJECTS,
    "timesheet_entries": TIMESHEET_ENTRIES,
    "employees": EMPLOYEES,
    "src_projects": SRC_PROJECTS,
    "src_employees": SRC_EMPLOYEES,
    "src_timesheet_entries": SRC_TIMESHEET_ENTRIES,
}
