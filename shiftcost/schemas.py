"""Declared schemas of the input tables and of the reports.

Inputs are read with these schemas and nothing is inferred. Punch times stay
text on input: a time of day cannot hold the 32:00 an overnight checkout
becomes, and parsing is the job of ``functions.clock``.
"""

from pyspark.sql import types as T

TIMESHEETS = T.StructType([
    T.StructField("timesheet_id", T.LongType()),
    T.StructField("employee_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("checkin", T.StringType()),
    T.StructField("checkout", T.StringType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
    T.StructField("note", T.StringType()),
])

EMPLOYEES = T.StructType([
    T.StructField("employe_id", T.LongType()),
    T.StructField("branch_id", T.LongType()),
    T.StructField("salary", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("position", T.StringType()),
    T.StructField("hired_on", T.DateType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

BRANCHES = T.StructType([
    T.StructField("branch_id", T.LongType()),
    T.StructField("branch_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("opened_on", T.DateType()),
])

# The exact report, its staging copy and the main table share this schema.
REPORT = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("branch_id", T.LongType()),
    T.StructField("hours_diff", T.DoubleType()),
    T.StructField("salary", T.LongType()),
    T.StructField("salary_per_hour", T.DoubleType()),
])

HOURLY_REPORT = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("branch_id", T.LongType()),
    T.StructField("salary_per_hour", T.DoubleType()),
])

TIMESHEET_EXPORTS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Typed record read from a daily CSV export file.
EXPORT_RECORD = T.StructType([
    T.StructField("timesheet_id", T.LongType()),
    T.StructField("employee_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("checkin", T.StringType()),
    T.StructField("checkout", T.StringType()),
])

TABLES = {
    "timesheets": TIMESHEETS,
    "employees": EMPLOYEES,
    "branches": BRANCHES,
    "branch_month_costs": REPORT,
    "timesheet_exports": TIMESHEET_EXPORTS,
}

REPORT_KEY = ["year", "month", "branch_id"]
REPORT_COLUMNS = [f.name for f in REPORT.fields]
TIMESHEET_COLUMNS = [f.name for f in TIMESHEETS.fields]
