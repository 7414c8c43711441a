"""Monthly labor cost per branch: the exact and hourly profiles.

Both profiles add the *distinct salary values* of a branch-month, not one
salary per employee: the first grouping is by ``(year, month, branch_id,
salary)`` without the employee, so two people on the same pay count it once,
while all their hours count. This is how both profiles define the
figure, kept on purpose; ``salary_overlap_audit`` shows where it differs from paying each
employee once.

Hours are first summed per employee and month, before the roster join. The
join then sees one row per employee-month instead of one per punch, which
keeps a badge that carries a large share of all rows from skewing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcost.operators.frames import conform_columns

from shiftcost.functions.arith import ratio_or, ratio_or_null
from shiftcost.operators.dedup import dedup_keep_first, kept_punches
from shiftcost.operators.employees import latest_employee_version
from shiftcost.operators.shifts import exact_hours, hourly_hours

MONTH_KEY = ["year", "month", "branch_id"]


def employee_month_totals(shifts: DataFrame, value: str, keep_null_employee: bool) -> DataFrame:
    """Sum ``value`` per ``(employee_id, year, month)``; the sum is null when all values are."""
    rows = shifts if keep_null_employee else shifts.where(F.col("employee_id").isNotNull())
    return rows.groupBy("employee_id", "year", "month").agg(F.sum(value).alias(value))


def attach_roster(totals: DataFrame, employees: DataFrame, how: str) -> DataFrame:
    """Join employee-month totals to every roster row with the same id."""
    emp = conform_columns(employees, {"employe_id": "_eid"}, ["_eid", "branch_id", "salary"])
    return totals.join(emp, totals["employee_id"] == emp["_eid"], how).drop("_eid")


def hours_by_salary(rows: DataFrame, value: str = "shift_s", null_as_zero: bool = True) -> DataFrame:
    """Sum ``value`` per ``(year, month, branch_id, salary)`` into ``total``."""
    total = F.sum(value)
    if null_as_zero:
        total = F.coalesce(total, F.lit(0))
    return rows.groupBy(*MONTH_KEY, "salary").agg(total.alias("total"))


def branch_month_totals(by_salary: DataFrame) -> DataFrame:
    """Per ``(year, month, branch_id)``: summed totals and summed (distinct) salary values."""
    return by_salary.groupBy(*MONTH_KEY).agg(
        F.sum("total").alias("total"), F.sum("salary").alias("salary"))


def exact_report_from_totals(totals: DataFrame, employees: DataFrame) -> DataFrame:
    """The exact report from ``shift_s`` seconds per ``(employee_id, year, month)``.

    Rows with no roster match, or a roster row without branch or salary, are
    dropped. Hours are summed as integer seconds and divided once, so the
    result does not depend on summation order.
    """
    joined = attach_roster(totals, employees, "inner")
    joined = joined.where(F.col("branch_id").isNotNull() & F.col("salary").isNotNull())
    totals = branch_month_totals(hours_by_salary(joined, "shift_s", null_as_zero=True))
    hours = (F.col("total") / F.lit(3600.0)).cast("double")
    return totals.select(
        "year", "month", "branch_id",
        hours.alias("hours_diff"),
        F.col("salary").cast("bigint").alias("salary"),
        ratio_or(F.col("salary"), hours, 0.0).alias("salary_per_hour"))


def monthly_cost_exact(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Pay per hour worked per branch and month by exact elapsed time.

    Drop-one deduplication, punch repair, elapsed hours, inner roster join,
    then ``salary / hours_diff`` with 0.0 for a month without hours.
    """
    shifts = exact_hours(kept_punches(timesheets))
    return exact_report_from_totals(employee_month_totals(shifts, "shift_s", keep_null_employee=False), employees)


def monthly_cost_current_roster(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """The exact report joined only to each employee's latest HR version."""
    return monthly_cost_exact(timesheets, latest_employee_version(employees))


def hourly_report_from_shifts(shifts: DataFrame, employees: DataFrame) -> DataFrame:
    """The hourly report from repaired first-record rows carrying integer ``hours``.

    Unknown and null employees keep a null branch and salary and form their
    own group. A zero or null hours total gives a null ratio instead of the
    division by zero error.
    """
    totals = employee_month_totals(shifts, "hours", keep_null_employee=True)
    joined = attach_roster(totals, employees, "left")
    per_salary = hours_by_salary(joined, "hours", null_as_zero=False)
    totals = branch_month_totals(per_salary)
    return totals.select(
        "year", "month", "branch_id",
        ratio_or_null(F.col("salary"), F.col("total")).alias("salary_per_hour"))


def monthly_cost_hourly(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Pay per hour per branch and month by the SQL profile's rules.

    First record per employee-day, hours as clock-hour boundaries crossed,
    left roster join.
    """
    shifts = hourly_hours(dedup_keep_first(timesheets))
    return hourly_report_from_shifts(shifts, employees)


def exact_hours_by_salary(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Hours per ``(year, month, branch_id, salary)``: the first level of the exact report."""
    shifts = exact_hours(kept_punches(timesheets))
    totals = employee_month_totals(shifts, "shift_s", keep_null_employee=False)
    joined = (attach_roster(totals, employees, "inner")
              .where(F.col("branch_id").isNotNull() & F.col("salary").isNotNull()))
    return hours_by_salary(joined, "shift_s", null_as_zero=True).select(
        *MONTH_KEY, "salary", (F.col("total") / F.lit(3600.0)).alias("hours"))
