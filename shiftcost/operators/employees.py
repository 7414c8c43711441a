"""The HR roster: current versions, validation and the join to timesheets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcost.operators.frames import conform_columns


def latest_employee_version(employees: DataFrame) -> DataFrame:
    """One row per ``employe_id``: the version with the greatest ``updated_at``.

    Copies of a version are collapsed first; ``versions`` counts the distinct
    ``updated_at`` values. Both steps are plain aggregations, so Spark
    combines them on the map side before shuffling.
    """
    cols = employees.columns
    one_per_version = (employees.groupBy("employe_id", "updated_at")
                       .agg(F.first(F.struct(*cols)).alias("row")))
    latest = (one_per_version.groupBy("employe_id")
              .agg(F.max_by("row", "updated_at").alias("row"),
                   F.count(F.lit(1)).alias("versions")))
    return latest.select(*[F.col("row")[c].alias(c) for c in cols], "versions")


def employee_validation(employees: DataFrame, branches: DataFrame) -> DataFrame:
    """HR ids that distort cost figures: repeated rows, missing salary or branch, unknown branch."""
    known = branches.select(F.col("branch_id").alias("_known"))
    flagged = employees.join(known, employees["branch_id"] == known["_known"], "left")
    out = (flagged.groupBy("employe_id")
           .agg(F.count(F.lit(1)).alias("rows"),
                F.count_distinct("updated_at").alias("versions"),
                F.count_distinct("salary").alias("salaries"),
                F.max(F.col("salary").isNull()).alias("null_salary"),
                F.max(F.col("branch_id").isNull()).alias("null_branch"),
                F.max(F.col("branch_id").isNotNull() & F.col("_known").isNull()).alias("unknown_branch")))
    problem = (F.col("rows") > 1) | F.col("null_salary") | F.col("null_branch") | F.col("unknown_branch")
    return out.where(problem).select(
        "employe_id", "rows", "versions", "salaries", "null_salary", "null_branch", "unknown_branch")


def employees_without_shifts(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Current roster rows whose id never appears in any timesheet."""
    worked = timesheets.where(F.col("employee_id").isNotNull()).select("employee_id").distinct()
    latest = latest_employee_version(employees)
    return (latest.join(worked, latest["employe_id"] == worked["employee_id"], "left_anti")
            .select("employe_id", "branch_id", "salary", "hired_on"))


def join_employees(shifts: DataFrame, employees: DataFrame) -> DataFrame:
    """Left join of shift rows to every roster row with the same id.

    A null employee id never matches; an id listed in several roster rows
    yields one row per roster row; unmatched rows keep null branch and
    salary and ``matched`` false.
    """
    emp = conform_columns(employees, {"employe_id": "_eid"}, ["_eid", "branch_id", "salary"])
    joined = shifts.join(emp, shifts["employee_id"] == emp["_eid"], "left")
    return joined.select(
        "timesheet_id", "employee_id", "date", "year", "month", "hours",
        "branch_id", "salary", F.col("_eid").isNotNull().alias("matched"))
