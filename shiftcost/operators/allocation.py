"""True labor cost: every salary paid once, spread over the hours it bought.

Unlike the monthly report, which adds the distinct salary values of a branch,
these jobs pay each employee once a month and follow HR history: a shift costs
what its employee earned on that day and belongs to the branch they then
worked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftcost.operators.costs import MONTH_KEY
from shiftcost.operators.dedup import kept_punches
from shiftcost.operators.shifts import exact_hours, with_year_month

ALWAYS, FOREVER = "0001-01-01", "9999-12-31"


def employee_validity(employees: DataFrame) -> DataFrame:
    """(employee_id, branch_id, salary, from_day, until_day): which HR version counts on which days.

    A version counts from the day it was written, the earliest one from ever,
    until the day of the next. Of several versions written on one day the last counts.
    """
    per_day = (employees.groupBy("employe_id", F.to_date("updated_at").alias("day"))
               .agg(F.max_by(F.struct("branch_id", "salary"), "updated_at").alias("version")))
    history = Window.partitionBy("employe_id").orderBy("day")
    return per_day.select(
        F.col("employe_id").alias("employee_id"), "version.branch_id", "version.salary",
        F.when(F.lag("day").over(history).isNull(), F.lit(ALWAYS).cast("date")).otherwise(F.col("day")).alias("from_day"),
        F.coalesce(F.lead("day").over(history), F.lit(FOREVER).cast("date")).alias("until_day"))


def employee_branch_costs(ts: DataFrame, employees: DataFrame) -> DataFrame:
    """Seconds, paid seconds and cost per employee, month and branch, by the exact profile's hours.

    Seconds are summed per employee and day before they meet the HR versions, so a
    badge that many people share is no larger than any other. A month's salary
    is divided by the employee's seconds of that month in all branches; it costs nothing
    where there are none. Paid seconds are those of days with a known salary.
    """
    days = (exact_hours(kept_punches(ts)).where(F.col("employee_id").isNotNull())
            .groupBy("employee_id", "date").agg(F.coalesce(F.sum("shift_s"), F.lit(0)).alias("seconds")))
    valid = employee_validity(employees)
    on = ((days["employee_id"] == valid["employee_id"]) & (days["date"] >= valid["from_day"])
          & (days["date"] < valid["until_day"]))
    levels = (with_year_month(days.join(valid, on).drop(valid["employee_id"]))
              .groupBy("employee_id", "year", "month", "branch_id", "salary").agg(F.sum("seconds").alias("seconds")))
    whole_month = F.sum("seconds").over(Window.partitionBy("employee_id", "year", "month"))
    paid = F.when(F.col("salary").isNotNull(), F.col("seconds")).otherwise(F.lit(0))
    cost = F.when(F.col("month_seconds") > 0, F.col("salary") * (F.col("seconds") / F.col("month_seconds")))
    return (levels.withColumn("month_seconds", whole_month)
            .groupBy("employee_id", *MONTH_KEY)
            .agg(F.sum("seconds").alias("seconds"), F.sum(paid).alias("paid_seconds"),
                 F.coalesce(F.sum(cost), F.lit(0.0)).alias("cost")))


def payroll_cost_allocation(ts: DataFrame, employees: DataFrame) -> DataFrame:
    """Employees, hours, cost and cost per paid hour of every branch and month, a missing branch included.

    An employee who earns one salary all month and has worked adds exactly that
    salary, whatever colleagues earn.
    """
    totals = employee_branch_costs(ts, employees).groupBy(*MONTH_KEY).agg(
        F.count(F.lit(1)).alias("employees"), F.sum("seconds").alias("seconds"),
        F.sum("paid_seconds").alias("paid_seconds"), F.sum("cost").alias("cost"))
    hours, paid_hours = F.col("seconds") / F.lit(3600.0), F.col("paid_seconds") / F.lit(3600.0)
    return totals.select(
        *MONTH_KEY, "employees", hours.alias("hours"), paid_hours.alias("paid_hours"), "cost",
        F.when(F.col("paid_seconds") > 0, F.col("cost") / paid_hours).alias("cost_per_hour"))


def cost_change_drivers(ts: DataFrame, employees: DataFrame) -> DataFrame:
    """Why each branch's cost per paid hour changed from one month to the next.

    Stayers were paid in the branch in both months. Leaving colleagues, the stayers'
    pay, the stayers' hours and joining colleagues each move the ratio a
    step; the four steps add up to its whole change. Without stayers they are null.
    """
    at = F.col("year") * 12 + F.col("month")
    paid = (employee_branch_costs(ts, employees)
            .where(F.col("branch_id").isNotNull() & (F.col("paid_seconds") > 0))
            .select("employee_id", *MONTH_KEY, at.alias("at"), "cost", (F.col("paid_seconds") / F.lit(3600.0)).alias("hours")))
    own = Window.partitionBy("employee_id", "branch_id").orderBy("at")
    before = F.lag(F.struct("at", "cost", "hours")).over(own)
    stayed = F.col("before.at") == F.col("at") - 1
    months = paid.withColumn("before", before).groupBy(*MONTH_KEY, "at").agg(
        (F.sum("cost") / F.sum("hours")).alias("ratio"),
        *[F.sum(F.when(stayed, F.col(column))).alias(name) for name, column in
          [("c", "cost"), ("h", "hours"), ("c0", "before.cost"), ("h0", "before.hours")]])
    previous = F.lag(F.struct("at", "ratio")).over(Window.partitionBy("branch_id").orderBy("at"))
    effects = {
        "leavers_effect": F.col("c0") / F.col("h0") - F.col("prev_ratio"),
        "pay_effect": (F.col("c") - F.col("c0")) / F.col("h0"),
        "hours_effect": F.col("c") / F.col("h") - F.col("c") / F.col("h0"),
        "joiners_effect": F.col("ratio") - F.col("c") / F.col("h"),
    }
    return (months.withColumn("previous", previous).where(F.col("previous.at") == F.col("at") - 1)
            .withColumn("prev_ratio", F.col("previous.ratio"))
            .select(*MONTH_KEY, "prev_ratio", "ratio", *[F.round(effect, 4).alias(name) for name, effect in effects.items()]))
