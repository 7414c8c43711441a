"""When people worked: overlapping records, staff by the hour, hours of running weeks.

Shifts are spans of seconds. Records of one badge are first combined by start or
by day, so that a badge many people share never becomes one task's load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftcost.functions.arith import punch_instant
from shiftcost.operators.audits import daily_hours_by_employee
from shiftcost.operators.dedup import kept_punches
from shiftcost.operators.employees import latest_employee_version
from shiftcost.operators.shifts import DAY, exact_hours

EPOCH = dt.date(1970, 1, 1)


def merge_overlapping(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Join spans of one key that share more than an instant, directly or through others.

    ``spans`` has ``keys``, ``start_s``, ``end_s`` (after the start), ``records`` and
    ``counted_seconds``; the last two are added up. One pass in order of
    start: a span opens a new block if it begins at or after all earlier ends.
    """
    so_far = Window.partitionBy(*keys).orderBy("start_s", "end_s").rowsBetween(Window.unboundedPreceding, -1)
    running = Window.partitionBy(*keys).orderBy("start_s", "end_s").rowsBetween(Window.unboundedPreceding, 0)
    opens = F.coalesce(F.col("start_s") >= F.max("end_s").over(so_far), F.lit(True))
    return (spans.withColumn("_opens", opens.cast("int")).withColumn("_block", F.sum("_opens").over(running))
            .groupBy(*keys, "_block")
            .agg(F.min("start_s").alias("start_s"), F.max("end_s").alias("end_s"), F.sum("records").alias("records"),
                 F.sum("counted_seconds").alias("counted_seconds"))
            .drop("_block"))


def overlapping_shifts(ts: DataFrame) -> DataFrame:
    """Blocks of two or more overlapping records of one employee, and the time counted more than once in each.

    Spans that start in the same second overlap, so they are added up first. A day's
    spans are merged next and the days' blocks last: however many records a badge has, a task
    sees at most one row per second of a day, or the blocks that are left of its days.
    """
    shifts = exact_hours(kept_punches(ts)).where(F.col("employee_id").isNotNull() & (F.col("shift_s") > 0))
    midnight = F.datediff("date", F.lit(EPOCH)).cast("bigint") * DAY
    starts = (shifts.select("employee_id", "date", (midnight + F.col("checkin_s")).alias("start_s"),
                            (midnight + F.col("checkout_s")).alias("end_s"), "shift_s")
              .groupBy("employee_id", "date", "start_s")
              .agg(F.max("end_s").alias("end_s"), F.count(F.lit(1)).alias("records"), F.sum("shift_s").alias("counted_seconds")))
    days = merge_overlapping(starts, ["employee_id", "date"])
    blocks = merge_overlapping(days, ["employee_id"]).where(F.col("records") > 1)
    covered = F.col("end_s") - F.col("start_s")
    return blocks.select(
        "employee_id", punch_instant(F.lit(EPOCH), F.col("start_s")).alias("block_start"),
        punch_instant(F.lit(EPOCH), F.col("end_s")).alias("block_end"), "records", "counted_seconds",
        covered.alias("covered_seconds"), (F.col("counted_seconds") - covered).alias("excess_seconds"))


def hourly_staffing(ts: DataFrame, employees: DataFrame) -> DataFrame:
    """Hours worked and people at work in each branch, for every clock hour of every day with any work.

    Each employee's shifts are summed into the 24 hours of a calendar day first, a row
    per employee and day, and these rows into the 24 hours of a branch's day; only then does each hour
    become a row. Time after midnight belongs to the next day. Unknown employees and those without a branch share the null branch.
    """
    shifts = exact_hours(kept_punches(ts)).where(F.col("shift_s") > 0)
    parts = shifts.select("employee_id", F.explode(F.array(*[
        F.struct(F.date_add("date", d).alias("day"), F.greatest(F.col("checkin_s") - d * DAY, F.lit(0)).alias("start_s"),
                 F.least(F.col("checkout_s") - d * DAY, F.lit(DAY)).alias("end_s")) for d in (0, 1)])).alias("part"))
    parts = parts.select("employee_id", "part.*").where(F.col("end_s") > F.col("start_s"))

    def within(hour: int):
        return F.greatest(F.least("end_s", F.lit(3600 * (hour + 1))) - F.greatest("start_s", F.lit(3600 * hour)), F.lit(0))

    days = parts.groupBy("employee_id", "day").agg(*[F.sum(within(h)).alias(f"hour_{h}") for h in range(24)])
    homes = latest_employee_version(employees).select(F.col("employe_id").alias("_eid"), "branch_id")
    branches = (days.join(homes, days["employee_id"] == homes["_eid"], "left").groupBy("branch_id", "day")
                .agg(*[F.count(F.when(F.col(f"hour_{h}") > 0, F.col("employee_id"))).alias(f"employees_{h}") for h in range(24)],
                     *[F.sum(f"hour_{h}").alias(f"seconds_{h}") for h in range(24)]))
    hours = branches.select("branch_id", "day", F.posexplode(F.array(*[
        F.struct(F.col(f"employees_{h}").alias("employees"), F.col(f"seconds_{h}").alias("seconds")) for h in range(24)])).alias("hour", "staff"))
    return hours.where(F.col("staff.seconds") > 0).select(
        "branch_id", "day", "hour", "staff.employees", (F.col("staff.seconds") / F.lit(3600.0)).alias("staffed_hours"))


def rolling_week_hours(ts: DataFrame) -> DataFrame:
    """Hours of each employee's day and of the seven days that end with it.

    Days are summed before weeks, so a window holds one row per calendar day.
    """
    days = daily_hours_by_employee(ts).withColumn("_day", F.datediff("date", F.lit(EPOCH)))
    week = Window.partitionBy("employee_id").orderBy("_day").rangeBetween(-6, Window.currentRow)
    return days.select("employee_id", "date", F.col("hours").alias("day_hours"), F.sum("hours").over(week).alias("week_hours"),
                       F.count(F.lit(1)).over(week).cast("int").alias("week_days"))
