"""Views over the exact report: roll-ups, month-over-month change, top branches, restated months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftcost.functions.arith import ratio_or
from shiftcost.functions.clock import with_read_seconds
from shiftcost.operators.costs import MONTH_KEY, exact_report_from_totals
from shiftcost.operators.dedup import PUNCH_COLUMNS, with_victims
from shiftcost.operators.shifts import exact_hours
from shiftcost.session import materialise


def cost_rollup(report: DataFrame, branches: DataFrame) -> DataFrame:
    """The report rolled up to branch-year, region-year and year in one pass.

    One grouping-sets aggregation (a single ``Expand`` over the report)
    produces all four grains; a null region is its own group.
    """
    regions = branches.select("branch_id", "region")
    rows = report.join(regions, "branch_id", "left")
    agg = rows.groupingSets(
        [["year", "month", "branch_id"], ["year", "branch_id"], ["year", "region"], ["year"]],
        "year", "month", "branch_id", "region",
    ).agg(F.sum("hours_diff").alias("hours_diff"), F.sum("salary").cast("bigint").alias("salary"),
          F.grouping_id("year", "month", "branch_id", "region").alias("_gid"))
    # grouping_id bits, high to low: year, month, branch_id, region (1 = rolled up).
    grain = (F.when(F.col("_gid") == 0b0001, F.lit("branch_month"))
             .when(F.col("_gid") == 0b0101, F.lit("branch_year"))
             .when(F.col("_gid") == 0b0110, F.lit("region_year"))
             .otherwise(F.lit("year")))
    return agg.select(
        grain.alias("grain"), "year", "month", "branch_id", "region", "hours_diff", "salary",
        ratio_or(F.col("salary"), F.col("hours_diff"), 0.0).alias("salary_per_hour"))


def branch_cost_trend(report: DataFrame) -> DataFrame:
    """Each report row with the same branch's ratio in the calendar month before."""
    idx = F.col("year") * 12 + F.col("month") - 1
    cur = report.select("year", "month", "branch_id", "salary_per_hour", idx.alias("_idx"))
    prev = report.select("branch_id", (idx + 1).alias("_idx"), F.col("salary_per_hour").alias("prev_ratio"))
    j = cur.join(prev, ["branch_id", "_idx"], "left")
    change = F.col("salary_per_hour") - F.col("prev_ratio")
    return j.select("year", "month", "branch_id", "salary_per_hour", "prev_ratio", change.alias("change"),
                    F.when(F.col("prev_ratio") != 0, change / F.col("prev_ratio")).alias("pct_change"))


def top_branches_by_cost_per_hour(report: DataFrame, k: int = 3) -> DataFrame:
    """Per month, the ``k`` branches with the highest pay per hour (ties: smaller branch first)."""
    w = Window.partitionBy("year", "month").orderBy(F.desc("salary_per_hour"), F.asc("branch_id"))
    return (report.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("year", "month", "rank", "branch_id", "salary_per_hour", "hours_diff"))


def arrived_by_close(close_day: int = 5) -> Column:
    """Whether a timesheet had arrived when its work date's month was closed.

    A month closes at 00:00 on day ``close_day`` of the next month.
    """
    close = F.date_add(F.add_months(F.trunc("date", "month"), 1), close_day - 1)
    return F.coalesce(F.col("recorded_at") < close.cast("timestamp_ntz"), F.lit(False))


def known_at_close(ts: DataFrame, close_day: int = 5) -> DataFrame:
    """The timesheets that had arrived when their work date's month was closed."""
    return ts.where(arrived_by_close(close_day))


def month_close_restatement(ts: DataFrame, employees: DataFrame, close_day: int = 5) -> DataFrame:
    """The exact report beside what it said when each month closed.

    Duplicates are sought among all timesheets and among those known at the close, in one pass over the
    punches. The seconds per employee and month of both sides are stored once and feed both reports.
    """
    punches = with_read_seconds(ts.select(*PUNCH_COLUMNS, arrived_by_close(close_day).alias("_known")))
    shifts = exact_hours(with_victims(punches, _final_victim=F.lit(True), _closed_victim=F.col("_known")))
    kept = {"final": ~F.col("_final_victim"), "closed": F.col("_known") & ~F.col("_closed_victim")}
    months = materialise(shifts.where(F.col("employee_id").isNotNull()).groupBy("employee_id", "year", "month").agg(
        *[F.sum(F.when(rows, F.col("shift_s"))).alias(side) for side, rows in kept.items()],
        F.count_if(kept["closed"]).alias("closed_rows")), "month_close")
    totals = {"final": months, "closed": months.where(F.col("closed_rows") > 0)}
    final, closed = (exact_report_from_totals(rows.select("employee_id", "year", "month", F.col(side).alias("shift_s")), employees)
                     for side, rows in totals.items())
    return restated_months(closed, final)


def restated_months(closed: DataFrame, final: DataFrame) -> DataFrame:
    """Every row of the report as it is now beside the same key as it stood at the month's close.

    ``restated`` is true where the key is new since then, or its hours (to the
    second) or salary have changed; hours can also have shrunk.
    """
    names = {"hours": "hours_diff", "salary": "salary", "ratio": "salary_per_hour"}
    sides = [report.select(*MONTH_KEY, *[F.col(column).alias(f"{side}_{name}") for name, column in names.items()])
             for side, report in (("closed", closed), ("final", final))]
    seconds = lambda side: F.round(F.col(f"{side}_hours") * 3600)
    same = (seconds("closed") == seconds("final")) & (F.col("closed_salary") == F.col("final_salary"))
    return (sides[1].join(sides[0], MONTH_KEY, "left")
            .select(*MONTH_KEY, *[f"{side}_{name}" for name in names for side in ("closed", "final")],
                    (~F.coalesce(same, F.lit(False))).alias("restated")))
