"""Learned alternatives to fixed rules: checkout fills, cost forecasts, anomaly scores.

All statistics are aggregations Spark computes in parallel (medians as
quantile summaries, least-squares trends from sums), so fitting scales with
the data instead of running on one machine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftcost.functions.clock import MISSING, VALID
from shiftcost.operators.dedup import kept_punches
from shiftcost.operators.employees import latest_employee_version
from shiftcost.operators.shifts import DEFAULT_RULES, exact_hours
from shiftcost.session import materialise

NOON = DEFAULT_RULES.checkin_noon


def complete_shifts(ts: DataFrame) -> DataFrame:
    """Kept exact-profile rows whose two punches were both recorded and readable."""
    rep = exact_hours(kept_punches(ts))
    return rep.where((F.col("checkin_state") == VALID) & (F.col("checkout_state") == VALID)
                     & F.col("employee_id").isNotNull())


PRIOR_SHIFTS = 5  # how many shifts of an employee's own weigh as much as the branch's habit


def fit_shift_ends(complete: DataFrame, roster: DataFrame, accuracy: int = 10000) -> tuple[DataFrame, DataFrame]:
    """Usual shift ends per employee and per branch, by checkin half-day (at or before noon, after noon).

    Ends are medians in seconds from the work date's midnight. Returns
    ``(employee_id, late_start, own_end_s, samples)`` and ``(branch_id,
    late_start, branch_end_s)``. A branch's end is the median over its employees'
    ends weighted by their shifts, so that a hot badge is summed up first.
    """
    own = materialise(complete.withColumn("late_start", F.col("checkin_s") > NOON)
                      .groupBy("employee_id", "late_start")
                      .agg(F.percentile_approx("checkout_s", 0.5, accuracy).alias("own_end_s"),
                           F.count(F.lit(1)).alias("samples")), "shift_ends")
    branch = (own.join(roster, "employee_id").where(F.col("branch_id").isNotNull()).groupBy("branch_id", "late_start")
              .agg(F.expr("percentile(own_end_s, 0.5, samples)").alias("branch_end_s")))
    return own, materialise(branch, "shift_ends")


def apply_checkout_model(rows: DataFrame, model: tuple[DataFrame, DataFrame], roster: DataFrame) -> DataFrame:
    """Predicted checkout for rows with a valid checkin: the employee's usual shift end, drawn to the branch's.

    The fewer complete shifts an employee has, the more the branch's end
    counts, and the fixed fill time where the branch is unknown; it never
    switches from one to the other. An end before the checkin is moved to the
    next day. Adds ``rule_checkout_s``, ``model_checkout_s``, ``model_source`` and ``samples``.
    """
    own, branch = model
    late = F.col("checkin_read_s") > NOON
    rule = F.when(late, F.lit(DEFAULT_RULES.checkout_late)).otherwise(F.lit(DEFAULT_RULES.checkout_early))
    habits = (roster.withColumn("late_start", F.explode(F.array(F.lit(False), F.lit(True))))
              .join(branch, ["branch_id", "late_start"], "left").join(own, ["employee_id", "late_start"], "full"))
    habits = materialise(habits.select(F.col("employee_id").alias("_e"), F.col("late_start").alias("_late"),
                                       "branch_end_s", "own_end_s", "samples"), "shift_ends")
    j = rows.withColumn("_l", late).join(
        habits, (F.col("employee_id") == F.col("_e")) & (F.col("_l") == F.col("_late")), "left")
    n = F.coalesce("samples", F.lit(0))
    usual = F.coalesce("branch_end_s", rule)
    end = (n * F.coalesce("own_end_s", F.lit(0)) + PRIOR_SHIFTS * usual) / (n + PRIOR_SHIFTS)
    end = end + F.when(end < F.col("checkin_read_s"), F.lit(86400)).otherwise(F.lit(0))
    return j.withColumns({
        "rule_checkout_s": rule.cast("bigint"),
        "model_checkout_s": F.round(end).cast("bigint"),
        "model_source": F.when(n > 0, F.lit("employee")).when(F.col("branch_end_s").isNotNull(), F.lit("branch"))
                         .otherwise(F.lit("rule")),
        "samples": n.cast("bigint"),
    }).drop("_e", "_late", "_l", "branch_end_s", "own_end_s")


def branch_of_employee(employees: DataFrame) -> DataFrame:
    return latest_employee_version(employees).select(F.col("employe_id").alias("employee_id"), "branch_id")


def checkout_imputation_model(ts: DataFrame, employees: DataFrame) -> DataFrame:
    """Learned checkouts for every kept record with a missing checkout and a valid checkin.

    The repaired rows feed both the fit and the predictions, so their narrow
    columns are stored once.
    """
    rep = materialise(exact_hours(kept_punches(ts)).select(
        "timesheet_id", "employee_id", "date", "checkin_state", "checkout_state", "checkin_read_s",
        "checkin_s", "checkout_s"), "checkout_model")
    complete = rep.where((F.col("checkin_state") == VALID) & (F.col("checkout_state") == VALID)
                         & F.col("employee_id").isNotNull())
    roster = materialise(branch_of_employee(employees), "checkout_model")
    open_rows = rep.where((F.col("checkout_state") == MISSING) & (F.col("checkin_state") == VALID))
    out = apply_checkout_model(open_rows, fit_shift_ends(complete, roster), roster)
    return out.select(
        "timesheet_id", "employee_id", "date", F.col("checkin_read_s").alias("checkin_s"),
        "rule_checkout_s", "model_checkout_s", "model_source", "samples",
        ((F.col("rule_checkout_s") - F.col("checkin_read_s")) / F.lit(3600.0)).alias("rule_hours"),
        ((F.col("model_checkout_s") - F.col("checkin_read_s")) / F.lit(3600.0)).alias("model_hours"))


def punch_fill_model_evaluation(ts: DataFrame, employees: DataFrame, split_day: dt.date) -> DataFrame:
    """How far fixed and learned checkout fills miss the true checkout, in hours, per branch.

    The model learns from complete shifts before ``split_day`` and fills the
    later ones as if their checkout were missing. Employees it has never seen count too.
    Errors are summed per employee before they meet the branches; unknown employees and those
    without a branch share the null branch.
    """
    both = (F.col("checkin_state") == VALID) & (F.col("checkout_state") == VALID)
    complete = materialise(exact_hours(kept_punches(ts)).where(both).select(
        "employee_id", "date", "checkin_read_s", "checkin_s", "checkout_s"), "fill_evaluation")
    roster = materialise(branch_of_employee(employees), "fill_evaluation")
    known = complete.where((F.col("date") < F.lit(split_day)) & F.col("employee_id").isNotNull())
    tested = complete.where(F.col("date") >= F.lit(split_day))
    filled = apply_checkout_model(tested, fit_shift_ends(known, roster), roster)
    missed = lambda fill: F.sum(F.abs(F.col(fill) - F.col("checkout_s")))
    per_employee = filled.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("shifts"), missed("rule_checkout_s").alias("fixed"), missed("model_checkout_s").alias("learned"))
    mean = lambda total: F.sum(total) / F.sum("shifts") / F.lit(3600.0)
    return per_employee.join(roster, "employee_id", "left").groupBy("branch_id").agg(
        F.sum("shifts").alias("shifts"), mean("fixed").alias("fixed_error"), mean("learned").alias("learned_error"))


def branch_cost_forecast(report: DataFrame, fade: float = 0.8) -> DataFrame:
    """Next month's hours and pay per hour per branch from a linear trend.

    Fits ``y = a + b * t`` by weighted least squares over all report months of a
    branch and evaluates it one month after its latest. Each month weighs
    ``fade`` times the next one. One month of history gives a flat forecast. The
    fit is closed-form from sums per branch, with t counted from the latest month.
    """
    month = F.col("year") * 12 + F.col("month") - 1
    rows = report.withColumn("_month", month).withColumn("_last", F.max("_month").over(Window.partitionBy("branch_id")))
    rows = rows.withColumn("t", (F.col("_month") - F.col("_last")).cast("double")).withColumn("w", F.pow(F.lit(fade), -F.col("t")))

    def fit(y: str):
        return [F.sum(F.col("w") * F.col(y)).alias(f"sy_{y}"), F.sum(F.col("w") * F.col("t") * F.col(y)).alias(f"sty_{y}")]

    sums = rows.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("months"), F.sum("w").alias("n"), F.sum(F.col("w") * F.col("t")).alias("st"),
        F.sum(F.col("w") * F.col("t") * F.col("t")).alias("stt"),
        F.max("_month").alias("last_month"), *fit("hours_diff"), *fit("salary_per_hour"))
    nxt = F.col("last_month") + 1
    den = F.col("n") * F.col("stt") - F.col("st") * F.col("st")

    def predict(y: str):
        slope = F.when(F.col("months") > 1, (F.col("n") * F.col(f"sty_{y}") - F.col("st") * F.col(f"sy_{y}")) / den
                       ).otherwise(F.lit(0.0))
        intercept = (F.col(f"sy_{y}") - slope * F.col("st")) / F.col("n")
        return intercept + slope

    return sums.select(
        "branch_id",
        F.floor(nxt / 12).cast("int").alias("year"),
        (F.pmod(nxt, F.lit(12)) + 1).cast("int").alias("month"),
        F.col("months").cast("int").alias("history_months"),
        F.greatest(predict("hours_diff"), F.lit(0.0)).alias("hours_forecast"),
        predict("salary_per_hour").alias("salary_per_hour_forecast"))


MAD_SCALE = 1.4826  # makes the median absolute deviation comparable to a standard deviation


def _robust_norm(lengths: DataFrame, key: str, prefix: str) -> DataFrame:
    """Median and median absolute deviation of shift hours per ``key``, from one count per ``key`` and shift length.

    A group has at most as many lengths as two days have seconds, however many shifts it has,
    so the counts are shuffled once, by ``key``, for both figures.
    """
    lengths = lengths.select(key, "shift_s", "shifts").repartition(key)
    median = lengths.groupBy(key).agg(F.expr("percentile(shift_s, 0.5, shifts)").alias("_median"))
    return (lengths.join(median, key).withColumn("_off", F.abs(F.col("shift_s") - F.col("_median")))
            .groupBy(key).agg((F.first("_median") / 3600).alias(f"{prefix}_median"),
                              (F.expr("percentile(_off, 0.5, shifts)") / 3600).alias(f"{prefix}_mad")))


def anomalous_shift_scoring(ts: DataFrame, employees: DataFrame) -> DataFrame:
    """Score each repaired shift by how far its hours sit from its employee's and branch's norm.

    Robust z-scores: distance from the median in units of the scaled median
    absolute deviation (a deviation floor of six minutes keeps constant
    schedules from dividing by zero). ``score`` is the larger of the two. A shift
    whose employee has no known branch is scored by the employee alone, and one
    without an employee id has no score.

    Shifts are stored once and counted by employee and length; the norms come
    from these counts and meet the shifts in one join, as a row per employee.
    """
    shifts = materialise(exact_hours(kept_punches(ts)).where(F.col("shift_s").isNotNull())
                         .select("timesheet_id", "employee_id", "date", "shift_s", "hours"), "shift_norms")
    lengths = materialise(shifts.where(F.col("employee_id").isNotNull()).groupBy("employee_id", "shift_s")
                          .agg(F.count(F.lit(1)).alias("shifts"))
                          .join(branch_of_employee(employees), "employee_id", "left"), "shift_norms")
    staff = lengths.select("employee_id", "branch_id").distinct()
    in_branches = lengths.where(F.col("branch_id").isNotNull()).groupBy("branch_id", "shift_s").agg(F.sum("shifts").alias("shifts"))
    norms = materialise(staff.join(_robust_norm(lengths, "employee_id", "employee"), "employee_id")
                        .join(_robust_norm(in_branches, "branch_id", "branch"), "branch_id", "left"), "shift_norms")

    def distance(prefix: str) -> Column:
        return F.abs(F.col("hours") - F.col(f"{prefix}_median")) / F.greatest(F.col(f"{prefix}_mad") * MAD_SCALE, F.lit(0.1))

    return (shifts.join(norms, "employee_id", "left")
            .select("timesheet_id", "employee_id", "branch_id", "date", "hours", "employee_median", "branch_median",
                    distance("employee").alias("employee_z"), distance("branch").alias("branch_z"))
            .withColumn("score", F.greatest("employee_z", "branch_z")))
