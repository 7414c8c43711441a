"""Data-quality audits and payroll checks over timesheets, roster and the main table.

They expose what a cost run would otherwise only log or silently lose: unreadable
punches, filled-in punches, unknown employees, late arrivals, repeated report
keys and drift between the stored report and a fresh one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcost.functions.clock import MISSING, UNREADABLE
from shiftcost.operators.costs import MONTH_KEY, attach_roster, exact_report_from_totals
from shiftcost.operators.dedup import kept_punches
from shiftcost.operators.employees import latest_employee_version
from shiftcost.operators.frames import attach_scalars, combine_one_row
from shiftcost.operators.shifts import exact_hours, with_punch_states, with_year_month
from shiftcost.session import materialise


def as_datetime(value) -> dt.datetime:
    """Accept a datetime, a date or an ISO string for a run parameter."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def recent_rows(ts: DataFrame, as_of, days: int = 1) -> DataFrame:
    """Rows whose work date, taken as midnight, is strictly after ``as_of - days``.

    With ``days = 1`` that is every date on or after ``as_of``'s calendar date,
    whatever its time of day, so yesterday is excluded and later dates stay.
    The cut is a plain date comparison, which Parquet receives as a pushed
    filter.
    """
    cutoff = (as_datetime(as_of) - dt.timedelta(days=days)).date()
    return ts.where(F.col("date") > F.lit(cutoff))


def punch_validation(ts: DataFrame) -> DataFrame:
    """Rows with an unreadable punch, and which punch is at fault."""
    st = with_punch_states(ts)
    ci_bad = F.col("checkin_state") == UNREADABLE
    co_bad = F.col("checkout_state") == UNREADABLE
    return st.where(ci_bad | co_bad).select(
        "timesheet_id", "employee_id", "date", "checkin", "checkout", "checkin_state", "checkout_state",
        F.when(ci_bad & co_bad, F.lit("both")).when(ci_bad, F.lit("checkin"))
         .otherwise(F.lit("checkout")).alias("problem"))


def employee_month_quality(ts: DataFrame) -> DataFrame:
    """``shift_s`` seconds of the exact job per ``(employee_id, year, month)``, with counts of what it did to the rows.

    One aggregation feeds both the report and its run counts, so repaired rows
    are never stored, and nothing that follows grows with the number of records.
    """
    return exact_hours(kept_punches(ts)).groupBy("employee_id", "year", "month").agg(
        F.sum("shift_s").alias("shift_s"),
        F.count(F.lit(1)).alias("kept"),
        F.count_if(F.col("checkin_state") == UNREADABLE).alias("unreadable_checkin"),
        F.count_if(F.col("checkout_state") == UNREADABLE).alias("unreadable_checkout"),
        F.count_if(F.col("filled") == "checkin").alias("imputed_checkin"),
        F.count_if(F.col("filled") == "checkout").alias("imputed_checkout"),
        F.count_if(F.col("shift_s").isNull()).alias("null_hours"),
        F.count_if(F.col("rolled")).alias("rolled_overnight"))


def run_quality_counts(months: DataFrame, ts: DataFrame, employees: DataFrame, report: DataFrame) -> DataFrame:
    """One row of run counts, given ``employee_month_quality`` of the exact job and its report.

    Loaded rows, redelivered copies, rows removed by deduplication, unreadable
    and filled punches, shifts left without hours, overnight rolls, rows
    without a roster match and report rows.
    """
    loaded = ts.agg(F.count(F.lit(1)).alias("rows_in"),
                    F.count_distinct("timesheet_id").alias("_ids"))
    known = employees.select(F.col("employe_id").alias("_eid")).distinct()
    matched = months.join(known, months["employee_id"] == known["_eid"], "left").withColumn(
        "unmatched", F.when(F.col("_eid").isNull(), F.col("kept")).otherwise(0))
    summed = ["kept", "unreadable_checkin", "unreadable_checkout", "imputed_checkin", "imputed_checkout",
              "null_hours", "rolled_overnight", "unmatched"]
    kept_counts = matched.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in summed])
    written = report.agg(F.count(F.lit(1)).alias("report_rows"))
    row = combine_one_row([loaded, kept_counts, written])
    return row.select(
        "rows_in",
        (F.col("rows_in") - F.col("_ids")).alias("redelivered"),
        (F.col("rows_in") - F.col("kept")).alias("dedup_removed"),
        "unreadable_checkin", "unreadable_checkout", "imputed_checkin", "imputed_checkout",
        "null_hours", "rolled_overnight", "unmatched", "report_rows")


def quality_counts(ts: DataFrame, employees: DataFrame) -> DataFrame:
    """The run counts of the exact job; deduplication and repair run once for the counts and the report."""
    months = materialise(employee_month_quality(ts), "quality_counts")
    return run_quality_counts(months, ts, employees, exact_report_from_totals(months, employees))


def orphan_timesheets(ts: DataFrame, employees: DataFrame) -> DataFrame:
    """Rows whose employee id is null or unknown to the roster, per employee and month."""
    known = employees.select(F.col("employe_id").alias("_eid")).distinct()
    per_month = (with_year_month(ts).groupBy("employee_id", "year", "month")
                 .agg(F.count(F.lit(1)).alias("records"),
                      F.min("date").alias("first_date"), F.max("date").alias("last_date")))
    orphans = per_month.join(known, per_month["employee_id"] == known["_eid"], "left_anti")
    return orphans.select("employee_id", "year", "month", "records", "first_date", "last_date")


def open_shift_report(ts: DataFrame, employees: DataFrame) -> DataFrame:
    """Records arriving with a missing or unreadable punch, per branch and month, before repair.

    Counts are taken per employee-month first and only then joined to the
    current roster, so the join sees one row per employee-month.
    """
    st = with_year_month(with_punch_states(ts))
    ci_missing = F.col("checkin_state") == MISSING
    co_missing = F.col("checkout_state") == MISSING
    unreadable = (F.col("checkin_state") == UNREADABLE) | (F.col("checkout_state") == UNREADABLE)
    per_emp = st.groupBy("employee_id", "year", "month").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(ci_missing).alias("no_checkin"),
        F.count_if(co_missing).alias("no_checkout"),
        F.count_if(ci_missing & co_missing).alias("no_punch"),
        F.count_if(unreadable).alias("unreadable"))
    latest = latest_employee_version(employees).select(F.col("employe_id").alias("_eid"), "branch_id")
    joined = per_emp.join(latest, per_emp["employee_id"] == latest["_eid"], "left")
    cols = ["records", "no_checkin", "no_checkout", "no_punch", "unreadable"]
    return joined.groupBy(*MONTH_KEY).agg(*[F.sum(c).cast("bigint").alias(c) for c in cols])


def late_records(ts: DataFrame, lag_days: int = 2) -> DataFrame:
    """Distinct records that reached the system ``lag_days`` or more days after their work date."""
    due = F.date_add("date", lag_days).cast("timestamp_ntz")
    late = ts.where(F.col("recorded_at") >= due).select(
        "timesheet_id", "employee_id", "date", "recorded_at", "source",
        F.datediff(F.to_date("recorded_at"), F.col("date")).cast("int").alias("lateness_days"))
    return late.dropDuplicates(["timesheet_id"])


def badge_concentration(ts: DataFrame) -> DataFrame:
    """Share of all records per badge, with its busiest single day."""
    per_day = (ts.where(F.col("employee_id").isNotNull())
               .groupBy("employee_id", "date").agg(F.count(F.lit(1)).alias("n")))
    per_badge = per_day.groupBy("employee_id").agg(
        F.sum("n").cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("days"),
        F.max("n").cast("bigint").alias("busiest_day_records"))
    total = ts.agg(F.count(F.lit(1)).alias("_total"))
    return attach_scalars(per_badge, total).select(
        "employee_id", "records", (F.col("records") / F.col("_total")).alias("share"),
        "days", "busiest_day_records")


def employee_month_hours(ts: DataFrame) -> DataFrame:
    """Hours per employee and month under the exact profile."""
    sh = exact_hours(kept_punches(ts)).where(F.col("employee_id").isNotNull())
    out = sh.groupBy("employee_id", "year", "month").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("date").alias("days"),
        F.sum("shift_s").alias("_s"),
        F.count_if(F.col("shift_s").isNull()).alias("null_hour_records"))
    return out.select("employee_id", "year", "month", "records", "days",
                      (F.coalesce(F.col("_s"), F.lit(0)) / F.lit(3600.0)).alias("hours"),
                      "null_hour_records")


def daily_hours_by_employee(ts: DataFrame) -> DataFrame:
    """Hours per employee and work date, split shifts and surviving duplicates added."""
    sh = exact_hours(kept_punches(ts)).where(F.col("employee_id").isNotNull())
    out = sh.groupBy("employee_id", "date").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("shift_s").alias("_s"),
        F.min("checkin_s").alias("first_checkin_s"),
        F.max("checkout_s").alias("last_checkout_s"))
    return out.select("employee_id", "date", "records",
                      (F.coalesce(F.col("_s"), F.lit(0)) / F.lit(3600.0)).alias("hours"),
                      "first_checkin_s", "last_checkout_s")


def worked_employee_months(ts: DataFrame) -> DataFrame:
    """Distinct ``(employee_id, year, month)`` with a record and a known employee id.

    Deduplication leaves at least one record of every employee-day, so it need
    not run to tell who worked in a month.
    """
    return with_year_month(ts).where(F.col("employee_id").isNotNull()).select("employee_id", "year", "month").distinct()


def branch_month_headcount(ts: DataFrame, employees: DataFrame) -> DataFrame:
    """Distinct employees, employees with a salary, and distinct salaries per branch and month."""
    joined = attach_roster(worked_employee_months(ts), employees, "inner").where(
        F.col("branch_id").isNotNull())
    return joined.groupBy(*MONTH_KEY).agg(
        F.count_distinct("employee_id").alias("employees"),
        F.count_distinct(F.when(F.col("salary").isNotNull(), F.col("employee_id"))).alias("with_salary"),
        F.count_distinct("salary").alias("distinct_salaries"))


def salary_overlap_audit(ts: DataFrame, employees: DataFrame) -> DataFrame:
    """Branch-months where the distinct-salary total is short of paying each employee once."""
    joined = (attach_roster(worked_employee_months(ts), employees, "inner")
              .where(F.col("branch_id").isNotNull() & F.col("salary").isNotNull())
              .select(*MONTH_KEY, "employee_id", "salary").distinct())
    per_level = joined.groupBy(*MONTH_KEY, "salary").agg(F.count(F.lit(1)).alias("holders"))
    out = per_level.groupBy(*MONTH_KEY).agg(
        F.sum("salary").cast("bigint").alias("report_salary"),
        F.sum(F.col("salary") * F.col("holders")).cast("bigint").alias("per_employee_salary"),
        F.count_if(F.col("holders") >= 2).alias("shared_levels"))
    return out.where(F.col("per_employee_salary") != F.col("report_salary")).select(
        *MONTH_KEY, "report_salary", "per_employee_salary",
        (F.col("per_employee_salary") - F.col("report_salary")).alias("shortfall"), "shared_levels")


def imputation_impact(ts: DataFrame, employees: DataFrame) -> DataFrame:
    """Per branch-month, hours from recorded punches versus hours resting on filled-in punches."""
    sh = exact_hours(kept_punches(ts)).where(F.col("employee_id").isNotNull())
    imputed = F.col("filled").isNotNull()
    per_emp = sh.groupBy("employee_id", "year", "month").agg(
        F.sum(F.when(~imputed, F.col("shift_s"))).alias("rec_s"),
        F.sum(F.when(imputed, F.col("shift_s"))).alias("imp_s"),
        F.count_if(imputed).alias("imp_rows"),
        F.count_if(F.col("shift_s").isNull()).alias("null_rows"))
    joined = attach_roster(per_emp, employees, "inner").where(
        F.col("branch_id").isNotNull() & F.col("salary").isNotNull())
    out = joined.groupBy(*MONTH_KEY).agg(
        F.coalesce(F.sum("rec_s"), F.lit(0)).alias("rec_s"),
        F.coalesce(F.sum("imp_s"), F.lit(0)).alias("imp_s"),
        F.sum("imp_rows").cast("bigint").alias("imputed_rows"),
        F.sum("null_rows").cast("bigint").alias("null_hour_rows"))
    rec = F.col("rec_s") / F.lit(3600.0)
    imp = F.col("imp_s") / F.lit(3600.0)
    total_s = F.col("rec_s") + F.col("imp_s")
    return out.select(
        *MONTH_KEY, rec.alias("recorded_hours"), imp.alias("imputed_hours"), "imputed_rows",
        "null_hour_rows",
        F.when(total_s != 0, F.col("imp_s") / total_s.cast("double")).alias("imputed_share"))


def main_table_duplicate_keys(main: DataFrame) -> DataFrame:
    """Report keys stored in two or more rows, as interrupted loads leave them."""
    return (main.groupBy(*MONTH_KEY)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct(F.struct("hours_diff", "salary", "salary_per_hour")).alias("distinct_versions"),
                 F.min("hours_diff").alias("min_hours"), F.max("hours_diff").alias("max_hours"))
            .where(F.col("copies") > 1))


def _close(a, b, rel: float = 1e-9):
    return F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b))


def main_table_drift(main: DataFrame, report: DataFrame) -> DataFrame:
    """Reconcile the stored main table against a freshly computed report, key by key.

    A key is 'same' only when every stored copy equals the fresh row (hours
    and ratio within a relative 1e-9, salary exactly). The fresh report meets the
    table twice, so it is computed once and stored.
    """
    fresh = materialise(report.select(*MONTH_KEY, F.col("hours_diff").alias("new_hours"),
                                      F.col("salary").alias("new_salary"),
                                      F.col("salary_per_hour").alias("new_ratio")), "table_drift")
    stored = main.join(fresh, MONTH_KEY, "left")
    same = (_close(F.col("hours_diff"), F.col("new_hours"))
            & (F.col("salary") == F.col("new_salary"))
            & _close(F.col("salary_per_hour"), F.col("new_ratio")))
    per_key = stored.groupBy(*MONTH_KEY).agg(
        F.count(F.lit(1)).alias("stored_rows"),
        F.max("hours_diff").alias("stored_hours"),
        F.count_if(~F.coalesce(same, F.lit(False))).alias("_differ"))
    both = per_key.join(fresh.select(*MONTH_KEY, "new_hours", F.lit(True).alias("_fresh")), MONTH_KEY, "full")
    status = (F.when(F.col("stored_rows").isNull(), F.lit("missing_in_main"))
              .when(F.col("_fresh").isNull(), F.lit("missing_in_report"))
              .when(F.col("_differ") == 0, F.lit("same")).otherwise(F.lit("changed")))
    return both.select(*MONTH_KEY,
                       F.coalesce("stored_rows", F.lit(0)).cast("bigint").alias("stored_rows"),
                       "stored_hours", "new_hours", status.alias("status"))


def profile_comparison(exact: DataFrame, hourly: DataFrame) -> DataFrame:
    """Exact and hourly ratios side by side per key, with their relative gap."""
    e = exact.select(*MONTH_KEY, F.col("salary_per_hour").alias("exact_ratio"), F.lit(True).alias("_e"))
    h = hourly.select(*MONTH_KEY, F.col("salary_per_hour").alias("hourly_ratio"), F.lit(True).alias("_h"))
    j = e.join(h, MONTH_KEY, "full")
    gap = F.when(F.col("exact_ratio") != 0,
                 (F.col("hourly_ratio") - F.col("exact_ratio")) / F.col("exact_ratio"))
    return j.select(*MONTH_KEY, "exact_ratio", "hourly_ratio", gap.alias("rel_gap"),
                    (F.col("_e").isNotNull() & F.col("_h").isNotNull()).alias("in_both"))
