"""Shift repair: punch states, fills for missing punches, overnight roll, hours.

Both report profiles share one repair: a missing checkout becomes 18:00 when
the checkin is at or before noon and 08:00 the next day otherwise; a missing
checkin becomes 00:00 when the checkout is at or before 09:00 and 09:00
otherwise; a checkout earlier than its checkin moves to the next day. Only a
missing punch whose partner is valid is filled, so two missing punches or an
unreadable one leave the shift without hours. Times are integer seconds since
midnight of the work date; 115200 is 08:00 on the next day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcost.functions.arith import hour_boundaries, punch_instant
from shiftcost.functions.clock import MISSING, VALID, clock_state, with_read_seconds
from shiftcost.functions.rules import fill_by_rules

DAY = 86400


@dataclass(frozen=True)
class FillRules:
    """Fill times for missing punches, in seconds since midnight of the work date."""

    checkin_noon: int = 12 * 3600        # checkin at or before this ...
    checkout_early: int = 18 * 3600      # ... gets this checkout,
    checkout_late: int = 32 * 3600       # later checkins get 08:00 next day.
    checkout_nine: int = 9 * 3600        # checkout at or before this ...
    checkin_early: int = 0               # ... gets a 00:00 checkin,
    checkin_late: int = 9 * 3600         # later checkouts get 09:00.


DEFAULT_RULES = FillRules()


def with_punch_states(df: DataFrame) -> DataFrame:
    """Add ``checkin_state``/``checkout_state`` and the seconds of valid punches."""
    return with_read_seconds(df).withColumns({
        "checkin_state": clock_state("checkin", F.col("checkin_read_s")),
        "checkout_state": clock_state("checkout", F.col("checkout_read_s")),
    })


def repair_punches(df: DataFrame, rules: FillRules = DEFAULT_RULES) -> DataFrame:
    """Fill missing punches, roll overnight checkouts and measure the shift.

    Adds ``checkin_s``, ``checkout_s`` (repaired seconds), ``filled``
    ('checkin', 'checkout' or null), ``rolled`` (checkout moved a day) and
    ``shift_s`` (checkout minus checkin, null when either is unknown).
    """
    df = with_punch_states(df)
    ci, co = F.col("checkin_read_s"), F.col("checkout_read_s")
    co_missing = F.col("checkout_state") == MISSING
    ci_missing = F.col("checkin_state") == MISSING
    ci_valid = F.col("checkin_state") == VALID
    co_valid = F.col("checkout_state") == VALID
    fill_out = co_missing & ci_valid
    fill_in = ci_missing & co_valid
    checkout_filled = fill_by_rules(co, [[
        (fill_out & (ci <= rules.checkin_noon), F.lit(rules.checkout_early).cast("bigint")),
        (fill_out & (ci > rules.checkin_noon), F.lit(rules.checkout_late).cast("bigint")),
    ]])
    checkin_filled = fill_by_rules(ci, [[
        (fill_in & (co <= rules.checkout_nine), F.lit(rules.checkin_early).cast("bigint")),
        (fill_in & (co > rules.checkout_nine), F.lit(rules.checkin_late).cast("bigint")),
    ]])
    df = df.withColumns({
        "checkin_s": checkin_filled,
        "checkout_filled_s": checkout_filled,
        "filled": F.when(fill_out, F.lit("checkout")).when(fill_in, F.lit("checkin")),
    })
    rolled = F.col("checkout_filled_s") < F.col("checkin_s")
    df = df.withColumns({
        "rolled": F.coalesce(rolled, F.lit(False)),
        "checkout_s": F.when(rolled, F.col("checkout_filled_s") + DAY)
                       .otherwise(F.col("checkout_filled_s")),
    })
    return df.withColumn("shift_s", F.col("checkout_s") - F.col("checkin_s")).drop("checkout_filled_s")


def with_year_month(df: DataFrame) -> DataFrame:
    """Calendar year and month of the work date; a night shift stays in its start month."""
    return df.withColumns({"year": F.year("date").cast("int"), "month": F.month("date").cast("int")})


def exact_hours(df: DataFrame) -> DataFrame:
    """Repaired punches plus fractional ``hours`` of elapsed time."""
    return with_year_month(repair_punches(df)).withColumn("hours", F.col("shift_s") / F.lit(3600.0))


def shift_hours_exact(kept: DataFrame) -> DataFrame:
    """Per-record repaired punches and fractional hours, for drop-one-deduplicated rows."""
    return exact_hours(kept).select(
        "timesheet_id", "employee_id", "date", "year", "month", "checkin_s", "checkout_s",
        F.col("hours").cast("double").alias("hours"))


def hourly_hours(df: DataFrame) -> DataFrame:
    """Repaired punches plus ``hours`` as clock-hour boundaries crossed."""
    return with_year_month(repair_punches(df)).withColumn(
        "hours", hour_boundaries(F.col("checkin_s"), F.col("checkout_s")))


def shift_hours_hourly(first_rows: DataFrame) -> DataFrame:
    """Per-record hour-boundary counts, for first-record-per-day rows."""
    return hourly_hours(first_rows).select(
        "employee_id", "date", "timesheet_id", "year", "month", "checkin_s", "checkout_s",
        F.col("hours").cast("bigint").alias("hours"))


def punch_timestamps(first_rows: DataFrame) -> DataFrame:
    """Repaired punches as zoneless instants: the work date at 00:00 plus the seconds."""
    return repair_punches(first_rows).select(
        "employee_id", "date", "timesheet_id",
        punch_instant(F.col("date"), F.col("checkin_s")).alias("checkin_at"),
        punch_instant(F.col("date"), F.col("checkout_s")).alias("checkout_at"))


def overnight_shifts(kept: DataFrame) -> DataFrame:
    """Kept records with two valid punches whose checkout precedes the checkin."""
    rep = exact_hours(kept)
    overnight = ((F.col("checkin_state") == VALID) & (F.col("checkout_state") == VALID)
                 & (F.col("checkout_read_s") < F.col("checkin_read_s")))
    return rep.where(overnight).select(
        "timesheet_id", "employee_id", "date", "checkin", "checkout", "hours")


def imputed_punches(kept: DataFrame) -> DataFrame:
    """Every punch the repair filled in, the value it got and the resulting hours."""
    rep = exact_hours(kept)
    return rep.where(F.col("filled").isNotNull()).select(
        "timesheet_id", "employee_id", "date", "filled",
        F.when(F.col("filled") == "checkin", F.col("checkin_s"))
         .otherwise(F.col("checkout_s")).alias("filled_s"),
        F.when(F.col("filled") == "checkin", F.col("checkout_read_s"))
         .otherwise(F.col("checkin_read_s")).alias("other_s"),
        "hours")


def clock_seconds_table(ts: DataFrame) -> DataFrame:
    """Seconds and state of each punch, one row per input row."""
    return with_punch_states(ts).select(
        "timesheet_id", "employee_id", "date",
        F.col("checkin_read_s").alias("checkin_s"), F.col("checkout_read_s").alias("checkout_s"),
        "checkin_state", "checkout_state")
