"""Punch text to seconds since midnight.

A punch is *missing* when it is null, empty or only blanks; *valid* when,
trimmed, it reads ``H:mm:ss`` or ``HH:mm:ss`` with hour 0-23, minute and
second 0-59; anything else (``24:10:00``, ``0815``, ``8:15 PM``,
``08:00:00.5``, ``1 days 08:00:00``) is *unreadable*. Everything is a regular
expression on the JVM side, so parsing stays inside whole-stage code
generation and never fails a task on bad input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MISSING = "missing"
VALID = "valid"
UNREADABLE = "unreadable"

# H or HH (0-23), then mm and ss (00-59), in ASCII digits.
CLOCK_PATTERN = r"^([01]?[0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True when the text is null, empty or only blanks."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def clock_seconds(c: Column | str) -> Column:
    """Seconds since midnight of a valid punch; null for missing or unreadable.

    Hours, minutes and seconds stand at fixed places from the end of the matched text, so they are cut
    out there, which is cheaper than splitting it or matching each group. Text that does not match leaves an empty
    part, which no number can be read from; without a condition around it, the match is evaluated once.
    """
    text = F.regexp_extract(F.trim(_col(c)), CLOCK_PATTERN, 0)
    hours, minutes, seconds = (F.substring(text, start, 2).try_cast("bigint") for start in (-8, -5, -2))
    return hours * 3600 + minutes * 60 + seconds


def with_read_seconds(df: DataFrame) -> DataFrame:
    """Add ``checkin_read_s`` and ``checkout_read_s``, the seconds of valid punches, unless ``df`` has them."""
    return df.withColumns({f"{punch}_read_s": clock_seconds(punch) for punch in ("checkin", "checkout")
                           if f"{punch}_read_s" not in df.columns})


def clock_state(c: Column | str, seconds: Column | None = None) -> Column:
    """'missing', 'valid' or 'unreadable' for a punch text column, from its ``clock_seconds`` if they are at hand."""
    c = _col(c)
    seconds = clock_seconds(c) if seconds is None else seconds
    return (F.when(seconds.isNotNull(), F.lit(VALID))
            .when(is_blank(c), F.lit(MISSING))
            .otherwise(F.lit(UNREADABLE)))


def parse_clock(c: Column | str, strict: bool = False) -> Column:
    """Parse punch text to seconds; with ``strict`` an unreadable value fails the job.

    Lenient parsing (the default) turns unreadable text into null, so one bad
    cell costs that shift its hours instead of stopping a large job; the
    audit queries count such cells.
    """
    c = _col(c)
    seconds = clock_seconds(c)
    if not strict:
        return seconds
    return F.when(is_blank(c) | seconds.isNotNull(), seconds).otherwise(
        F.raise_error(F.concat(F.lit("unreadable punch: "), c)).cast("bigint"))
