"""Ratios, hour boundaries and punch instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_or(num: Column, den: Column, default: float = 0.0) -> Column:
    """``num / den`` as a double, or ``default`` when ``den`` is 0 (null stays null)."""
    return F.when(den == 0, F.lit(default)).otherwise(num.cast("double") / den.cast("double"))


def ratio_or_null(num: Column, den: Column) -> Column:
    """``num / den`` as a double, null when ``den`` is 0 or either side is null."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def hour_boundaries(checkin_s: Column, checkout_s: Column) -> Column:
    """Clock-hour boundaries crossed between two punches given in seconds.

    08:50 to 17:20 crosses nine boundaries (09:00 ... 17:00) although only
    8.5 hours pass; this is how a datetime difference in hours counts.
    """
    return F.floor(checkout_s / 3600).cast("bigint") - F.floor(checkin_s / 3600).cast("bigint")


def punch_instant(date: Column, seconds: Column) -> Column:
    """Zoneless instant of a punch: the work date at 00:00 plus the seconds."""
    return F.timestamp_add("SECOND", seconds, date.cast("timestamp_ntz"))
