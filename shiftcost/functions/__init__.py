"""Column functions: punch parsing, rule-based fills and safe arithmetic."""

from shiftcost.functions.clock import (
    MISSING, UNREADABLE, VALID, clock_seconds, clock_state, is_blank, parse_clock,
)
from shiftcost.functions.rules import fill_by_rules
from shiftcost.functions.arith import hour_boundaries, punch_instant, ratio_or, ratio_or_null

__all__ = [
    "MISSING", "UNREADABLE", "VALID", "clock_seconds", "clock_state", "is_blank", "parse_clock",
    "fill_by_rules", "hour_boundaries", "punch_instant", "ratio_or", "ratio_or_null",
]
