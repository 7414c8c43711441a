"""Ordered condition/value rules folded into one column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def fill_by_rules(current: Column, rule_sets: Sequence[Sequence[tuple[Column, Column]]]) -> Column:
    """Rewrite a column from ordered ``(condition, value)`` rules.

    Within one rule set the first matching condition wins. A later rule set
    overrides an earlier one where it matches. Rows no rule matches keep
    ``current``. All conditions see the original row, because the sets are
    folded into a single ``CASE`` expression rather than applied in turn.
    """
    result = current
    for rules in rule_sets:
        if not rules:
            continue
        cond, value = rules[0]
        expr = F.when(cond, value)
        for cond, value in rules[1:]:
            expr = expr.when(cond, value)
        result = expr.otherwise(result)
    return result
