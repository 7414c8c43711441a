"""Small helpers for combining frames without cross joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row of ``df``.

    The one-row side has a proven size (a global aggregate), so it is
    broadcast and joined on a constant key; ``df`` is never shuffled.
    """
    key = "__scalar_key"
    return (df.withColumn(key, F.lit(1))
            .join(F.broadcast(one_row.withColumn(key, F.lit(1))), key, "inner")
            .drop(key))


def combine_one_row(parts: list[DataFrame]) -> DataFrame:
    """Merge one-row aggregates with distinct column names into a single row."""
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return merged.agg(*[F.max(c).alias(c) for c in merged.columns])


def conform_columns(df: DataFrame, renames: dict[str, str], columns: list[str] | None = None) -> DataFrame:
    """Rename columns (e.g. the roster's ``employe_id`` to ``employee_id``) and keep ``columns`` in order."""
    out = df.withColumnsRenamed(renames) if renames else df
    return out.select(*columns) if columns else out
