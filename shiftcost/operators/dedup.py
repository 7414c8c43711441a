"""Duplicate punch records: finding them and the two removal rules.

Groups are ``(employee_id, date)``. One agency badge can carry a large share of
all rows, so no step needs more than one badge's day in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftcost.functions.clock import is_blank, with_read_seconds

GROUP = ["employee_id", "date"]


def group_sizes(ts: DataFrame) -> DataFrame:
    """Rows per ``(employee_id, date)``; a null employee groups per date."""
    return ts.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("group_rows"))


def duplicate_rows(ts: DataFrame) -> DataFrame:
    """Every row whose ``(employee_id, date)`` occurs more than once, with the group size.

    Repeated rows are returned as often as they occur. A null employee id
    groups with other nulls of the same date.
    """
    sizes = group_sizes(ts).where(F.col("group_rows") > 1).select(
        F.col("employee_id").alias("_e"), F.col("date").alias("_d"), "group_rows")
    cond = F.col("employee_id").eqNullSafe(F.col("_e")) & (F.col("date") == F.col("_d"))
    return ts.join(sizes, cond, "inner").select(*ts.columns, "group_rows")


def with_victims(ts: DataFrame, **among: Column) -> DataFrame:
    """``ts`` with a column per condition: true for the row that the drop-one rule removes from a duplicate group.

    Each condition picks the rows that count, and duplicates are sought among these alone.
    For a group of two or more rows ordered by ``timesheet_id``: the first row
    with a missing checkout, else the first row whose raw checkin and checkout
    text repeat an earlier row's (null equal to null), else none. Rows with a
    null employee id are never removed.

    The rows are shuffled and sorted once, by group and punch pair, whatever the number of conditions: both
    windows read them in that order. A group is one badge's day, and what exceeds memory is spilled. The hash of
    the group leads the order, since numbers that nearly always differ are compared without reading the rows.
    """
    keys = ["_group", *GROUP]
    in_pair = Window.partitionBy(*keys, "checkin", "checkout").orderBy("timesheet_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    group = Window.partitionBy(*keys)
    rows = ts.repartition(*GROUP).withColumns({"_group": F.xxhash64(*GROUP), **{f"_in{name}": c for name, c in among.items()}})
    rows = rows.withColumns({f"_nth{name}": F.count_if(f"_in{name}").over(in_pair) for name in among})
    first_id = lambda name, c: F.min(F.when(F.col(f"_in{name}") & c, F.col("timesheet_id"))).over(group)
    rows = rows.withColumns({column: value for name in among for column, value in {
        f"_rows{name}": F.count_if(f"_in{name}").over(group),
        f"_open_id{name}": first_id(name, is_blank("checkout")),
        f"_repeat_id{name}": first_id(name, F.col(f"_nth{name}") > 1)}.items()})

    def victim(name: str) -> Column:
        # The first open row is also the first of its pair, and the first repeat the second of its pair,
        # so of several copies of an id exactly one is the victim.
        ts_id, nth, open_id = F.col("timesheet_id"), F.col(f"_nth{name}"), F.col(f"_open_id{name}")
        removed = F.when(open_id.isNotNull(), (ts_id == open_id) & (nth == 1)).otherwise(
            (ts_id == F.col(f"_repeat_id{name}")) & (nth == 2))
        counts = F.col(f"_in{name}") & F.col("employee_id").isNotNull() & (F.col(f"_rows{name}") > 1)
        return F.coalesce(counts & removed, F.lit(False)).alias(name)

    return rows.select(*ts.columns, *map(victim, among))


def _with_victim(ts: DataFrame) -> DataFrame:
    return with_victims(ts, _victim=F.lit(True))


def drop_one_victims(ts: DataFrame) -> DataFrame:
    """``(employee_id, date, timesheet_id)`` of each row that the drop-one rule removes, at most one per group."""
    return _with_victim(ts.select("timesheet_id", *GROUP, "checkin", "checkout")).where("_victim").select(*GROUP, "timesheet_id")


def dedup_drop_one(ts: DataFrame) -> DataFrame:
    """Remove at most one row per ``(employee_id, date)`` group (the exact profile).

    An open record goes first, else a repeated punch pair, else nothing, so
    differing complete rows all stay and three copies leave two. This is the
    exact profile's defining rule, kept as is. Copies sharing an id are
    identical, so which of them goes does not matter; exactly one does.
    """
    return _with_victim(ts).where(~F.col("_victim")).select(*ts.columns)


PUNCH_COLUMNS = ["timesheet_id", "employee_id", "date", "checkin", "checkout"]


def kept_punches(ts: DataFrame) -> DataFrame:
    """Drop-one deduplication of the punch columns only.

    Deduplication reads nothing else, so jobs that only need punches narrow
    the rows first and never read or shuffle wide columns such as notes. The
    punch texts are read here, as ``checkin_read_s`` and ``checkout_read_s``: filters on repaired
    punches are then evaluated on these numbers and never parse the texts again.
    """
    return dedup_drop_one(with_read_seconds(ts.select(*PUNCH_COLUMNS)))


def dedup_keep_first(ts: DataFrame) -> DataFrame:
    """Keep one row per ``(employee_id, date)``: the lowest ``timesheet_id`` (the SQL profile).

    Null employee ids form one group per date. Spark plans the ``row_number
    = 1`` filter as a group limit on both sides of the shuffle, so each map
    task forwards at most one row per group.
    """
    w = Window.partitionBy(*GROUP).orderBy("timesheet_id")
    cols = ["employee_id", "date"] + [c for c in ts.columns if c not in GROUP]
    return (ts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select(*cols))


def duplicate_group_summary(ts: DataFrame) -> DataFrame:
    """One row per employee-day with two or more records, and what each profile keeps."""
    groups = (ts.groupBy(*GROUP)
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.count_distinct("timesheet_id").alias("distinct_ids"),
                   F.count_if(is_blank("checkout")).alias("open_rows"))
              .where(F.col("rows") > 1))
    victims = drop_one_victims(ts).select(*GROUP, F.lit(1).alias("removed"))
    return (groups.join(victims, GROUP, "left")
            .select(*GROUP, "rows", "distinct_ids", "open_rows",
                    (F.col("rows") - F.coalesce("removed", F.lit(0))).cast("bigint").alias("exact_kept"),
                    F.lit(1).cast("bigint").alias("hourly_kept")))


def redelivered_records(ts: DataFrame) -> DataFrame:
    """Record ids delivered in two or more rows, and whether the copies agree.

    Repeated ids are found on the id column alone; only their rows are compared.
    """
    repeated = ts.groupBy("timesheet_id").count().where("count > 1").select("timesheet_id")
    whole_row = F.struct(*[F.col(c) for c in ts.columns])
    return (ts.join(repeated, "timesheet_id", "left_semi").groupBy("timesheet_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct(whole_row).alias("_variants"),
                 F.min("recorded_at").alias("first_recorded"),
                 F.max("recorded_at").alias("last_recorded"))
            .select("timesheet_id", "copies", (F.col("_variants") == 1).alias("identical"),
                    "first_recorded", "last_recorded"))
