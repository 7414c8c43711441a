"""Publishing the exact report into the main table by keyed replace.

The main table is Parquet partitioned by ``year``/``month``. A load

1. stages the batch in ``<main>._staging/batch`` before touching the main table;
2. deletes the batch's keys from the touched months and inserts the batch:
   the survivors of those months plus the batch are written to
   ``<main>._staging/merged`` and then replace exactly those month
   partitions (dynamic partition overwrite), so other months are never
   rewritten and a month never shows a deleted key without its new row;
3. removes staging only after the main table is written.

A run that stops anywhere after step 1 is finished by ``recover`` (or by
simply running the load again): the merge is idempotent, since deleting the
batch's keys also deletes batch rows an earlier attempt inserted. One writer
per main table is assumed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftcost import schemas
from shiftcost.operators.audits import as_datetime, recent_rows
from shiftcost.operators.costs import monthly_cost_exact
from shiftcost.operators.shifts import with_year_month
from shiftcost.session import materialise
from shiftcost.sinks import fs
from shiftcost.sinks.tables import (
    PARTITIONS, delete_matching_keys, overwrite_partitions, overwrite_table, read_folder,
)

KEY = schemas.REPORT_KEY


class LoadInterrupted(RuntimeError):
    """Raised when a load is stopped on purpose at a checkpoint (used by drills and tests)."""


def staging_path(main_path: str) -> str:
    return f"{main_path.rstrip('/')}._staging"


def _merge_from_stage(spark: SparkSession, main_path: str, stop_after: str | None) -> None:
    stage = staging_path(main_path)
    merged_path = f"{stage}/merged"
    if not fs.is_complete(spark, merged_path):
        batch = read_folder(spark, f"{stage}/batch")
        touched = batch.select(*PARTITIONS).distinct()
        main = read_folder(spark, main_path)
        in_touched = main.join(touched, list(PARTITIONS), "left_semi")
        merged = delete_matching_keys(in_touched, batch).unionByName(batch)
        overwrite_table(merged, merged_path)
    if stop_after == "merged":
        raise LoadInterrupted("stopped after the merged months were staged")
    overwrite_partitions(read_folder(spark, merged_path), main_path)
    if stop_after == "written":
        raise LoadInterrupted("stopped after the main table was written")
    for day in fs.names(spark, f"{stage}/days"):
        fs.touch(spark, _progress_marker(main_path, day))
    fs.remove(spark, stage)


def keyed_replace(spark: SparkSession, batch: DataFrame, main_path: str,
                  stop_after: str | None = None, day: dt.date | None = None) -> None:
    """Replace the batch's ``(year, month, branch_id)`` keys in the main table.

    Rows of other keys, including repeated ones, are left as they are; all
    rows sharing a batch key are removed and each batch row is inserted once.
    A leftover staging copy from an interrupted run is finished first. An
    empty batch changes nothing. ``stop_after`` ('staged', 'merged',
    'written') interrupts the run at that point, for recovery drills. A
    backfilled ``day`` is staged with its batch, so that whoever finishes the
    load also marks the day as done.
    """
    recover(spark, main_path)
    stage = staging_path(main_path)
    if day is not None:
        fs.touch(spark, f"{stage}/days/{day.isoformat()}")
    overwrite_table(batch.select(*schemas.REPORT_COLUMNS), f"{stage}/batch")
    if stop_after == "staged":
        raise LoadInterrupted("stopped after the batch was staged")
    _merge_from_stage(spark, main_path, stop_after)


def recover(spark: SparkSession, main_path: str) -> bool:
    """Finish a load that stopped after staging; returns whether there was one.

    A complete staged batch is merged (or a complete merged copy written)
    into the main table; an incomplete staging write means the main table was
    never touched, so it is discarded.
    """
    stage = staging_path(main_path)
    if not fs.exists(spark, stage):
        return False
    if fs.is_complete(spark, f"{stage}/batch"):
        _merge_from_stage(spark, main_path, None)
    else:
        fs.remove(spark, stage)
    return True


def initialise_main(spark: SparkSession, source: DataFrame, main_path: str) -> None:
    """Create the main table at ``main_path`` from an existing report table."""
    overwrite_table(source.select(*schemas.REPORT_COLUMNS), main_path)


def read_main(spark: SparkSession, main_path: str) -> DataFrame:
    return read_folder(spark, main_path)


def incremental_batch(timesheets: DataFrame, employees: DataFrame, as_of, days: int = 1) -> DataFrame:
    """The exact report over recent rows only (the daily job's batch)."""
    return monthly_cost_exact(recent_rows(timesheets, as_of, days), employees)


def incremental_load(spark: SparkSession, timesheets: DataFrame, employees: DataFrame, main_path: str,
                     as_of, days: int = 1, stop_after: str | None = None) -> DataFrame:
    """Daily job: report recent timesheets and replace their keys in the main table.

    Note that a month's row is then replaced by figures from recent rows
    alone; ``incremental_load_months`` recomputes touched months in full.
    """
    keyed_replace(spark, incremental_batch(timesheets, employees, as_of, days), main_path, stop_after)
    return read_main(spark, main_path)


def touched_months_batch(timesheets: DataFrame, employees: DataFrame, as_of, days: int = 1) -> DataFrame:
    """The exact report over all timesheets of the months that recent rows touch."""
    recent = recent_rows(timesheets, as_of, days)
    touched = with_year_month(recent).select("year", "month").distinct()
    first = as_datetime(as_of) - dt.timedelta(days=days)
    month_start = dt.date(first.year, first.month, 1)
    candidates = with_year_month(timesheets.where(F.col("date") >= F.lit(month_start)))
    in_months = candidates.join(touched, ["year", "month"], "left_semi").drop("year", "month")
    return monthly_cost_exact(in_months, employees)


def incremental_load_months(spark: SparkSession, timesheets: DataFrame, employees: DataFrame,
                            main_path: str, as_of, days: int = 1) -> DataFrame:
    """Daily job that recomputes whole months picked by recent rows, replaced by key."""
    keyed_replace(spark, touched_months_batch(timesheets, employees, as_of, days), main_path)
    return read_main(spark, main_path)


def _progress_marker(main_path: str, day: str) -> str:
    return f"{main_path.rstrip('/')}._progress/{day}.done"


def backfill_daily_loads(spark: SparkSession, timesheets: DataFrame, employees: DataFrame, main_path: str,
                         first_day, last_day, stop_before=None, stop_after: str | None = None) -> DataFrame:
    """Run the daily load for each day from ``first_day`` to ``last_day`` in order.

    Each completed day leaves a durable marker next to the main table; a
    restarted backfill finishes any interrupted load, skips marked days and
    resumes at the first unmarked one, so no day is applied twice.
    ``stop_before`` ends the run early (before that day) and ``stop_after``
    interrupts the first day's load, to simulate stops.
    """
    day = as_datetime(first_day).date()
    last = as_datetime(last_day).date()
    stop = as_datetime(stop_before).date() if stop_before is not None else None
    recover(spark, main_path)
    while day <= last:
        if stop is not None and day >= stop:
            break
        marker = _progress_marker(main_path, day.isoformat())
        if not fs.exists(spark, marker):
            batch = incremental_batch(timesheets, employees, dt.datetime(day.year, day.month, day.day))
            keyed_replace(spark, batch, main_path, stop_after, day)
        day += dt.timedelta(days=1)
    return read_main(spark, main_path)


LOADED_SCHEMA = T.StructType([T.StructField("loaded_at", T.TimestampNTZType())])


def _load_times(main_path: str) -> str:
    return f"{main_path.rstrip('/')}._loads"


def last_load_time(spark: SparkSession, main_path: str) -> dt.datetime | None:
    """When the last successful load of what had arrived began; none if there was none."""
    return read_folder(spark, _load_times(main_path), LOADED_SCHEMA).agg(F.max("loaded_at")).first()[0]


def affected_keys(timesheets: DataFrame, employees: DataFrame, since: dt.datetime) -> DataFrame:
    """Report keys that rows since ``since`` may change.

    These are the months of new timesheets, and all months of employees with a new HR version, in every
    branch that any HR row gives the employee.
    """
    months = with_year_month(timesheets).groupBy("employee_id", "year", "month").agg(F.max("recorded_at").alias("latest"))
    homes = employees.groupBy("employe_id").agg(F.max("updated_at").alias("updated"), F.collect_set("branch_id").alias("branches"))
    new = (F.col("latest") >= F.lit(since)) | (F.col("updated") >= F.lit(since))
    return (months.join(homes, months["employee_id"] == homes["employe_id"]).where(new)
            .select("year", "month", F.explode("branches").alias("branch_id")).distinct())


def load_since_last_update(spark: SparkSession, timesheets: DataFrame, employees: DataFrame, main_path: str,
                           since: dt.datetime | None = None, now: dt.datetime | None = None) -> DataFrame:
    """Recompute and replace every report key that rows since the last load may change, however old their work dates.

    ``since`` defaults to the time of the last successful load; without one, everything is
    loaded. ``now``, the time at which the given tables were read, is recorded for the next run.
    """
    now = now or dt.datetime.now()
    since = since or last_load_time(spark, main_path) or dt.datetime(1, 1, 1)
    keys = materialise(affected_keys(timesheets, employees, since), "affected_keys")
    # Duplicates share a work date, so the months in question can be computed alone.
    in_months = with_year_month(timesheets).join(keys.select("year", "month").distinct(), ["year", "month"], "left_semi")
    batch = monthly_cost_exact(in_months.drop("year", "month"), employees).join(keys, KEY, "left_semi")
    keyed_replace(spark, batch, main_path)
    spark.createDataFrame([(now,)], LOADED_SCHEMA).write.mode("append").parquet(_load_times(main_path))
    return read_main(spark, main_path)
