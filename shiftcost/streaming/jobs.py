"""The streaming jobs.

Each ``run_*`` function starts a query over a streaming DataFrame, processes
what is available (``availableNow``) and returns once it stops; run it again
(or with another trigger) to continue from the checkpoint. Each ``read_*``
function reads the job's current output.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftcost import schemas
from shiftcost.functions.clock import is_blank
from shiftcost.operators.costs import employee_month_totals, exact_report_from_totals
from shiftcost.operators.dedup import PUNCH_COLUMNS, kept_punches
from shiftcost.operators.shifts import exact_hours, with_year_month
from shiftcost.plans.loads import keyed_replace, read_main
from shiftcost.sinks import fs
from shiftcost.sources.exports import PARSED_COLUMNS, QUARANTINE_COLUMNS, classify_lines

def run_available(writer, checkpoint: str):
    """Start a streaming writer, process what is available and return when it stops."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def _write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Store one micro-batch under ``path``, partitioned by ``partition_by`` and then by batch id.

    Dynamic partition overwrite replaces exactly this batch's partitions, so a
    replayed batch rewrites its own files and never doubles rows. Putting the
    data columns first lets later reads prune to the dates or months they need.
    """
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by, "batch_id").parquet(path))


def _read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read every stored batch under ``path`` with its declared schema, and ``batch_id``; none may be stored yet."""
    schema = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    if not fs.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return _read_batches(spark, path, schema).drop("batch_id")


# Landing records once per id ------------------------------------------------

IDS_PER_RANGE = 10_000_000
LANDED_SCHEMA = T.StructType([*schemas.TIMESHEETS.fields, T.StructField("id_range", T.LongType())])


def run_redelivery_dedup(spark: SparkSession, stream: DataFrame, out_path: str, checkpoint: str,
                         ids_per_range: int = IDS_PER_RANGE):
    """Append each timesheet record to ``out_path`` once per ``timesheet_id``.

    Each micro-batch first collapses its own copies (an aggregation combined
    on the map side, so even a very common id costs one row per task), then
    drops ids already landed. The landed folder is partitioned by id range;
    record ids rise with arrival, so a batch only reads the ids of the few
    ranges it touches. Rows are written under their batch id and a replayed
    batch ignores its own earlier output, so restarts neither lose nor repeat
    rows, and a copy arriving long after the first is still recognised.
    """
    id_range = F.floor(F.col("timesheet_id") / F.lit(ids_per_range)).cast("bigint")

    def handle(batch: DataFrame, batch_id: int) -> None:
        unique = batch.dropDuplicates(["timesheet_id"]).withColumn("id_range", id_range)
        landed = _read_batches(spark, out_path, LANDED_SCHEMA).where(F.col("batch_id") != batch_id)
        touched = unique.select("id_range").distinct()
        seen = landed.join(touched, "id_range", "left_semi").select("timesheet_id")
        unique = unique.join(seen, "timesheet_id", "left_anti")
        (unique.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("id_range", "batch_id").parquet(out_path))

    return run_available(stream.writeStream.foreachBatch(handle), checkpoint)


def read_landed(spark: SparkSession, out_path: str) -> DataFrame:
    return _stored(spark, out_path, LANDED_SCHEMA).drop("id_range")


# Ingesting export lines -----------------------------------------------------

PARSED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("export_date", T.DateType()), T.StructField("timesheet_id", T.LongType()),
    T.StructField("employee_id", T.LongType()), T.StructField("date", T.DateType()),
    T.StructField("checkin", T.StringType()), T.StructField("checkout", T.StringType()),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()), T.StructField("reason", T.StringType()),
])


def run_csv_ingest(spark: SparkSession, lines: DataFrame, parsed_path: str, quarantine_path: str,
                   checkpoint: str):
    """Parse streamed export lines into records and a quarantine, one folder each.

    A batch is read and parsed for each folder: its lines are never held in memory, whatever its size.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(batch)
        _write_batch(classified.where(F.col("kind") == "parsed").select(*PARSED_COLUMNS), parsed_path, batch_id)
        _write_batch(classified.where(F.col("kind") == "quarantined").select(*QUARANTINE_COLUMNS),
                     quarantine_path, batch_id)

    return run_available(lines.writeStream.foreachBatch(handle), checkpoint)


def read_parsed(spark: SparkSession, parsed_path: str) -> DataFrame:
    return _stored(spark, parsed_path, PARSED_SCHEMA)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return _stored(spark, quarantine_path, QUARANTINE_SCHEMA)


# Live monthly cost ------------------------------------------------------------

def on_time(lag_days: int):
    """A record is on time when it reached the system before midnight of ``date + lag_days``."""
    return F.col("recorded_at") < F.date_add("date", lag_days).cast("timestamp_ntz")


DAYS_PER_WEEK = 7
PUNCH_SCHEMA = T.StructType([schemas.TIMESHEETS[name] for name in PUNCH_COLUMNS])
DAY_SCHEMA = T.StructType([
    T.StructField("employee_id", T.LongType()), T.StructField("date", T.DateType()), T.StructField("shift_s", T.LongType())])


def week_of(date: dt.date) -> int:
    """Number of the seven-day block that a work date falls in, counted from 1970-01-01."""
    return (date - dt.date(1970, 1, 1)).days // DAYS_PER_WEEK


def _with_week(df: DataFrame) -> DataFrame:
    return df.withColumn("week", F.floor(F.unix_date("date") / DAYS_PER_WEEK).cast("int"))


def _read_weeks(spark: SparkSession, path: str, weeks: set[int], schema: T.StructType) -> DataFrame:
    """The stored rows of some weeks; the folders of all others are not read or listed further."""
    folders = [f"{path}/{name}" for name in fs.names(spark, path) if name.removeprefix("week=") in set(map(str, weeks))]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*schema.fieldNames())


def run_monthly_cost(spark: SparkSession, stream: DataFrame, employees: DataFrame, folder: str,
                     checkpoint: str, lag_days: int = 3):
    """Keep the exact report in ``folder/report`` current while records stream in.

    Each micro-batch stores the punches of its on-time rows by week and its late
    rows. For the weeks it touched, each employee's seconds per day are computed anew from
    the punches stored for them and replace those of the same weeks. Months are then summed
    from the seconds. On-time rows are a few days old at most, so the work of a batch grows neither
    with the month nor with the history. A batch is read for each folder, with the columns that go there,
    and never held in memory. A replayed batch rewrites the same folders and the
    same keys, so a restart never double counts.
    """
    punches_path, days_path, late_path, report_path = (f"{folder}/{name}" for name in ("punches", "days", "late", "report"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        accepted = batch.where(on_time(lag_days)).select(*PUNCH_COLUMNS)
        dates = [r.date for r in accepted.select("date").distinct().collect()]  # as many as the calendar has, at most
        _write_batch(_with_week(accepted).repartition("week"), punches_path, batch_id, ("week",))
        _write_batch(batch.where(~on_time(lag_days)), late_path, batch_id)
        punches = _read_weeks(spark, punches_path, set(map(week_of, dates)), PUNCH_SCHEMA)
        days = (exact_hours(kept_punches(punches)).where(F.col("employee_id").isNotNull())
                .groupBy("employee_id", "date").agg(F.sum("shift_s").alias("shift_s")))
        (_with_week(days).repartition("week").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("week").parquet(days_path))
        months = sorted({date.replace(day=1) for date in dates})
        weeks = {week_of(first + dt.timedelta(days=n)) for first in months for n in range(calendar.monthrange(first.year, first.month)[1])}
        touched = _read_weeks(spark, days_path, weeks, DAY_SCHEMA).where(F.trunc("date", "month").isin(months))
        totals = employee_month_totals(with_year_month(touched), "shift_s", keep_null_employee=False)
        keyed_replace(spark, exact_report_from_totals(totals, employees), report_path)

    return run_available(stream.writeStream.foreachBatch(handle), checkpoint)


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    return read_main(spark, f"{folder}/report")


def read_late(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(spark, f"{folder}/late", schemas.TIMESHEETS)


# Daily punch counts -------------------------------------------------------------

ID_SCHEMA = T.StructType([
    T.StructField("timesheet_id", T.LongType()), T.StructField("date", T.DateType()),
    T.StructField("source", T.StringType()), T.StructField("is_open", T.BooleanType()),
    T.StructField("late", T.BooleanType()),
])
ID_MONTH_SCHEMA = T.StructType(list(ID_SCHEMA.fields) + [
    T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())])
PROGRESS_SCHEMA = T.StructType([T.StructField("max_recorded_at", T.TimestampNTZType())])
DATE_SCHEMA = T.StructType([T.StructField("date", T.DateType())])
COUNT_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()), T.StructField("source", T.StringType()),
    T.StructField("records", T.LongType()), T.StructField("open_records", T.LongType()),
    T.StructField("late_dropped", T.LongType()),
])


IDS_PER_TASK = 500_000


def daily_counts(ids: DataFrame, ids_per_task: int = IDS_PER_TASK) -> DataFrame:
    """Per (date, source) with at least one on-time record: distinct on-time, open and late ids.

    Nearly all ids differ, and a task holds those it has seen in memory. So the rows are counted first
    and dealt out by id to as many tasks as keep about ``ids_per_task`` each.
    """
    tasks = ids.count() // ids_per_task + 1
    distinct_ids = ids.repartition(tasks, "timesheet_id").dropDuplicates(["timesheet_id", "date", "source", "late"])
    return (distinct_ids.groupBy("date", "source")
            .agg(F.count_if(~F.col("late")).alias("records"),
                 F.count_if(~F.col("late") & F.col("is_open")).alias("open_records"),
                 F.count_if(F.col("late")).alias("late_dropped"))
            .where(F.col("records") > 0))


def _closes(lag_days: int) -> Column:
    """When no on-time record of a date can arrive any more."""
    return F.date_add("date", lag_days).cast("timestamp_ntz")


def _publish_counts(spark: SparkSession, folder: str, dates: DataFrame, closed: Column) -> None:
    """Write the counts of all ``closed`` dates in the months that ``dates`` fall in.

    The semi join on the partition columns lets Spark prune the stored months.
    """
    months = dates.select(F.year("date").alias("year"), F.month("date").alias("month")).distinct()
    ids = _stored(spark, f"{folder}/ids", ID_MONTH_SCHEMA).join(months, ["year", "month"], "left_semi").where(closed)
    counts = daily_counts(ids.drop("year", "month")).withColumns({"year": F.year("date"), "month": F.month("date")})
    (counts.repartition("year", "month").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("year", "month").parquet(f"{folder}/counts"))


def run_daily_punch_counts(spark: SparkSession, stream: DataFrame, folder: str, checkpoint: str,
                           lag_days: int = 3):
    """Count records per work date and source, publishing a date once it is closed.

    A date closes when the latest arrival time seen passes midnight of
    ``date + lag_days``: no on-time record for it can arrive any more. Each
    micro-batch stores its ids, its dates and its latest arrival time by batch
    id, then republishes the months holding a date it touched or newly closed;
    late records of a published date update its ``late_dropped``. What a batch
    closes is told from the other batches' arrival times, so a replayed batch
    closes the same dates again. ``publish_open_dates`` ends a finished input.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        ids = batch.select("timesheet_id", "date", "source", is_blank("checkout").alias("is_open"),
                           (~on_time(lag_days)).alias("late"), "recorded_at").persist()
        w0 = _read_batches(spark, f"{folder}/progress", PROGRESS_SCHEMA).where(
            F.col("batch_id") != batch_id).agg(F.max("max_recorded_at")).first()[0]
        own = ids.agg(F.max("recorded_at")).first()[0]
        _write_batch(ids.drop("recorded_at").withColumns(
            {"year": F.year("date"), "month": F.month("date")}), f"{folder}/ids", batch_id, ("year", "month"))
        _write_batch(ids.select("date").distinct(), f"{folder}/dates", batch_id)
        _write_batch(ids.agg(F.max("recorded_at").alias("max_recorded_at")), f"{folder}/progress", batch_id)
        ids.unpersist()
        if own is None:
            return
        w1 = max(own, w0 or own)
        closed = _closes(lag_days) <= F.lit(w1)
        known = _read_batches(spark, f"{folder}/dates", DATE_SCHEMA)
        touched = F.col("batch_id") == batch_id
        newly_closed = _closes(lag_days) > F.lit(w0) if w0 is not None else F.lit(True)
        _publish_counts(spark, folder, known.where(closed & (touched | newly_closed)), closed)

    return run_available(stream.writeStream.foreachBatch(handle), checkpoint)


def publish_open_dates(spark: SparkSession, folder: str) -> None:
    """Publish the dates still open once the input is finished and no further record will arrive."""
    _publish_counts(spark, folder, _stored(spark, f"{folder}/dates", DATE_SCHEMA), F.lit(True))


def read_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{folder}/counts"
    if not fs.exists(spark, path):
        return spark.createDataFrame([], COUNT_SCHEMA)
    return spark.read.schema(COUNT_SCHEMA).parquet(path).select(*COUNT_SCHEMA.fieldNames())
