"""Loads from the daily CSV export files of remote sites."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftcost.operators.audits import as_datetime, recent_rows
from shiftcost.operators.costs import MONTH_KEY, attach_roster, exact_report_from_totals, monthly_cost_exact
from shiftcost.operators.dedup import PUNCH_COLUMNS, kept_punches
from shiftcost.operators.shifts import exact_hours
from shiftcost.plans.loads import keyed_replace, read_main
from shiftcost.plans.named_tables import replace_by_key_in_table
from shiftcost.session import materialise
from shiftcost.sinks import fs
from shiftcost.sinks.tables import overwrite_table, read_folder
from shiftcost.schemas import EMPLOYEES, EXPORT_RECORD, TIMESHEETS
from shiftcost.sources.csv_files import csv_scan
from shiftcost.sources.exports import (
    PARSED_COLUMNS, QUARANTINE_COLUMNS, classify_lines, export_records_as_timesheets, latest_export_records,
    latest_per_export, parse_export_lines, quarantine_export_lines, record_versions,
)

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("export_date", T.DateType()),
])

RECORDS_SCHEMA = T.StructType(list(EXPORT_RECORD.fields) + [
    T.StructField("export_date", T.DateType()), T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()), T.StructField("id_bucket", T.LongType()),
])


def split_day(lines: DataFrame, day) -> tuple[DataFrame, DataFrame]:
    """Parsed and quarantined lines of the files exported on ``day`` (all sites)."""
    d = as_datetime(day).date()
    stamp = d.strftime("%Y%m%d")
    day_lines = lines.where(F.col("file_name").endswith(f"_{stamp}.csv"))
    classified = classify_lines(day_lines).where(F.col("export_date") == F.lit(d))
    parsed = classified.where(F.col("kind") == "parsed").select(*PARSED_COLUMNS)
    bad = classified.where(F.col("kind") == "quarantined").select(*QUARANTINE_COLUMNS, "export_date")
    return parsed, bad


def ingest_export_lines(spark: SparkSession, lines: DataFrame, records_path: str, quarantine_path: str) -> DataFrame:
    """Parse export lines into a typed records table and their failures into a quarantine table.

    Returns the records table as written. Both tables are written from the
    same classification, so every line is either skipped, parsed or
    quarantined.
    """
    classified = classify_lines(lines).where(F.col("kind") != "skipped")
    (classified.where(F.col("kind") == "quarantined").select(*QUARANTINE_COLUMNS)
     .write.mode("overwrite").parquet(quarantine_path))
    (classified.where(F.col("kind") == "parsed").select(*PARSED_COLUMNS)
     .write.mode("overwrite").parquet(records_path))
    parsed_schema = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
                                  T.StructField("export_date", T.DateType())] + list(EXPORT_RECORD.fields))
    return spark.read.schema(parsed_schema).parquet(records_path).select(*PARSED_COLUMNS)


def write_quarantine(bad: DataFrame, quarantine_path: str, day) -> None:
    """Replace the quarantine rows of one export day, also by none (a rerun rewrites, never doubles)."""
    bad.drop("export_date").write.mode("overwrite").parquet(f"{quarantine_path}/export_date={as_datetime(day).date()}")


def daily_csv_load(spark: SparkSession, lines: DataFrame, employees: DataFrame, main_path: str,
                   quarantine_path: str, day) -> DataFrame:
    """Load one export day: parse its files, quarantine bad lines, report recent records, keyed replace.

    Records with a work date on or after ``day`` form the batch, computed like
    the exact report. A day without files or valid rows leaves the main
    table unchanged. A failure raises; nothing is swallowed.
    """
    d = as_datetime(day).date()
    parsed, bad = split_day(lines, d)
    write_quarantine(bad, quarantine_path, d)
    records = export_records_as_timesheets(parsed.where(F.col("date") >= F.lit(d)))
    keyed_replace(spark, monthly_cost_exact(records, employees), main_path)
    return read_main(spark, main_path)


IDS_PER_PARTITION = 10_000_000
TASKS_PER_PARTITION = 20


def merge_latest_records(spark: SparkSession, parsed: DataFrame, records_path: str,
                         ids_per_partition: int = IDS_PER_PARTITION) -> DataFrame:
    """Upsert parsed export records into a records table, keeping each id's latest export."""
    return merge_records(spark, parsed, records_path, latest_export_records, ids_per_partition)


def extend_record_history(spark: SparkSession, parsed: DataFrame, history_path: str,
                          ids_per_partition: int = IDS_PER_PARTITION) -> DataFrame:
    """Add parsed export records to a stored history and return every record's versions.

    The history keeps one row per record and export date, so a file that arrives late
    takes its place between exports that are already stored, and one applied twice changes nothing.
    """
    return record_versions(merge_records(spark, parsed, history_path, latest_per_export, ids_per_partition))


def merge_records(spark: SparkSession, parsed: DataFrame, records_path: str, keep: Callable[[DataFrame], DataFrame],
                  ids_per_partition: int = IDS_PER_PARTITION) -> DataFrame:
    """Merge parsed export records into a records table, of which ``keep`` selects the rows that stay.

    The records table is partitioned by id range (``timesheet_id //
    ids_per_partition``). Record ids rise with arrival, so a day's exports
    touch only a few recent ranges: only those partitions are read (the
    semi join on the partition column lets Spark prune the rest), merged and
    rewritten. Applying the same rows again changes nothing.

    The merged partitions are staged before the table is touched. While they
    replace the table's, the staged copy may be the only full one, so a run
    that finds a complete staged copy puts that in place first.
    """
    finish_merge(spark, records_path)
    id_range = F.floor(F.col("timesheet_id") / F.lit(ids_per_partition)).cast("bigint")
    new = parsed.withColumn("id_bucket", id_range)
    cols = [f.name for f in RECORDS_SCHEMA.fields]
    existing = read_folder(spark, records_path, RECORDS_SCHEMA)
    touched = new.select("id_bucket").distinct()
    current = existing.join(touched, "id_bucket", "left_semi")
    merged = keep(current.select(*cols).unionByName(new.select(*cols)))
    merged = merged.withColumn("id_bucket", id_range)
    # One shuffle by parts of a range, so that several tasks share a folder and each writes one file to it.
    part = F.pmod(F.hash("timesheet_id"), F.lit(TASKS_PER_PARTITION))
    (merged.select(*cols).repartition("id_bucket", part)
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("id_bucket")
     .parquet(records_staging_path(records_path)))
    finish_merge(spark, records_path)
    return read_folder(spark, records_path, RECORDS_SCHEMA).drop("id_bucket")


def records_staging_path(records_path: str) -> str:
    return records_path.rstrip("/") + "._staging"


def finish_merge(spark: SparkSession, records_path: str) -> None:
    """Put a completely staged merge in place; an incomplete one never touched the table and is written anew."""
    staged = records_staging_path(records_path)
    if fs.is_complete(spark, staged):
        (read_folder(spark, staged, RECORDS_SCHEMA).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("id_bucket").parquet(records_path))
        fs.remove(spark, staged)


def report_from_csv(spark: SparkSession, timesheets_path: str, employees_path: str, as_of=None,
                    line_breaks: bool = True) -> DataFrame:
    """The exact report over CSV files of timesheets and employees, both read with their declared schemas.

    With ``as_of``, only timesheets that are recent then count. ``line_breaks`` says whether
    quoted texts may hold line breaks; without them, tasks share large files.
    """
    timesheets = csv_scan(spark, timesheets_path, TIMESHEETS, empty_is_missing=True, line_breaks=line_breaks)
    employees = csv_scan(spark, employees_path, EMPLOYEES, empty_is_missing=True, line_breaks=line_breaks)
    if as_of is not None:
        timesheets = recent_rows(timesheets, as_of)
    return monthly_cost_exact(timesheets, employees)


def load_csv_tables(spark: SparkSession, timesheets_path: str, employees_path: str, main_path: str, as_of=None) -> DataFrame:
    """Compute the exact report from CSV files and replace its keys in the main table's folder.

    An unreadable file ends the run before the main table is touched.
    """
    keyed_replace(spark, report_from_csv(spark, timesheets_path, employees_path, as_of), main_path)
    return read_main(spark, main_path)


def load_csv_into_table(spark: SparkSession, timesheets_path: str, employees_path: str, main: str, staging: str,
                        as_of=None) -> DataFrame:
    """The daily run from files to a named main table, through a named staging table.

    An unreadable file ends the run while the batch is staged, before the main table is touched.
    """
    replace_by_key_in_table(spark, report_from_csv(spark, timesheets_path, employees_path, as_of), main, staging)
    return spark.table(main)


def all_sites_monthly_cost(spark: SparkSession, timesheets: DataFrame, lines: DataFrame, employees: DataFrame, report_path: str,
                           quarantine_path: str) -> DataFrame:
    """The exact report over central timesheets and the latest records of remote sites, written as a table.

    Records of both origins share duplicate groups. Where they share an id, both stay apart
    and the central one comes first. ``remote_hours`` is the part of the hours that remote
    records bring. Lines that cannot be parsed go to the quarantine table. Lines are checked once and stored
    with the outcome, for the quarantine and the records.
    """
    lines = materialise(classify_lines(lines), "all_sites")
    quarantine_export_lines(lines).write.mode("overwrite").parquet(quarantine_path)
    remote = latest_export_records(parse_export_lines(lines))
    # Twice the id, plus one for remote records, keeps the order of ids and tells origins apart.
    records = [df.select(*PUNCH_COLUMNS).withColumn("timesheet_id", 2 * F.col("timesheet_id") + is_remote)
               for is_remote, df in enumerate((timesheets, remote))]
    shifts = exact_hours(kept_punches(records[0].unionByName(records[1]))).where(F.col("employee_id").isNotNull())
    months = materialise(shifts.groupBy("employee_id", "year", "month").agg(
        F.sum("shift_s").alias("shift_s"),
        F.sum(F.when(F.pmod("timesheet_id", F.lit(2)) == 1, F.col("shift_s"))).alias("remote_s")), "all_sites")
    remote_hours = (attach_roster(months, employees, "inner").where("branch_id IS NOT NULL AND salary IS NOT NULL")
                    .groupBy(*MONTH_KEY).agg((F.coalesce(F.sum("remote_s"), F.lit(0)) / F.lit(3600.0)).alias("remote_hours")))
    report = exact_report_from_totals(months, employees).join(remote_hours, MONTH_KEY)
    overwrite_table(report, report_path)
    return spark.read.parquet(report_path).select(*report.columns)
