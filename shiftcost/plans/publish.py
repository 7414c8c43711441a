"""Publishing jobs: write a report table and record the run's quality counts."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcost import schemas
from shiftcost.operators.audits import employee_month_quality, run_quality_counts
from shiftcost.operators.costs import exact_report_from_totals, monthly_cost_hourly
from shiftcost.session import materialise
from shiftcost.sinks.tables import PARTITIONS, overwrite_table, read_folder, replace_clustered


def append_run_log(spark: SparkSession, counts: DataFrame, run_log_path: str, params: dict) -> DataFrame:
    """Append one run's counts, tagged with a run id, time and parameters; return that row as written."""
    run_id = uuid.uuid4().hex
    pairs = [x for k, v in sorted(params.items()) for x in (F.lit(k), F.lit(str(v)))]
    tagged = counts.select(
        F.lit(run_id).alias("run_id"),
        F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz").alias("run_at"),
        F.create_map(*pairs).cast("map<string,string>").alias("params"),
        *counts.columns)
    tagged.write.mode("append").parquet(run_log_path)
    return spark.read.parquet(run_log_path).where(F.col("run_id") == run_id)


def publish_exact_report(spark: SparkSession, timesheets: DataFrame, employees: DataFrame,
                         target_path: str, run_log_path: str, params: dict | None = None) -> DataFrame:
    """Compute the exact report, replace the table at ``target_path`` and log the run's counts.

    The table is partitioned by ``year``/``month`` and holds one row per
    ``(year, month, branch_id)``. Totals per employee and month are stored once and
    feed both the report and the counts, so a retried task counts nothing twice.
    Returns the table as written.
    """
    months = materialise(employee_month_quality(timesheets), "exact_report")
    overwrite_table(exact_report_from_totals(months, employees), target_path, PARTITIONS)
    written = read_folder(spark, target_path, schemas.REPORT)
    append_run_log(spark, run_quality_counts(months, timesheets, employees, written), run_log_path, params or {})
    return written


def publish_hourly_report(spark: SparkSession, timesheets: DataFrame, employees: DataFrame,
                          target_path: str) -> DataFrame:
    """Replace the table at ``target_path`` wholly with the hourly report, laid out by ``branch_id``."""
    replace_clustered(monthly_cost_hourly(timesheets, employees), target_path, "branch_id")
    return read_folder(spark, target_path, schemas.HOURLY_REPORT)
