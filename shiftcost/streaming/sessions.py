"""Bursts in which timesheet records reach the system, followed as a stream."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcost.operators.employees import latest_employee_version
from shiftcost.streaming.jobs import run_available
from shiftcost.streaming.sources import file_stream

CLOCK_SCHEMA = "arrived timestamp"
SESSION_SCHEMA = "branch_id long, session_start timestamp, session_end timestamp, records long"
# How far records may arrive out of order.
DELAY = dt.timedelta(minutes=10)
# Lets tasks join neighbouring records before these are shuffled by branch.
MERGE_FIRST = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def advance_clock(spark: SparkSession, clock_path: str, arrived: dt.datetime) -> None:
    """Tell the stream that every record up to ``arrived`` has been handed over, as a feed that is quiet cannot."""
    spark.createDataFrame([(arrived,)], CLOCK_SCHEMA).write.mode("append").parquet(clock_path)


def end_of_input(latest: dt.datetime, gap_minutes: int) -> dt.datetime:
    """A time that ends every session whose last record arrived at ``latest``."""
    return latest + dt.timedelta(minutes=gap_minutes) + 2 * DELAY


def run_upload_sessions(spark: SparkSession, stream: DataFrame, clock_path: str, employees: DataFrame, out_path: str,
                        checkpoint: str, gap_minutes: int = 30):
    """Append each branch's sessions to ``out_path`` once no further record can join them.

    A session ends with a pause of more than ``gap_minutes``. Records delivered again
    count once. Open sessions are held in the checkpoint and end when later records, of any
    branch, or the clock (see ``advance_clock``) show that time has passed. Unknown employees and
    those without a branch share the null branch.

    A branch's sessions are put together by one task. It gets the parts of sessions that other
    tasks have joined already, not every record of the branch.
    """
    homes = latest_employee_version(employees).select(F.col("employe_id").alias("employee_id"), "branch_id")
    records = (stream.select("employee_id", "timesheet_id", F.col("recorded_at").cast("timestamp").alias("arrived"))
               .join(homes, "employee_id", "left").select("branch_id", "timesheet_id", "arrived", F.lit(True).alias("is_record")))
    clock = file_stream(spark, clock_path, CLOCK_SCHEMA).select(
        F.lit(None).cast("long").alias("branch_id"), F.lit(None).cast("long").alias("timesheet_id"), "arrived", F.lit(False).alias("is_record"))
    arrivals = (records.unionByName(clock).withWatermark("arrived", f"{int(DELAY.total_seconds())} seconds")
                .dropDuplicates(["is_record", "timesheet_id", "arrived"]))
    window = F.session_window("arrived", f"{gap_minutes} minutes")
    sessions = (arrivals.groupBy("is_record", "branch_id", window)
                .agg(F.min("arrived").alias("session_start"), F.max("arrived").alias("session_end"), F.count(F.lit(1)).alias("records"))
                .where("is_record").select("branch_id", "session_start", "session_end", "records"))
    before = spark.conf.get(MERGE_FIRST)
    spark.conf.set(MERGE_FIRST, "true")
    try:
        return run_available(sessions.writeStream.format("parquet").outputMode("append").option("path", out_path), checkpoint)
    finally:
        spark.conf.set(MERGE_FIRST, before)


def read_sessions(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.schema(SESSION_SCHEMA).parquet(out_path)
