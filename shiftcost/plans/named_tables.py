"""Refreshing both reports as named catalog tables.

The exact report goes into its main table by keyed replace: the batch is written
to a named staging table, merged with the rows that stay, and the merged rows
replace what the main table held. The main table may have been made by any tool. If it
is partitioned by year or month, only the partitions that the batch touches are merged and
replaced; any other table is merged and replaced whole. The overwrite mode is set
for each write, so session defaults never decide which rows survive.

A table appears in the catalog only once it is completely written, so a merge that a
stopped run left behind is whole and is put in place first. Staging tables are dropped
after success only.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcost import schemas
from shiftcost.operators.costs import monthly_cost_exact, monthly_cost_hourly
from shiftcost.sinks.tables import PARTITIONS, delete_matching_keys

OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def write_named_table(report: DataFrame, name: str) -> None:
    """Create or replace the table ``name`` with report rows and any further columns, partitioned by year and month.

    The table keeps the option by which later overwrites replace only the months they hold.
    """
    further = [column for column in report.columns if column not in schemas.REPORT_COLUMNS]
    (report.select(*schemas.REPORT_COLUMNS, *further).repartition(*PARTITIONS).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITIONS).format("parquet").saveAsTable(name))


@contextmanager
def overwriting(spark: SparkSession, mode: str) -> Iterator[None]:
    """Within the block, overwrites replace whole tables ('static') or only the partitions they hold ('dynamic')."""
    before = spark.conf.get(OVERWRITE_MODE)
    spark.conf.set(OVERWRITE_MODE, mode)
    try:
        yield
    finally:
        spark.conf.set(OVERWRITE_MODE, before)


def month_partitions(spark: SparkSession, name: str) -> list[str]:
    """The table's partition columns if they are year, month or both, else none."""
    columns = [column.name for column in spark.catalog.listColumns(name) if column.isPartition]
    return columns if set(columns) <= set(PARTITIONS) else []


def _put_in_place(spark: SparkSession, main: str, staging: str) -> None:
    merged = f"{staging}_merged"
    if not spark.catalog.tableExists(merged):
        return
    if spark.catalog.tableExists(main):
        columns = spark.table(main).columns  # insertInto goes by position
        with overwriting(spark, "dynamic" if month_partitions(spark, main) else "static"):
            spark.table(merged).select(*columns).write.mode("overwrite").insertInto(main)
    else:
        write_named_table(spark.table(merged), main)
    spark.sql(f"DROP TABLE {merged}")
    spark.sql(f"DROP TABLE IF EXISTS {staging}")


def replace_by_key_in_table(spark: SparkSession, batch: DataFrame, main: str, staging: str) -> None:
    """Replace the batch's keys in the table ``main``, which is created if it does not exist.

    All other rows stay, whoever made the table. Columns that the batch lacks are null in its rows.
    """
    _put_in_place(spark, main, staging)
    write_named_table(batch, staging)
    merged = spark.table(staging)
    if spark.catalog.tableExists(main):
        stored, partitions = spark.table(main), month_partitions(spark, main)
        if partitions:
            stored = stored.join(merged.select(*partitions).distinct(), partitions, "left_semi")
        merged = delete_matching_keys(stored, merged).unionByName(merged, allowMissingColumns=True)
    write_named_table(merged, f"{staging}_merged")
    _put_in_place(spark, main, staging)


def refresh_reports(spark: SparkSession, timesheets: DataFrame, employees: DataFrame, main: str, staging: str,
                    hourly: str) -> DataFrame:
    """Load the exact report into ``main`` by key and replace ``hourly`` wholly; returns what both then hold.

    The hourly table is laid out by branch. ``report`` tells the rows apart;
    columns that the hourly report lacks are null.
    """
    replace_by_key_in_table(spark, monthly_cost_exact(timesheets, employees), main, staging)
    (monthly_cost_hourly(timesheets, employees).repartitionByRange("branch_id").sortWithinPartitions("branch_id")
     .write.mode("overwrite").format("parquet").saveAsTable(hourly))
    exact = spark.table(main).select(F.lit("exact").alias("report"), *schemas.REPORT_COLUMNS)
    both = exact.unionByName(spark.table(hourly).withColumn("report", F.lit("hourly")), allowMissingColumns=True)
    return both.select("report", *schemas.REPORT_COLUMNS)
