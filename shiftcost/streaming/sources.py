"""Streaming readers over landing folders of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftcost import schemas


def file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``path`` (a folder or a glob) with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def timesheet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, path, schemas.TIMESHEETS, max_files_per_trigger)


def export_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, path, schemas.TIMESHEET_EXPORTS, max_files_per_trigger)
