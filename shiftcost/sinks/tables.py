"""Writing and reading report tables.

The main report table is Parquet partitioned by ``year`` and ``month``, so a
load rewrites only the months it touches and readers prune the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shiftcost import schemas
from shiftcost.sinks import fs

PARTITIONS = ("year", "month")


def read_folder(spark: SparkSession, path: str, schema: T.StructType = schemas.REPORT) -> DataFrame:
    """Read a Parquet table folder with a declared schema; an absent folder reads as empty."""
    if not fs.exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = PARTITIONS) -> None:
    """Replace everything stored at ``path`` with ``df``.

    The overwrite is static whatever the session default, so months absent
    from ``df`` do not survive from earlier content. Rows are clustered by the
    partition columns first, so each partition folder receives one file per
    writing task instead of one per upstream task.
    """
    if partition_by:
        df = df.repartition(*partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_rows(df: DataFrame, path: str, partition_by: Sequence[str] = PARTITIONS) -> None:
    """Add ``df`` to the table by column name; existing files are left untouched."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str] = PARTITIONS) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
    (df.repartition(*partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def replace_clustered(df: DataFrame, path: str, by: str = "branch_id") -> None:
    """Replace the table at ``path`` with ``df`` laid out by ``by``.

    Rows are range-partitioned and sorted on the column, so each file holds
    a narrow, sorted range of it and readers filtering on it skip files by
    their min/max statistics.
    """
    (df.repartitionByRange(by).sortWithinPartitions(by)
     .write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path))


def delete_matching_keys(main: DataFrame, batch: DataFrame, key: Sequence[str] = schemas.REPORT_KEY) -> DataFrame:
    """Rows of ``main`` whose key is not a key of ``batch``; a null in a key never matches."""
    return main.join(batch.select(*key).distinct(), list(key), "left_anti")
