"""Reading the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftcost import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` and project it onto the declared schema.

    Only declared columns are selected, cast to their declared types, so a
    wider file still yields the schema every operator expects and Parquet
    column pruning applies to whatever a query reads afterwards.
    """
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    schema = schemas.TABLES.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a table registered in the session catalog (``FROM <table>``)."""
    return spark.table(name)


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Register Parquet data at ``path`` as an external catalog table ``name`` (its files stay where they are)."""
    spark.catalog.createTable(name, path=path, source="parquet")
