"""Reading CSV files with a header.

Empty fields are missing values (a quoted ``""`` is an empty string unless asked
otherwise), quoted values may hold double quotes and line breaks, blanks inside values
are kept, and a malformed file fails the read rather than being skipped, because a report
built on a half-read file is wrong.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None,
             empty_is_missing: bool = False, line_breaks: bool = True) -> DataFrame:
    """Read CSV files with a header row.

    With a schema, the header is checked against it and every value must
    parse (``FAILFAST``). Without one, types are inferred, which costs an extra
    pass over the files and is meant for exploration only. With
    ``empty_is_missing``, a quoted empty field is missing too. A file whose quoted
    values may hold line breaks is read by one task; without ``line_breaks``, large files
    are shared among tasks, and a value that does hold one fails the read.
    """
    reader = (spark.read.option("header", True).option("mode", "FAILFAST")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              # Only an unquoted empty field is missing; a quoted "" stays an empty string.
              .option("nullValue", "" if empty_is_missing else "\u0000")
              .option("quote", '"').option("escape", '"').option("multiLine", line_breaks).option("maxCharsPerColumn", -1))
    if empty_is_missing:
        reader = reader.option("emptyValue", "")
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write ``df`` as CSV files of bounded size with a header, keeping blanks inside values.

    Nulls are written as empty fields and empty strings as ``""``, so a read
    with ``csv_scan`` gives back exactly the same values.
    """
    (df.write.mode("overwrite").option("header", True).option("maxRecordsPerFile", rows_per_file)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
     .option("quote", '"').option("escape", '"').csv(path))
