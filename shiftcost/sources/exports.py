"""Daily CSV export files from remote sites, read from their raw lines.

The lines arrive as ``(file_name, line_no, line)``. Parsing is done with
column expressions so that every line is handled in parallel and a bad line
becomes a quarantine row with a reason instead of failing the read or being
dropped silently. Nothing is inferred: the record schema is declared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HEADER = "timesheet_id,employee_id,date,checkin,checkout"
FIELDS = 5
BOM = "\ufeff"
REASONS = ("field_count", "bad_id", "bad_employee_id", "bad_date")


def _field(parts: Column, i: int) -> Column:
    """Field ``i``, trimmed of blanks and of one pair of enclosing double quotes."""
    return F.regexp_replace(F.trim(F.get(parts, i)), r'^"(.*)"$', "$1")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Split, clean and check every export line.

    Adds ``kind`` ('skipped', 'parsed' or 'quarantined'), ``reason`` (the
    first failing check) and the typed record columns of parsed lines.

    The outcome is exploded from an array of one, because Spark does not push filters below that.
    A filter on ``kind`` would otherwise repeat the splitting and cleaning of a line in each of its checks.
    Lines that already have a ``kind`` are returned as they are.
    """
    if "kind" in lines.columns:
        return lines
    df = lines.withColumn("_nb", F.when(F.startswith("line", F.lit(BOM)),
                                        F.substring("line", 2, 1 << 30)).otherwise(F.col("line")))
    df = df.withColumn("_clean", F.when(F.endswith("_nb", F.lit("\r")),
                                        F.expr("substring(_nb, 1, length(_nb) - 1)")).otherwise(F.col("_nb")))
    df = df.withColumn("_parts", F.split("_clean", ",", -1))
    ts_id, emp, date, cin, cout = (_field(F.col("_parts"), i) for i in range(FIELDS))
    df = df.withColumns({"_id": ts_id, "_emp": emp, "_date": date, "_in": cin, "_out": cout})
    skipped = (F.trim("_clean") == "") | (F.col("_clean") == HEADER)
    digits = r"^[0-9]+\z"  # unlike $, \z does not match before a final line break
    date_ok = F.col("_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    df = df.withColumns({
        "_parsed_date": F.when(date_ok, F.try_to_date(F.col("_date"), "yyyy-MM-dd")),
        "_id_val": F.when(F.col("_id").rlike(digits), F.col("_id").try_cast("bigint")),
        "_emp_val": F.when(F.col("_emp").rlike(digits), F.col("_emp").try_cast("bigint")),
    })
    id_val, emp_val, parsed_date = F.col("_id_val"), F.col("_emp_val"), F.col("_parsed_date")
    reason = (F.when(F.size("_parts") != FIELDS, F.lit("field_count"))
              .when(id_val.isNull(), F.lit("bad_id"))
              .when((F.col("_emp") != "") & emp_val.isNull(), F.lit("bad_employee_id"))
              .when(parsed_date.isNull(), F.lit("bad_date")))
    df = df.withColumns({"_reason": F.when(~skipped, reason), "_skipped": skipped})
    kind = (F.when(F.col("_skipped"), F.lit("skipped"))
            .when(F.col("_reason").isNull(), F.lit("parsed")).otherwise(F.lit("quarantined")))
    export_date = F.try_to_date(F.regexp_extract("file_name", r"_([0-9]{8})\.csv$", 1), "yyyyMMdd")
    outcome = {
        "kind": kind,
        "reason": F.col("_reason"),
        "export_date": export_date,
        "timesheet_id": id_val,
        "employee_id": emp_val,
        "date": parsed_date,
        "checkin": F.when(F.col("_in") != "", F.col("_in")),
        "checkout": F.when(F.col("_out") != "", F.col("_out")),
    }
    one = F.explode(F.array(F.struct(*[value.alias(name) for name, value in outcome.items()])))
    return df.select(*lines.columns, one.alias("_outcome")).select(*lines.columns, "_outcome.*")


PARSED_COLUMNS = ["file_name", "line_no", "export_date", "timesheet_id", "employee_id", "date",
                  "checkin", "checkout"]
QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Typed timesheet records of the lines that parse."""
    return classify_lines(lines).where(F.col("kind") == "parsed").select(*PARSED_COLUMNS)


def quarantine_export_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither skipped nor parsed, unchanged, with the first failing check."""
    return classify_lines(lines).where(F.col("kind") == "quarantined").select(*QUARANTINE_COLUMNS)


def latest_export_records(parsed: DataFrame) -> DataFrame:
    """Per ``timesheet_id``, the version from the latest export.

    Ties on the export date go to the greatest line number, then the greatest
    file name. ``max_by`` over that total order is associative, so applying
    files one at a time, in any grouping, ends in the same table.
    """
    order = F.struct("export_date", "line_no", "file_name")
    cols = ["timesheet_id", "employee_id", "date", "checkin", "checkout", "export_date", "file_name", "line_no"]
    best = parsed.groupBy("timesheet_id").agg(F.max_by(F.struct(*cols), order).alias("r"))
    return best.select(*[F.col("r")[c].alias(c) for c in cols])


def latest_per_export(parsed: DataFrame) -> DataFrame:
    """Per ``timesheet_id`` and export date, the row with the greatest line number, then file name."""
    cols = ["timesheet_id", "employee_id", "date", "checkin", "checkout", "export_date", "file_name", "line_no"]
    best = parsed.groupBy("timesheet_id", "export_date").agg(F.max_by(F.struct(*cols), F.struct("line_no", "file_name")).alias("r"))
    return best.select("r.*")


def record_versions(exports: DataFrame) -> DataFrame:
    """The versions of every record, given one row per record and export date.

    A version begins with the first export of its content and is valid until the next
    version begins; the last one's ``valid_to`` is null. Content that comes back after a
    change is a new version, and an export without the record ends nothing.
    """
    content = F.struct("employee_id", "date", "checkin", "checkout")
    exported = Window.partitionBy("timesheet_id").orderBy("export_date")
    begins = F.lag("export_date").over(exported).isNull() | ~F.lag(content).over(exported).eqNullSafe(content)
    return (exports.withColumn("_begins", begins).where("_begins")
            .select("timesheet_id", F.col("export_date").alias("valid_from"), F.lead("export_date").over(exported).alias("valid_to"),
                    "employee_id", "date", "checkin", "checkout"))


def export_records_as_timesheets(parsed: DataFrame) -> DataFrame:
    """Parsed export records shaped like the ``timesheets`` table (extra columns null)."""
    return parsed.select(
        "timesheet_id", "employee_id", "date", "checkin", "checkout",
        F.lit(None).cast("timestamp_ntz").alias("recorded_at"),
        F.lit(None).cast("string").alias("source"), F.lit(None).cast("string").alias("note"))
