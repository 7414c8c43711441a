"""Export-line parsing, the quarantine partition law, latest-version merges and CSV reads."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shiftcost import schemas
from shiftcost.plans import csv_load
from shiftcost.sources import csv_scan
from shiftcost.sources.exports import classify_lines, latest_export_records, parse_export_lines
from shiftcost.sources.tables import read_table
from tests.conftest import assert_same_rows, sf

D = dt.date
F1 = "site-001/timesheets_20240105.csv"

# Made-up export lines covering the dirty cases a site can send.
LINES = [
    (F1, 1, "\ufefftimesheet_id,employee_id,date,checkin,checkout\r"),
    (F1, 2, "1,7,2024-01-05,08:00:00,17:00:00\r"),
    (F1, 3, '"2", "8" ,"2024-01-05","08:00:00",""'),
    (F1, 4, "   "),
    (F1, 5, "timesheet_id,employee_id,date,checkin,checkout"),
    (F1, 6, "3,,2024-01-05, 9:00:00 ,"),
    (F1, 7, "TS-4,7,2024-01-05,08:00:00,17:00:00"),
    (F1, 8, "5,x7,2024-01-05,08:00:00,17:00:00"),
    (F1, 9, "6,7,2024-02-30,08:00:00,17:00:00"),
    (F1, 10, "7,7,03/05/2024,08:00:00,17:00:00"),
    (F1, 11, "8,7,2024-01-05,08:00:00,17:00:00,extra"),
    (F1, 12, "9,7,2024-01-05,08:00:00"),
    (F1, 13, ",7,2024-01-05,08:00:00,17:00:00"),
    (F1, 14, ""),
    (F1, 15, '"10\r",7,2024-01-05,08:00:00,17:00:00'),
    (F1, 16, '11,"7\n",2024-01-05,08:00:00,17:00:00'),
    (F1, 17, '12,7,"2024-01-05\r",08:00:00,17:00:00'),
]


def lines_df(spark, rows=LINES):
    return spark.createDataFrame(rows, schemas.TIMESHEET_EXPORTS)


def test_parse_and_quarantine(spark):
    got = {r.line_no: (r.kind, r.reason) for r in classify_lines(lines_df(spark)).collect()}
    assert got == {
        1: ("skipped", None), 2: ("parsed", None), 3: ("parsed", None), 4: ("skipped", None),
        5: ("skipped", None), 6: ("parsed", None), 7: ("quarantined", "bad_id"),
        8: ("quarantined", "bad_employee_id"), 9: ("quarantined", "bad_date"), 10: ("quarantined", "bad_date"),
        11: ("quarantined", "field_count"), 12: ("quarantined", "field_count"), 13: ("quarantined", "bad_id"),
        14: ("skipped", None), 15: ("quarantined", "bad_id"), 16: ("quarantined", "bad_employee_id"),
        17: ("quarantined", "bad_date")}
    parsed = {r.line_no: r for r in parse_export_lines(lines_df(spark)).collect()}
    assert parsed[2].timesheet_id == 1 and parsed[2].checkout == "17:00:00"
    assert parsed[3].employee_id == 8 and parsed[3].checkout is None and parsed[3].export_date == D(2024, 1, 5)
    assert parsed[6].employee_id is None and parsed[6].checkin == "9:00:00"


def test_lines_partition_the_table(spark):
    lines = read_table(spark, sf("sf0.01"), "timesheet_exports")
    kinds = classify_lines(lines).groupBy("kind").count().collect()
    assert sum(r["count"] for r in kinds) == lines.count()


def test_latest_merge_file_at_a_time_equals_all_at_once(spark, scratch):
    lines = read_table(spark, sf("sf0.001"), "timesheet_exports")
    parsed = parse_export_lines(lines).persist()
    want = latest_export_records(parsed).collect()
    days = sorted(r.export_date for r in parsed.select("export_date").distinct().collect())
    path = f"{scratch}/records"
    # Apply a handful of export days one at a time, then everything, then one day again.
    for d in days[:3]:
        csv_load.merge_latest_records(spark, parsed.where(F.col("export_date") == d), path)
    csv_load.merge_latest_records(spark, parsed, path)
    got = csv_load.merge_latest_records(spark, parsed.where(F.col("export_date") == days[1]), path)
    assert_same_rows(got.collect(), want)


def test_daily_csv_load_rerun_and_empty_day(spark, scratch):
    d = sf("sf0.001")
    lines, emp = read_table(spark, d, "timesheet_exports"), read_table(spark, d, "employees")
    bmc = read_table(spark, d, "branch_month_costs")
    from shiftcost.plans import loads
    main, quarantine = f"{scratch}/main", f"{scratch}/q"
    loads.initialise_main(spark, bmc, main)
    first = csv_load.daily_csv_load(spark, lines, emp, main, quarantine, D(2024, 3, 4)).collect()
    again = csv_load.daily_csv_load(spark, lines, emp, main, quarantine, D(2024, 3, 4)).collect()
    assert_same_rows(again, first)
    none = csv_load.daily_csv_load(spark, lines, emp, main, quarantine, D(2030, 1, 1)).collect()
    assert_same_rows(none, first)


def test_csv_scan_round_trip_keeps_nulls(spark, scratch):
    path = f"{scratch}/ts.csv"
    with open(path, "w") as fh:
        fh.write("timesheet_id,employee_id,date,checkin,checkout\n1,7,2024-01-05,08:00:00,\n2,,2024-01-06,,17:00:00\n")
    got = csv_scan(spark, path, schemas.EXPORT_RECORD).orderBy("timesheet_id").collect()
    assert [tuple(r) for r in got] == [(1, 7, D(2024, 1, 5), "08:00:00", None), (2, None, D(2024, 1, 6), None, "17:00:00")]


def test_csv_scan_missing_file_raises(spark, scratch):
    with pytest.raises(Exception):
        csv_scan(spark, f"{scratch}/absent.csv", schemas.EXPORT_RECORD).collect()
