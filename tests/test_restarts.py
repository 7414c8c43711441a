"""Jobs that stop halfway, inputs without good or bad rows, and values that are hard to store.

All rows are made up for the tests.
"""

import datetime as dt
import os

import pytest

from shiftcost import schemas
from shiftcost.functions import clock
from shiftcost.operators.costs import monthly_cost_exact
from shiftcost.plans import csv_load, loads, named_tables, publish
from shiftcost.sinks import tables as sinks
from shiftcost.sources.csv_files import csv_scan, write_csv
from shiftcost.streaming import jobs
from shiftcost.streaming.sources import export_line_stream, timesheet_stream
from tests.conftest import assert_same_rows
from tests.fixtures import EXACT_RESULT, HOURLY_RESULT, employees_df, timesheets_df

D, T = dt.date, dt.datetime


def land(spark, folder, name, rows, schema):
    """One more file for a stream to find."""
    import pyarrow.parquet as pq
    os.makedirs(folder, exist_ok=True)
    pq.write_table(spark.createDataFrame(rows, schema).toArrow(), f"{folder}/{name}.parquet", coerce_timestamps="us")


def punch(i, day, arrived, source="kiosk", checkout="17:00:00"):
    return (i, 1, D(2024, 1, day), "08:00:00", checkout, arrived, source, None)


def replay_last_batch(checkpoint):
    last = max(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{checkpoint}/commits/{name}"):
            os.remove(f"{checkpoint}/commits/{name}")


def test_daily_counts_survive_a_replay_and_end_with_open_dates(spark, scratch):
    landing, out, cp = f"{scratch}/in", f"{scratch}/out", f"{scratch}/cp"
    run = lambda: jobs.run_daily_punch_counts(spark, timesheet_stream(spark, landing, 1), out, cp, lag_days=3)
    land(spark, landing, "a", [punch(1, 1, T(2024, 1, 1, 9)), punch(1, 1, T(2024, 1, 1, 9)), punch(2, 1, T(2024, 1, 1, 9), None, " ")], schemas.TIMESHEETS)
    run()
    assert jobs.read_daily_counts(spark, out).count() == 0
    land(spark, landing, "b", [punch(3, 4, T(2024, 1, 4, 9)), punch(4, 1, T(2024, 1, 9, 9)), punch(5, 9, T(2024, 1, 9, 9))], schemas.TIMESHEETS)
    run()
    closed = [(D(2024, 1, 1), "kiosk", 1, 0, 1), (D(2024, 1, 1), None, 1, 1, 0), (D(2024, 1, 4), "kiosk", 1, 0, 0)]
    assert_same_rows(jobs.read_daily_counts(spark, out).collect(), closed)
    replay_last_batch(cp)
    run()
    assert_same_rows(jobs.read_daily_counts(spark, out).collect(), closed)
    jobs.publish_open_dates(spark, out)
    assert_same_rows(jobs.read_daily_counts(spark, out).collect(), [*closed, (D(2024, 1, 9), "kiosk", 1, 0, 0)])


def test_live_report_starts_with_a_batch_of_late_rows(spark, scratch):
    landing, out, cp = f"{scratch}/in", f"{scratch}/out", f"{scratch}/cp"
    run = lambda: jobs.run_monthly_cost(spark, timesheet_stream(spark, landing, 1), employees_df(spark), out, cp)
    land(spark, landing, "a", [punch(1, 1, T(2024, 1, 20))], schemas.TIMESHEETS)
    run()
    assert jobs.read_report(spark, out).count() == 0 and jobs.read_late(spark, out).count() == 1
    land(spark, landing, "b", [punch(2, 2, T(2024, 1, 2))], schemas.TIMESHEETS)
    run()
    assert_same_rows(jobs.read_report(spark, out).collect(), [(2024, 1, 10, 9.0, 6000, 6000 / 9)])


def test_live_report_leaves_other_weeks_alone(spark, scratch):
    landing, out, cp = f"{scratch}/in", f"{scratch}/out", f"{scratch}/cp"
    run = lambda: jobs.run_monthly_cost(spark, timesheet_stream(spark, landing, 1), employees_df(spark), out, cp)
    files = lambda: {f"{folder}/{name}" for folder, _, names in os.walk(f"{out}/days") for name in names if name.startswith("part-")}
    land(spark, landing, "a", [punch(1, 2, T(2024, 1, 2)), punch(2, 31, T(2024, 1, 31))], schemas.TIMESHEETS)
    run()
    before = files()
    land(spark, landing, "b", [punch(3, 30, T(2024, 1, 31), checkout="10:00:00"), punch(4, 31, T(2024, 1, 31))], schemas.TIMESHEETS)
    run()
    assert len(before) == 2 and len(before & files()) == 1
    want = [(2024, 1, 10, 20.0, 6000, 300.0)]  # the repeated punch of the 31st is removed
    assert_same_rows(jobs.read_report(spark, out).collect(), want)
    replay_last_batch(cp)
    run()
    assert_same_rows(jobs.read_report(spark, out).collect(), want)


def test_landing_and_ingest_into_empty_folders(spark, scratch):
    landing, out = f"{scratch}/in", f"{scratch}/out"
    land(spark, landing, "a", [punch(1, 1, T(2024, 1, 1)), punch(1, 1, T(2024, 1, 1))], schemas.TIMESHEETS)
    os.makedirs(out)  # as a failed first write leaves it
    jobs.run_redelivery_dedup(spark, timesheet_stream(spark, landing, 1), out, f"{scratch}/cp")
    assert [r.timesheet_id for r in jobs.read_landed(spark, out).collect()] == [1]
    lines = [("site-001/timesheets_20240105.csv", 1, "timesheet_id,employee_id,date,checkin,checkout"),
             ("site-001/timesheets_20240105.csv", 2, "7,1,2024-01-05,08:00:00,17:00:00")]
    land(spark, f"{scratch}/lines", "a", lines, schemas.TABLES["timesheet_exports"])
    jobs.run_csv_ingest(spark, export_line_stream(spark, f"{scratch}/lines", 1), f"{scratch}/p", f"{scratch}/q", f"{scratch}/cp2")
    assert jobs.read_parsed(spark, f"{scratch}/p").count() == 1 and jobs.read_quarantine(spark, f"{scratch}/q").count() == 0


def export(i, day=1, checkout="17:00:00"):
    return (f"site-001/timesheets_2024010{day}.csv", i, D(2024, 1, day), i, 1, D(2024, 1, 1), "08:00:00", checkout)


def test_merge_of_exports_loses_nothing_when_stopped(spark, scratch, monkeypatch):
    parsed = lambda *rows: spark.createDataFrame(rows, jobs.PARSED_SCHEMA)
    path = f"{scratch}/records"
    csv_load.merge_latest_records(spark, parsed(*(export(i) for i in (1, 2, 30_000_001, 12345678901234567))), path)
    finish, calls = csv_load.finish_merge, []

    def stop_second(*args):
        calls.append(1)
        if len(calls) == 2:  # staged, and the table's own copy is lost while being replaced
            sinks.overwrite_partitions(sinks.read_folder(spark, path, csv_load.RECORDS_SCHEMA).limit(1), path, ("id_bucket",))
            raise RuntimeError("stopped")
        finish(*args)

    monkeypatch.setattr(csv_load, "finish_merge", stop_second)
    with pytest.raises(RuntimeError):
        csv_load.merge_latest_records(spark, parsed(export(3)), path)
    monkeypatch.setattr(csv_load, "finish_merge", finish)
    got = csv_load.merge_latest_records(spark, parsed(export(1, 2, None)), path).collect()
    assert {r.timesheet_id: r.checkout for r in got} == {
        1: None, 2: "17:00:00", 3: "17:00:00", 30_000_001: "17:00:00", 12345678901234567: "17:00:00"}


@pytest.mark.parametrize("stop", ["staged", "merged", "written"])
def test_backfill_applies_a_stopped_day_once(spark, scratch, stop, monkeypatch):
    main = f"{scratch}/main"
    rows = [(1, 1, D(2024, 1, 1), "08:00:00", "17:00:00"), (2, 4, D(2024, 1, 2), "08:00:00", "16:00:00")]
    ts, emp = timesheets_df(spark, rows), employees_df(spark)
    with pytest.raises(loads.LoadInterrupted):
        loads.backfill_daily_loads(spark, ts, emp, main, D(2024, 1, 1), D(2024, 1, 2), stop_after=stop)
    applied, replace = [], loads.keyed_replace
    monkeypatch.setattr(loads, "keyed_replace", lambda *a: (applied.append(a[-1]), replace(*a)))
    got = loads.backfill_daily_loads(spark, ts, emp, main, D(2024, 1, 1), D(2024, 1, 2)).collect()
    assert applied == [D(2024, 1, 2)]
    assert_same_rows(got, [(2024, 1, 10, 9.0, 6000, 6000 / 9), (2024, 1, 20, 8.0, 8000, 1000.0)])


def test_csv_keeps_hard_values(spark, scratch):
    notes = ['say "hi"', "a,b", "line\nbreak", "back\\slash", '\\"', " outer ", "é", None, "", '"', "a\r\nb"]
    ts = spark.createDataFrame([(i, 1, D(2024, 1, 1), "08:00:00", None, T(2024, 1, 1, 1, 2, 3, 456), "x", n)
                                for i, n in enumerate(notes)], schemas.TIMESHEETS)
    write_csv(ts, f"{scratch}/csv")
    assert_same_rows(csv_scan(spark, f"{scratch}/csv", schemas.TIMESHEETS).collect(), ts.collect())
    got = {r.timesheet_id: r.note for r in csv_scan(spark, f"{scratch}/csv", schemas.TIMESHEETS, empty_is_missing=True).collect()}
    assert got == {i: n or None for i, n in enumerate(notes)}


def test_report_from_csv_files(spark, scratch):
    write_csv(timesheets_df(spark), f"{scratch}/t")
    write_csv(employees_df(spark), f"{scratch}/e")
    main = f"{scratch}/main"
    loads.initialise_main(spark, spark.createDataFrame([(2020, 1, 10, 1.0, 1, 1.0), (2020, 1, 99, 1.0, 1, 1.0)], schemas.REPORT), main)
    for _ in range(2):
        got = csv_load.load_csv_tables(spark, f"{scratch}/t", f"{scratch}/e", main).collect()
        assert_same_rows(got, [*EXACT_RESULT, (2020, 1, 99, 1.0, 1, 1.0)])


def test_named_tables_are_refreshed(spark):
    names = "restart_main", "restart_staging", "restart_hourly"
    named_tables.write_named_table(spark.createDataFrame([(2020, 1, 10, 1.0, 1, 1.0), (2018, 1, 99, 1.0, 1, 1.0)], schemas.REPORT), names[0])
    want = [("exact", *r) for r in [*EXACT_RESULT, (2018, 1, 99, 1.0, 1, 1.0)]] + [("hourly", *r[:3], None, None, r[3]) for r in HOURLY_RESULT]
    for _ in range(2):
        assert_same_rows(named_tables.refresh_reports(spark, timesheets_df(spark), employees_df(spark), *names).collect(), want)
    assert not spark.catalog.tableExists(names[1])
    named_tables.replace_by_key_in_table(spark, monthly_cost_exact(timesheets_df(spark), employees_df(spark)), "restart_new", names[1])
    assert_same_rows(spark.table("restart_new").select(*schemas.REPORT_COLUMNS).collect(), EXACT_RESULT)


@pytest.mark.parametrize("partitions", [(), ("year",), ("month", "year"), ("branch_id",)])
@pytest.mark.parametrize("default", ["static", "dynamic"])
def test_other_keys_stay_in_tables_made_elsewhere(spark, partitions, default):
    name = f"made_elsewhere_{default}_{'_'.join(partitions)}"
    stored = [("a", 2020, 1, 10, 1.0, 1, 1.0), ("b", 2020, 1, 99, 1.0, 1, 1.0), ("b", 2020, 1, 99, 1.0, 1, 1.0), ("c", 2020, 5, 10, 2.0, 2, 1.0),
              ("d", 2018, 1, 10, 3.0, 3, 1.0), ("e", 2018, 1, None, 3.0, 3, 1.0)]
    table = spark.createDataFrame(stored, "remark string, year int, month int, branch_id long, hours_diff double, salary long, salary_per_hour double")
    table.write.mode("overwrite").partitionBy(*partitions).saveAsTable(name)
    before = spark.conf.get(named_tables.OVERWRITE_MODE)
    spark.conf.set(named_tables.OVERWRITE_MODE, default)
    try:
        for _ in range(2):
            named_tables.replace_by_key_in_table(spark, monthly_cost_exact(timesheets_df(spark), employees_df(spark)), name, f"{name}_staging")
            got = spark.table(name).select(*table.columns).collect()
            assert_same_rows(got, [*stored[1:], *[(None, *row) for row in EXACT_RESULT]])
        assert spark.conf.get(named_tables.OVERWRITE_MODE) == default
    finally:
        spark.conf.set(named_tables.OVERWRITE_MODE, before)


def test_files_are_loaded_into_a_named_table(spark, scratch):
    write_csv(timesheets_df(spark), f"{scratch}/t", rows_per_file=5)
    write_csv(employees_df(spark), f"{scratch}/e")
    stored = [(2020, 1, 10, 1.0, 1, 1.0), (2019, 12, 10, 1.0, 1, 1.0)]
    spark.createDataFrame(stored, schemas.REPORT).write.mode("overwrite").saveAsTable("from_files")
    load = lambda **kw: csv_load.load_csv_into_table(spark, f"{scratch}/t", f"{scratch}/e", "from_files", "from_files_staging", **kw)
    with open(f"{scratch}/t/broken.csv", "w") as file:  # a made-up file with a bad value
        file.write(",".join(schemas.TIMESHEETS.fieldNames()) + "\nx,1,2020-01-06,,,2020-02-01T00:00:00,,\n")
    with pytest.raises(Exception):
        load()
    assert_same_rows(spark.table("from_files").collect(), stored)
    os.remove(f"{scratch}/t/broken.csv")
    for _ in range(2):  # the recency filter leaves January's last shift alone
        assert_same_rows(load(as_of="2020-01-31 12:00").collect(), [(2020, 1, 10, 8.0, 6000, 750.0), stored[1]])
    assert_same_rows(load().collect(), EXACT_RESULT)


def test_large_csv_files_are_shared_among_tasks(spark, scratch):
    write_csv(timesheets_df(spark).coalesce(1), f"{scratch}/t")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "400b")
    try:
        shared = csv_scan(spark, f"{scratch}/t", schemas.TIMESHEETS, line_breaks=False)
        assert shared.rdd.getNumPartitions() > 2 == 1 + csv_scan(spark, f"{scratch}/t", schemas.TIMESHEETS).rdd.getNumPartitions()
        assert_same_rows(shared.collect(), timesheets_df(spark).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    write_csv(timesheets_df(spark).limit(1).selectExpr("* except (note)", "'two\nlines' AS note"), f"{scratch}/breaks")
    with pytest.raises(Exception):
        csv_scan(spark, f"{scratch}/breaks", schemas.TIMESHEETS, line_breaks=False).collect()


def test_quarantine_of_a_corrected_day_is_emptied(spark, scratch):
    bad = spark.createDataFrame([("f", 1, "x", "bad id", D(2024, 1, 5))], csv_load.QUARANTINE_SCHEMA)
    for rows in (bad, bad.limit(0)):
        csv_load.write_quarantine(rows, f"{scratch}/q", D(2024, 1, 5))
    assert spark.read.schema(csv_load.QUARANTINE_SCHEMA).parquet(f"{scratch}/q").count() == 0


def test_empty_input_publishes_an_empty_report(spark, scratch):
    written = publish.publish_exact_report(spark, timesheets_df(spark).limit(0), employees_df(spark), f"{scratch}/r", f"{scratch}/log")
    log = spark.read.parquet(f"{scratch}/log").first()
    assert written.count() == 0 and (log.rows_in, log.dedup_removed, log.report_rows) == (0, 0, 0)


def test_a_line_break_after_a_punch_is_unreadable(spark):
    df = spark.createDataFrame([("08:00:00\n",), ("08:00:00",)], "c string")
    assert [r[0] for r in df.select(clock.clock_state("c")).collect()] == [clock.UNREADABLE, clock.VALID]
