"""Streaming jobs end equal to their batch definitions whatever the batching and restarts."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from shiftcost.operators import costs
from shiftcost.sources.exports import parse_export_lines, quarantine_export_lines
from shiftcost.sources.tables import read_table
from shiftcost.streaming import jobs
from shiftcost.streaming.sources import export_line_stream, timesheet_stream
from tests.conftest import assert_same_rows, sf


def _split(table: str, target: str, parts: int, name: str) -> list[str]:
    """Split one table into several landed files in shuffled row order (the stream's input)."""
    t = pq.read_table(os.path.join(sf("sf0.001"), f"{table}.parquet"))
    order = np.random.default_rng(7).permutation(t.num_rows)
    t = t.take(order)
    os.makedirs(target, exist_ok=True)
    step = (t.num_rows + parts - 1) // parts
    files = []
    for i in range(parts):
        f = os.path.join(target, f"{name}-{i:02d}.parquet")
        pq.write_table(t.slice(i * step, step), f)
        files.append(f)
    return files


@pytest.fixture()
def landed(scratch):
    """Two landing folders: the first half of the files now, the rest after a restart."""
    all_dir = f"{scratch}/all"
    files = _split("timesheets", all_dir, 6, "timesheets")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    return files, landing


def _land(files, landing):
    for f in files:
        os.link(f, os.path.join(landing, os.path.basename(f)))


def _run_twice(files, landing, run):
    _land(files[:3], landing)
    run()
    _land(files[3:], landing)
    run()
    run()


def test_redelivery_dedup(spark, scratch, landed):
    files, landing = landed
    out, cp = f"{scratch}/out", f"{scratch}/cp"
    _run_twice(files, landing, lambda: jobs.run_redelivery_dedup(
        spark, timesheet_stream(spark, landing, 1), out, cp))
    got = jobs.read_landed(spark, out)
    ts = read_table(spark, sf("sf0.001"), "timesheets")
    assert got.count() == ts.select("timesheet_id").distinct().count()
    assert got.groupBy("timesheet_id").count().where("count > 1").count() == 0
    assert_same_rows(got.collect(), ts.dropDuplicates(["timesheet_id"]).collect())


def test_monthly_cost_stream(spark, scratch, landed):
    files, landing = landed
    emp = read_table(spark, sf("sf0.001"), "employees")
    folder, cp = f"{scratch}/out", f"{scratch}/cp"
    _run_twice(files, landing, lambda: jobs.run_monthly_cost(
        spark, timesheet_stream(spark, landing, 2), emp, folder, cp, lag_days=3))
    ts = read_table(spark, sf("sf0.001"), "timesheets")
    accepted = ts.where(jobs.on_time(3))
    assert_same_rows(jobs.read_report(spark, folder).collect(), costs.monthly_cost_exact(accepted, emp).collect())
    assert_same_rows(jobs.read_late(spark, folder).collect(), ts.where(~jobs.on_time(3)).collect())


def test_daily_counts_stream(spark, scratch, landed):
    files, landing = landed
    folder, cp = f"{scratch}/out", f"{scratch}/cp"
    _run_twice(files, landing, lambda: jobs.run_daily_punch_counts(
        spark, timesheet_stream(spark, landing, 2), folder, cp, lag_days=3))
    ts = read_table(spark, sf("sf0.001"), "timesheets")
    from shiftcost.functions.clock import is_blank
    ids = ts.select("timesheet_id", "date", "source", is_blank("checkout").alias("is_open"),
                    (~jobs.on_time(3)).alias("late"))
    assert_same_rows(jobs.read_daily_counts(spark, folder).collect(), jobs.daily_counts(ids).collect())


def test_csv_ingest_stream(spark, scratch):
    files = _split("timesheet_exports", f"{scratch}/all", 5, "exports")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    parsed, quarantine, cp = f"{scratch}/p", f"{scratch}/q", f"{scratch}/cp"
    _run_twice(files, landing, lambda: jobs.run_csv_ingest(
        spark, export_line_stream(spark, landing, 1), parsed, quarantine, cp))
    lines = read_table(spark, sf("sf0.001"), "timesheet_exports")
    assert_same_rows(jobs.read_parsed(spark, parsed).collect(), parse_export_lines(lines).collect())
    assert_same_rows(jobs.read_quarantine(spark, quarantine).collect(), quarantine_export_lines(lines).collect())


def _forget_last_commit(checkpoint: str) -> None:
    """Remove the newest commit marker so the next run replays that micro-batch."""
    commits = sorted(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    os.remove(f"{checkpoint}/commits/{commits[-1]}")
    crc = f"{checkpoint}/commits/.{commits[-1]}.crc"
    if os.path.exists(crc):
        os.remove(crc)


def test_replayed_batches_change_nothing(spark, scratch, landed):
    files, landing = landed
    _land(files, landing)
    out, cp = f"{scratch}/out", f"{scratch}/cp"
    jobs.run_redelivery_dedup(spark, timesheet_stream(spark, landing, 3), out, cp)
    first = jobs.read_landed(spark, out).collect()
    _forget_last_commit(cp)
    jobs.run_redelivery_dedup(spark, timesheet_stream(spark, landing, 3), out, cp)
    assert_same_rows(jobs.read_landed(spark, out).collect(), first)

    emp = read_table(spark, sf("sf0.001"), "employees")
    folder, cp2 = f"{scratch}/cost", f"{scratch}/cp2"
    jobs.run_monthly_cost(spark, timesheet_stream(spark, landing, 3), emp, folder, cp2)
    report, late = jobs.read_report(spark, folder).collect(), jobs.read_late(spark, folder).collect()
    _forget_last_commit(cp2)
    jobs.run_monthly_cost(spark, timesheet_stream(spark, landing, 3), emp, folder, cp2)
    assert_same_rows(jobs.read_report(spark, folder).collect(), report)
    assert_same_rows(jobs.read_late(spark, folder).collect(), late)


def test_csv_ingest_holds_no_lines_in_memory(spark, scratch, monkeypatch):
    held = []
    frame = type(spark.range(1))
    monkeypatch.setattr(frame, "persist", lambda df, *_: held.append(df) or df)
    _split("timesheet_exports", f"{scratch}/in", 1, "lines")
    jobs.run_csv_ingest(spark, export_line_stream(spark, f"{scratch}/in"), f"{scratch}/p", f"{scratch}/q", f"{scratch}/cp")
    assert jobs.read_parsed(spark, f"{scratch}/p").count() > 0 and not held


def test_monthly_cost_holds_no_batch_in_memory(spark, scratch, monkeypatch):
    held = []
    frame = type(spark.range(1))
    monkeypatch.setattr(frame, "persist", lambda df, *_: held.append(df) or df)
    _split("timesheets", f"{scratch}/in", 1, "punches")
    emp = read_table(spark, sf("sf0.001"), "employees")
    jobs.run_monthly_cost(spark, timesheet_stream(spark, f"{scratch}/in"), emp, f"{scratch}/out", f"{scratch}/cp")
    assert jobs.read_report(spark, f"{scratch}/out").count() > 0 and not held


def test_daily_counts_deal_ids_out_to_more_tasks_as_they_grow(spark):
    rows = [(i // 2, None, "kiosk", i % 4 == 0, False) for i in range(12)]  # every id comes twice
    ids = spark.createDataFrame(rows, jobs.ID_SCHEMA).selectExpr("timesheet_id", "date'2024-01-01' AS date", "source", "is_open", "late")
    counts = jobs.daily_counts(ids, ids_per_task=5)
    assert "timesheet_id" in (p := counts._jdf.queryExecution().optimizedPlan().toString()) and "RepartitionByExpression" in p and ", 3" in p
    assert [r.records for r in counts.collect()] == [6]
