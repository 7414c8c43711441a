"""Jobs that extend what they stored: record history, headcount summaries, upload sessions. All rows are made up."""

import datetime as dt
import itertools
import os
import random

import pytest

from shiftcost import schemas
from shiftcost.plans import csv_load, headcounts
from shiftcost.sources.exports import parse_export_lines
from shiftcost.sources.tables import read_table
from shiftcost.streaming import sessions
from shiftcost.streaming.sources import timesheet_stream
from tests.conftest import assert_same_rows, sf
from tests.fixtures import employees_df, timesheets_df
from tests.test_restarts import land

D, T = dt.date, dt.datetime


def export(day, *lines):
    name = f"site-001/timesheets_202401{day:02d}.csv"
    return [(name, n, line) for n, line in enumerate(lines, 1)]


FILES = [
    export(5, "1,7,2024-01-05,08:00:00,", "2,8,2024-01-05,09:00:00,17:00:00"),
    export(6, "1,7,2024-01-05,08:00:00,16:00:00", "1,7,2024-01-05,08:00:00,17:00:00"),  # the later line counts
    export(7, "2,8,2024-01-05,09:00:00,17:00:00"),
    export(8, "1,7,2024-01-05,08:00:00,"),  # an earlier content comes back
    export(9, "1,7,2024-01-05,08:00:00,", "2,,2024-01-05,09:00:00,17:00:00"),
]
HISTORY = [
    (1, D(2024, 1, 5), D(2024, 1, 6), 7, D(2024, 1, 5), "08:00:00", None),
    (1, D(2024, 1, 6), D(2024, 1, 8), 7, D(2024, 1, 5), "08:00:00", "17:00:00"),
    (1, D(2024, 1, 8), None, 7, D(2024, 1, 5), "08:00:00", None),
    (2, D(2024, 1, 5), D(2024, 1, 9), 8, D(2024, 1, 5), "09:00:00", "17:00:00"),
    (2, D(2024, 1, 9), None, None, D(2024, 1, 5), "09:00:00", "17:00:00"),
]


@pytest.mark.parametrize("order", [(0, 1, 2, 3, 4), (4, 1, 3, 0, 2, 1)])
def test_files_in_any_order_give_one_history(spark, scratch, order):
    for i in order:
        lines = spark.createDataFrame(FILES[i], schemas.TIMESHEET_EXPORTS)
        got = csv_load.extend_record_history(spark, parse_export_lines(lines), f"{scratch}/history", ids_per_partition=2)
    assert_same_rows(got.collect(), HISTORY)


def test_several_tasks_write_one_range_of_ids(spark, scratch):
    lines = spark.createDataFrame(export(5, *[f"{i},7,2024-01-05,08:00:00," for i in range(200)]), schemas.TIMESHEET_EXPORTS)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"  # would join the few rows of this test
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        csv_load.extend_record_history(spark, parse_export_lines(lines), f"{scratch}/history")
    finally:
        spark.conf.set(setting, before)
    assert sum(name.endswith(".parquet") for name in os.listdir(f"{scratch}/history/id_bucket=0")) > 1


def test_headcounts_are_close_for_any_period_and_extend(spark, scratch):
    d = sf("sf0.01")
    ts, emp = read_table(spark, d, "timesheets"), read_table(spark, d, "employees")
    rng, first = random.Random(1), D(2023, 1, 1)
    periods = [(first, D(2024, 12, 31))] + [(a := first + dt.timedelta(rng.randrange(700)), a + dt.timedelta(rng.randrange(60))) for _ in range(8)]
    path, cut = f"{scratch}/summaries", D(2024, 3, 10)
    headcounts.add_summaries(ts.where(ts.date < cut), emp, path)
    kept = {name for name, *_ in os.walk(path)}, [f for *_, files in os.walk(path) for f in files]
    headcounts.add_summaries(ts.where(ts.date >= cut), emp, path)
    assert set(kept[1]) <= {f for *_, files in os.walk(path) for f in files}, "earlier summaries stay as they are"
    headcounts.add_summaries(ts.where(ts.date >= cut).limit(500), emp, path)  # repeated rows change nothing
    homes = {}
    for r in emp.where("branch_id IS NOT NULL").select("employe_id", "branch_id").collect():
        homes.setdefault(r.employe_id, set()).add(r.branch_id)
    worked = {(r.employee_id, r.date) for r in ts.select("employee_id", "date").distinct().collect()}
    want = {}
    for (a, b), (employee, day) in itertools.product(set(periods), worked):
        if a <= day <= b:
            for branch in homes.get(employee, ()):
                want.setdefault((a, b, branch), set()).add(employee)
    got = {tuple(r)[:3]: r.employees_est for r in headcounts.employees_in_periods(spark, path, periods + periods[:2]).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[key] - len(people)) <= 0.05 * len(people) for key, people in want.items())


GAP = dt.timedelta(minutes=30)


def test_sessions_do_not_depend_on_batches_or_restarts(spark, scratch):
    start, us = T(2024, 1, 1, 8), dt.timedelta(microseconds=1)
    arrivals = [(1, 1, start), (2, 2, start + GAP), (2, 2, start + GAP), (3, 1, start + 2 * GAP + us),  # a pause of GAP joins, a longer one ends
                (4, 4, start + 2 * GAP), (5, 99, start), (6, None, start + GAP / 2), (7, 1, start + 9 * GAP)]
    want = [(10, start, start + GAP, 2), (10, start + 2 * GAP + us, start + 2 * GAP + us, 1), (10, start + 9 * GAP, start + 9 * GAP, 1),
            (20, start + 2 * GAP, start + 2 * GAP, 1), (None, start, start + GAP / 2, 2)]
    rows = sorted(((i, e, D(2024, 1, 1), "08:00:00", None, at, "kiosk", None) for i, e, at in arrivals), key=lambda r: r[5])
    for size in (1, 3, len(rows)):
        folder = f"{scratch}/{size}"
        run = lambda: sessions.run_upload_sessions(spark, timesheet_stream(spark, f"{folder}/in", 1), f"{folder}/clock", employees_df(spark),
                                                   f"{folder}/out", f"{folder}/cp", 30)
        sessions.advance_clock(spark, f"{folder}/clock", start)
        for n in range(0, len(rows), size):
            land(spark, f"{folder}/in", f"{n:03d}", rows[n:n + size], schemas.TIMESHEETS)
            if n % 2 == 0:
                run()
        run()
        assert sessions.read_sessions(spark, f"{folder}/out").count() < len(want), "the last sessions are still open"
        sessions.advance_clock(spark, f"{folder}/clock", sessions.end_of_input(arrivals[-1][2], 30))
        run()
        assert_same_rows(sessions.read_sessions(spark, f"{folder}/out").collect(), want)


def test_sessions_are_joined_before_the_shuffle_by_branch(spark, scratch, capsys):
    rows = [(i, 1, D(2024, 1, 1), "08:00:00", None, T(2024, 1, 1, 8, i), "kiosk", None) for i in range(20)]
    land(spark, f"{scratch}/in", "000", rows, schemas.TIMESHEETS)
    sessions.advance_clock(spark, f"{scratch}/clock", T(2024, 1, 1, 8))
    query = sessions.run_upload_sessions(spark, timesheet_stream(spark, f"{scratch}/in"), f"{scratch}/clock", employees_df(spark),
                                         f"{scratch}/out", f"{scratch}/cp", 30)
    query.explain()
    shuffled = capsys.readouterr().out.split("Exchange hashpartitioning(is_record")[1]
    assert "MergingSessions" in shuffled
