"""Overlaps, hourly staff and running weeks against brute force over seconds and days."""

import datetime as dt
import random

from pyspark.sql import functions as F

from shiftcost.operators import working_time
from shiftcost.operators.dedup import kept_punches
from shiftcost.operators.shifts import shift_hours_exact
from shiftcost.sources.tables import read_table
from tests.conftest import assert_same_rows, sf
from tests.fixtures import employees_df, timesheets_df

D, T = dt.date, dt.datetime


def test_overlaps_by_hand(spark):
    rows = [(1, 1, D(2024, 1, 1), "08:00:00", "12:00:00"), (2, 1, D(2024, 1, 1), "12:00:00", "16:00:00"),  # only touch
            (3, 2, D(2024, 1, 31), "22:00:00", "06:00:00"), (4, 2, D(2024, 2, 1), "05:00:00", "09:00:00"),  # across midnight
            (5, 2, D(2024, 2, 1), "09:00:00", "10:00:00"),
            (6, 3, D(2024, 1, 1), "08:00:00", "18:00:00"), (7, 3, D(2024, 1, 1), "09:00:00", "10:00:00"),
            (8, 3, D(2024, 1, 1), "17:00:00", "19:00:00"), (9, 3, D(2024, 1, 1), "12:00:00", "12:00:00"),
            (10, None, D(2024, 1, 1), "08:00:00", "12:00:00"), (11, None, D(2024, 1, 1), "08:00:00", "13:00:00")]
    assert_same_rows(working_time.overlapping_shifts(timesheets_df(spark, rows)).collect(), [
        (2, T(2024, 1, 31, 22), T(2024, 2, 1, 9), 2, 12 * 3600, 11 * 3600, 3600),
        (3, T(2024, 1, 1, 8), T(2024, 1, 1, 19), 3, 13 * 3600, 11 * 3600, 2 * 3600)])


def random_shifts(spark, seed, n=600):
    rng = random.Random(seed)
    clock = lambda: f"{rng.randrange(24):02d}:{rng.choice((0, 0, 17, 30)):02d}:00"
    return timesheets_df(spark, [(i, rng.choice((1, 1, 1, 2, 3, 99, None)), D(2024, 2, 27) + dt.timedelta(rng.randrange(9)), clock(), clock())
                                 for i in range(n)])


def worked(ts):
    """(employee, first second, end) of each kept shift, counted from 1970."""
    day = lambda r: (r.date - D(1970, 1, 1)).days * 86400
    return [(r.employee_id, day(r) + r.checkin_s, day(r) + r.checkout_s)
            for r in shift_hours_exact(kept_punches(ts)).where("hours > 0").collect()]


def test_overlaps_equal_a_union_of_minutes(spark):
    ts = random_shifts(spark, 1, 120)
    want, spans = [], worked(ts)
    for employee in {e for e, *_ in spans} - {None}:
        own = [(a // 60, b // 60) for e, a, b in spans if e == employee]
        busy = {m for a, b in own for m in range(a, b)}
        # Minutes m and m + 1 are joined if one shift holds both.
        joined = {m for a, b in own for m in range(a, b - 1)}
        for start in sorted(m for m in busy if m - 1 not in joined):
            end = start
            while end in joined:
                end += 1
            inside = [(a, b) for a, b in own if start <= a <= end]
            if len(inside) > 1:
                counted, covered = sum(b - a for a, b in inside) * 60, (end + 1 - start) * 60
                at = lambda m: T(1970, 1, 1) + dt.timedelta(minutes=m)
                want.append((employee, at(start), at(end + 1), len(inside), counted, covered, counted - covered))
    assert len(want) > 5
    assert_same_rows(working_time.overlapping_shifts(ts).collect(), want)
    assert_same_rows(working_time.overlapping_shifts(ts.repartition(5, F.rand(seed=2))).collect(), want)


def test_hourly_staff_equals_a_count_of_minutes(spark):
    ts, emp = random_shifts(spark, 2), employees_df(spark)
    homes = {1: 10, 2: 10, 3: 10}
    minutes, people = {}, {}
    for employee, a, b in worked(ts):
        for m in range(a // 60, b // 60):
            at = T(1970, 1, 1) + dt.timedelta(minutes=m)
            key = homes.get(employee), at.date(), at.hour
            minutes[key] = minutes.get(key, 0) + 1
            people.setdefault(key, set()).add(employee)
    assert_same_rows(working_time.hourly_staffing(ts, emp).collect(),
                     [(*key, len(people[key] - {None}), n / 60) for key, n in minutes.items()])


def test_all_hours_are_staffed_somewhere(spark):
    d = sf("odd")
    ts, emp = read_table(spark, d, "timesheets"), read_table(spark, d, "employees")
    total = shift_hours_exact(kept_punches(ts)).agg(F.sum("hours")).first()[0]
    assert abs(working_time.hourly_staffing(ts, emp).agg(F.sum("staffed_hours")).first()[0] - total) < 1e-4


def test_running_weeks_equal_plain_sums(spark):
    ts = random_shifts(spark, 3, 60)
    days = {}
    for r in shift_hours_exact(kept_punches(ts)).where("employee_id IS NOT NULL").collect():
        days[r.employee_id, r.date] = days.get((r.employee_id, r.date), 0) + (r.hours or 0)
    want = []
    for (employee, day), hours in days.items():
        week = [h for (e, d), h in days.items() if e == employee and 0 <= (day - d).days < 7]
        want.append((employee, day, hours, sum(week), len(week)))
    assert_same_rows(working_time.rolling_week_hours(ts).collect(), want)
