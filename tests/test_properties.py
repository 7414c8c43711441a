"""Property tests on random small timesheets (all rows are made up by the generator)."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shiftcost.functions.clock import is_blank
from shiftcost.operators import dedup, shifts
from tests.fixtures import timesheets_df

PUNCHES = st.sampled_from([None, "", "  ", "08:00:00", "17:00:00", "22:30:00", "06:15:00", "12:00:00",
                           "9:05:00", "24:10:00", "0815", "8:15 PM"])
ROW = st.tuples(st.integers(1, 12), st.sampled_from([None, 1, 2]), st.integers(1, 3), PUNCHES, PUNCHES)


def _rows(draw_rows):
    out = []
    for tid, emp, day, cin, cout in draw_rows:
        out.append((tid, emp, dt.date(2024, 1, day), cin, cout))
    # Copies sharing an id must be identical: keep the first version of each id, repeat it as drawn.
    first = {}
    for r in out:
        first.setdefault(r[0], r)
    return [first[r[0]] for r in out]


def _blank(v):
    return v is None or v.strip() == ""


def brute_drop_one(rows):
    """The drop-one rule written directly: per group, remove the first open row, else the first repeat."""
    groups = {}
    for r in rows:
        groups.setdefault((r[1], r[2]), []).append(r)
    kept = []
    for (emp, _), grp in groups.items():
        if emp is None or len(grp) < 2:
            kept.extend(grp)
            continue
        grp = sorted(grp, key=lambda r: r[0])
        victim = next((i for i, r in enumerate(grp) if _blank(r[4])), None)
        if victim is None:
            seen = set()
            for i, r in enumerate(grp):
                if (r[3], r[4]) in seen:
                    victim = i
                    break
                seen.add((r[3], r[4]))
        kept.extend(r for i, r in enumerate(grp) if i != victim)
    return kept


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=14))
def test_drop_one_matches_brute_force(spark, drawn):
    rows = _rows(drawn)
    got = [tuple(r)[:5] for r in dedup.dedup_drop_one(timesheets_df(spark, rows)).collect()]
    assert Counter(got) == Counter(brute_drop_one(rows))


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=14))
def test_keep_first_unique_and_hours_never_negative(spark, drawn):
    ts = timesheets_df(spark, _rows(drawn))
    first = dedup.dedup_keep_first(ts)
    assert first.groupBy("employee_id", "date").count().where("count > 1").count() == 0
    assert first.count() == ts.select("employee_id", "date").distinct().count()
    exact = shifts.shift_hours_exact(dedup.dedup_drop_one(ts))
    hourly = shifts.shift_hours_hourly(first)
    assert exact.where(F.col("hours") < 0).count() == 0
    assert hourly.where(F.col("hours") < 0).count() == 0
    removed = ts.count() - exact.count()
    groups = ts.where(F.col("employee_id").isNotNull()).groupBy("employee_id", "date").count()
    assert removed <= groups.where("count > 1").count()
    assert removed >= ts.where(F.col("employee_id").isNotNull()).groupBy("employee_id", "date").agg(
        F.count_if(is_blank("checkout")).alias("o"), F.count(F.lit(1)).alias("n")).where(
        "o > 0 AND n > 1").count()
