import datetime as dt

import pytest
from pyspark.sql import functions as F

from shiftcost.operators import audits, costs, dedup, shifts
from tests.conftest import assert_same_rows
from tests.fixtures import EXACT_RESULT, HOURLY_RESULT, employees_df, timesheets_df

D = dt.date


def test_exact_report(spark):
    got = costs.monthly_cost_exact(timesheets_df(spark), employees_df(spark)).collect()
    assert_same_rows(got, EXACT_RESULT)


def test_hourly_report(spark):
    got = costs.monthly_cost_hourly(timesheets_df(spark), employees_df(spark)).collect()
    assert_same_rows(got, HOURLY_RESULT)


def test_exact_shift_hours(spark):
    kept = dedup.dedup_drop_one(timesheets_df(spark))
    hours = {r.timesheet_id: r.hours for r in shifts.shift_hours_exact(kept).collect()}
    assert 9 not in hours and 12 not in hours
    assert hours[1] == 8.5 and hours[2] == 9.25 and hours[3] == 6 and hours[4] == 19.5
    assert hours[5] == 9 and hours[6] == 0.5 and hours[7] == 8 and hours[8] == 0
    assert hours[13] == 8 and hours[15] == 5 and hours[16] is None


def test_hourly_shift_hours(spark):
    first = dedup.dedup_keep_first(timesheets_df(spark))
    hours = {r.timesheet_id: r.hours for r in shifts.shift_hours_hourly(first).collect()}
    assert hours[1] == 9 and hours[2] == 9 and hours[4] == 20 and hours[6] == 0
    assert 10 not in hours and 12 not in hours and 13 not in hours and 15 not in hours


def test_two_open_duplicates(spark):
    rows = [(1, 7, D(2020, 1, 6), "09:00:00", None), (2, 7, D(2020, 1, 6), "10:00:00", None)]
    ts = timesheets_df(spark, rows)
    assert [r.timesheet_id for r in dedup.dedup_drop_one(ts).collect()] == [2]
    assert [r.timesheet_id for r in dedup.dedup_keep_first(ts).collect()] == [1]


def test_null_key_copies(spark):
    rows = [(1, None, D(2020, 1, 6), "09:00:00", "17:00:00"), (2, None, D(2020, 1, 6), "09:00:00", "17:00:00")]
    ts = timesheets_df(spark, rows)
    assert dedup.dedup_drop_one(ts).count() == 2
    assert dedup.dedup_keep_first(ts).count() == 1


def test_redelivered_copies_remove_exactly_one(spark):
    # The same id delivered twice plus an open record: only the open one goes.
    rows = [(1, 7, D(2020, 1, 6), "09:00:00", "17:00:00"), (1, 7, D(2020, 1, 6), "09:00:00", "17:00:00"),
            (2, 7, D(2020, 1, 6), "09:00:00", None)]
    assert sorted(r.timesheet_id for r in dedup.dedup_drop_one(timesheets_df(spark, rows)).collect()) == [1, 1]
    # Without an open record, the second copy of id 1 is the first repeat.
    rows = rows[:2]
    assert [r.timesheet_id for r in dedup.dedup_drop_one(timesheets_df(spark, rows)).collect()] == [1]


def test_malformed_punches_lose_hours_without_fill(spark):
    rows = [(1, 1, D(2020, 1, 6), "09:00:00", "junk"), (2, 1, D(2020, 1, 7), "junk", "17:00:00"),
            (3, 1, D(2020, 1, 8), " 7:05:00 ", "   ")]
    got = {r.timesheet_id: r for r in shifts.shift_hours_exact(timesheets_df(spark, rows)).collect()}
    assert got[1].hours is None and got[1].checkout_s is None
    assert got[2].hours is None
    assert got[3].checkin_s == 7 * 3600 + 300 and got[3].checkout_s == 18 * 3600


def test_strict_parse_fails_on_junk(spark):
    from shiftcost.functions.clock import parse_clock
    df = spark.createDataFrame([("junk",)], "c string")
    with pytest.raises(Exception):
        df.select(parse_clock("c", strict=True)).collect()
    assert df.select(parse_clock("c")).first()[0] is None


def test_clock_states(spark):
    values = ["08:00:00", "7:05:00", " 08:00:00", "", "  ", None, "24:10:00", "0815", "8:15 PM", "NULL",
              "08:00:00.5", "1 days 08:00:00", "23:59:59", "08:60:00"]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    from shiftcost.functions.clock import clock_seconds, clock_state
    got = [(r[0], r[1]) for r in df.select(clock_state("c"), clock_seconds("c")).collect()]
    assert got == [("valid", 28800), ("valid", 25500), ("valid", 28800), ("missing", None), ("missing", None),
                   ("missing", None), ("unreadable", None), ("unreadable", None), ("unreadable", None),
                   ("unreadable", None), ("unreadable", None), ("unreadable", None), ("valid", 86399),
                   ("unreadable", None)]


def test_repeated_employee_doubles_hours_not_salary(spark):
    emp = employees_df(spark, [(4, 20, 8000), (4, 20, 8000)])
    rows = [(1, 4, D(2020, 1, 6), "09:00:00", "17:00:00")]
    got = costs.monthly_cost_exact(timesheets_df(spark, rows), emp).collect()
    assert_same_rows(got, [(2020, 1, 20, 16.0, 8000, 500.0)])


def test_zero_hours(spark):
    rows = [(8, 3, D(2020, 1, 6), "10:00:00", "10:00:00")]
    ts, emp = timesheets_df(spark, rows), employees_df(spark)
    assert_same_rows(costs.monthly_cost_exact(ts, emp).collect(), [(2020, 1, 10, 0.0, 9000, 0.0)])
    assert_same_rows(costs.monthly_cost_hourly(ts, emp).collect(), [(2020, 1, 10, None)])


@pytest.mark.parametrize("as_of,kept", [
    (dt.datetime(2020, 1, 8, 6, 0), [D(2020, 1, 8), D(2020, 1, 9)]),
    (dt.datetime(2020, 1, 8, 0, 0), [D(2020, 1, 8), D(2020, 1, 9)]),
])
def test_recency_cutoff(spark, as_of, kept):
    rows = [(1, 1, D(2020, 1, 7), "09:00:00", "17:00:00"), (2, 1, D(2020, 1, 8), "09:00:00", "17:00:00"),
            (3, 1, D(2020, 1, 9), "09:00:00", "17:00:00")]
    got = audits.recent_rows(timesheets_df(spark, rows), as_of).orderBy("date").collect()
    assert [r.date for r in got] == kept


def test_results_ignore_partitioning(spark):
    ts = timesheets_df(spark)
    a = costs.monthly_cost_exact(ts, employees_df(spark)).collect()
    b = costs.monthly_cost_exact(ts.repartition(7, F.rand(seed=3)), employees_df(spark)).collect()
    assert_same_rows(a, b)


def test_published_run_log_counts_match_quality_counts(spark, scratch):
    from shiftcost.plans import publish
    from shiftcost.sources.tables import read_table
    from tests.conftest import sf
    d = sf("odd")
    ts, emp = read_table(spark, d, "timesheets"), read_table(spark, d, "employees")
    written = publish.publish_exact_report(spark, ts, emp, f"{scratch}/report", f"{scratch}/log", {"k": "v"})
    logged = spark.read.parquet(f"{scratch}/log")
    want = audits.quality_counts(ts, emp)
    assert_same_rows(logged.select(*want.columns).collect(), want.collect())
    assert_same_rows(written.collect(), costs.monthly_cost_exact(ts, emp).collect())
    assert logged.first()["params"] == {"k": "v"}


def test_duplicate_rows_come_with_their_group_size(spark):
    rows = [(1, 7, D(2020, 1, 6), "09:00:00", None), (2, 7, D(2020, 1, 6), "10:00:00", None), (2, 7, D(2020, 1, 6), "10:00:00", None),
            (3, 7, D(2020, 1, 7), "09:00:00", None), (4, None, D(2020, 1, 6), "x", None), (5, None, D(2020, 1, 6), "y", None),
            (6, None, D(2020, 1, 7), "z", None), (7, 8, D(2020, 1, 6), "09:00:00", None)]
    got = dedup.duplicate_rows(timesheets_df(spark, rows)).select("timesheet_id", "group_rows").collect()
    assert_same_rows(got, [(1, 3), (2, 3), (2, 3), (4, 2), (5, 2)])


def test_hours_by_salary_level(spark):
    got = costs.exact_hours_by_salary(timesheets_df(spark), employees_df(spark)).collect()
    assert_same_rows(got, [(2019, 12, 10, 6000, 8.0), (2020, 1, 10, 6000, 60.75), (2020, 1, 10, 9000, 0.0), (2020, 1, 20, 8000, 32.0),
                           (2020, 1, 30, 5000, 0.0)])


def test_punches_become_instants(spark):
    T = dt.datetime
    rows = [(1, 1, D(2020, 2, 29), "08:50:00", "17:20:01"), (2, 2, D(2019, 12, 31), "22:00:00", "06:00:00"), (3, 3, D(2020, 1, 6), "12:30:00", None),
            (4, 4, D(2020, 1, 6), None, "09:00:00"), (5, 5, D(2020, 1, 6), None, None), (6, 6, D(2020, 1, 6), "junk", "09:00:00")]
    got = shifts.punch_timestamps(timesheets_df(spark, rows)).select("timesheet_id", "checkin_at", "checkout_at")
    assert got.schema["checkin_at"].dataType.typeName() == "timestamp_ntz"
    assert_same_rows(got.collect(), [
        (1, T(2020, 2, 29, 8, 50), T(2020, 2, 29, 17, 20, 1)), (2, T(2019, 12, 31, 22), T(2020, 1, 1, 6)),
        (3, T(2020, 1, 6, 12, 30), T(2020, 1, 7, 8)), (4, T(2020, 1, 6), T(2020, 1, 6, 9)), (5, None, None), (6, None, T(2020, 1, 6, 9))])


def test_a_named_table_is_read_with_all_its_rows(spark, scratch):
    from shiftcost.sources.tables import register_table, table_scan
    timesheets_df(spark).write.parquet(f"{scratch}/t")
    register_table(spark, "hand_made_timesheets", f"{scratch}/t")
    try:
        assert_same_rows(table_scan(spark, "hand_made_timesheets").collect(), timesheets_df(spark).collect())
    finally:
        spark.sql("DROP TABLE hand_made_timesheets")
    with pytest.raises(Exception):
        table_scan(spark, "no_such_table").collect()


def test_later_fill_rules_override_earlier_ones(spark):
    from shiftcost.functions.rules import fill_by_rules
    x = F.col("x")
    filled = fill_by_rules(x, [[(x > 10, F.lit(1)), (x > 5, F.lit(2))], [(x > 20, F.lit(3)), (x == 1, F.lit(None))]])
    got = spark.createDataFrame([(30,), (15,), (7,), (2,), (1,), (None,)], "x int").select("x", filled).collect()
    # Conditions see the original value; a rule without a match leaves what the set before it gave.
    assert {r[0]: r[1] for r in got} == {30: 3, 15: 1, 7: 2, 2: 2, 1: None, None: None}
