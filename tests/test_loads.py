"""Laws of the keyed load: idempotent reruns, untouched keys, recovery, resumable backfills."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shiftcost import schemas
from shiftcost.operators import costs
from shiftcost.plans import loads
from shiftcost.sinks import tables as sinks
from shiftcost.sources.tables import read_table
from tests.conftest import assert_same_rows, sf

AS_OF = dt.datetime(2024, 10, 20, 9, 30)


def _main(spark, rows):
    return spark.createDataFrame(rows, schemas.REPORT)


def test_replace_keeps_untouched_and_replaces_batch_keys(spark, scratch):
    main = f"{scratch}/main"
    # Made-up report rows: branch 20 is untouched, branch 10 replaced (both copies), 30 added.
    loads.initialise_main(spark, _main(spark, [(2020, 1, 10, 1.0, 100, 100.0), (2020, 1, 10, 2.0, 100, 50.0),
                                               (2020, 1, 20, 3.0, 300, 100.0)]), main)
    batch = _main(spark, [(2020, 1, 10, 5.0, 500, 100.0), (2020, 1, 30, 1.0, 10, 10.0)])
    loads.keyed_replace(spark, batch, main)
    want = [(2020, 1, 10, 5.0, 500, 100.0), (2020, 1, 20, 3.0, 300, 100.0), (2020, 1, 30, 1.0, 10, 10.0)]
    assert_same_rows(loads.read_main(spark, main).collect(), want)
    loads.keyed_replace(spark, batch, main)
    assert_same_rows(loads.read_main(spark, main).collect(), want)
    loads.keyed_replace(spark, batch.limit(0), main)
    assert_same_rows(loads.read_main(spark, main).collect(), want)


def test_load_creates_missing_main(spark, scratch):
    batch = _main(spark, [(2020, 1, 10, 5.0, 500, 100.0)])
    loads.keyed_replace(spark, batch, f"{scratch}/absent")
    assert_same_rows(loads.read_main(spark, f"{scratch}/absent").collect(), batch.collect())


@pytest.fixture(scope="module")
def inputs(spark):
    d = sf("sf0.001")
    return read_table(spark, d, "timesheets"), read_table(spark, d, "employees"), read_table(
        spark, d, "branch_month_costs")


def _expected_incremental(ts, emp, main_df):
    batch = loads.incremental_batch(ts, emp, AS_OF)
    return sinks.delete_matching_keys(main_df, batch).unionByName(batch).collect()


def test_incremental_load_and_rerun(spark, scratch, inputs):
    ts, emp, bmc = inputs
    main = f"{scratch}/main"
    loads.initialise_main(spark, bmc, main)
    first = loads.incremental_load(spark, ts, emp, main, AS_OF).collect()
    assert_same_rows(first, _expected_incremental(ts, emp, bmc))
    again = loads.incremental_load(spark, ts, emp, main, AS_OF).collect()
    assert_same_rows(again, first)


@pytest.mark.parametrize("stop", ["staged", "merged", "written"])
def test_recovery_after_any_stop(spark, scratch, inputs, stop):
    ts, emp, bmc = inputs
    main = f"{scratch}/main"
    loads.initialise_main(spark, bmc, main)
    with pytest.raises(loads.LoadInterrupted):
        loads.incremental_load(spark, ts, emp, main, AS_OF, stop_after=stop)
    assert loads.recover(spark, main)
    assert_same_rows(loads.read_main(spark, main).collect(), _expected_incremental(ts, emp, bmc))
    assert not loads.recover(spark, main)


def test_recovery_when_keys_were_deleted_but_not_inserted(spark, scratch, inputs):
    ts, emp, bmc = inputs
    main = f"{scratch}/main"
    batch = loads.incremental_batch(ts, emp, AS_OF)
    with pytest.raises(loads.LoadInterrupted):
        loads.initialise_main(spark, bmc, main)
        loads.keyed_replace(spark, batch, main, stop_after="staged")
    # Simulate a load stopped between its delete and its insert.
    survivors = sinks.delete_matching_keys(bmc, batch)
    sinks.overwrite_table(survivors, f"{scratch}/tmp_main")
    sinks.overwrite_table(sinks.read_folder(spark, f"{scratch}/tmp_main"), main)
    loads.recover(spark, main)
    assert_same_rows(loads.read_main(spark, main).collect(), _expected_incremental(ts, emp, bmc))


def test_backfill_resumes_and_matches_unbroken(spark, scratch, inputs):
    ts, emp, bmc = inputs
    first, last = dt.date(2024, 10, 18), dt.date(2024, 10, 21)
    unbroken, resumed = f"{scratch}/a", f"{scratch}/b"
    loads.initialise_main(spark, bmc, unbroken)
    loads.initialise_main(spark, bmc, resumed)
    want = loads.backfill_daily_loads(spark, ts, emp, unbroken, first, last).collect()
    loads.backfill_daily_loads(spark, ts, emp, resumed, first, last, stop_before=dt.date(2024, 10, 20))
    got = loads.backfill_daily_loads(spark, ts, emp, resumed, first, last).collect()
    assert_same_rows(got, want)
    assert_same_rows(loads.backfill_daily_loads(spark, ts, emp, resumed, first, last).collect(), want)
    empty = f"{scratch}/c"
    loads.initialise_main(spark, bmc, empty)
    got = loads.backfill_daily_loads(spark, ts, emp, empty, last, first).collect()
    assert_same_rows(got, bmc.collect())


def test_months_load_day_by_day_equals_once(spark, scratch, inputs):
    ts, emp, bmc = inputs
    once, daily = f"{scratch}/once", f"{scratch}/daily"
    loads.initialise_main(spark, bmc, once)
    loads.initialise_main(spark, bmc, daily)
    want = loads.incremental_load_months(spark, ts, emp, once, dt.datetime(2024, 9, 28)).collect()
    for day in range(28, 31):
        loads.incremental_load_months(spark, ts, emp, daily, dt.datetime(2024, 9, day))
    loads.incremental_load_months(spark, ts, emp, daily, dt.datetime(2024, 10, 1))
    assert_same_rows(loads.read_main(spark, daily).collect(), want)


def test_overwrite_replaces_everything(spark, scratch, inputs):
    ts, emp, _ = inputs
    path = f"{scratch}/report"
    sinks.overwrite_table(_main(spark, [(1999, 1, 1, 1.0, 1, 1.0)]), path)
    report = costs.monthly_cost_exact(ts, emp)
    sinks.overwrite_table(report, path)
    back = sinks.read_folder(spark, path)
    assert back.schema == schemas.REPORT
    assert_same_rows(back.collect(), report.collect())


def test_append_keeps_existing_files(spark, scratch):
    path = f"{scratch}/main"
    sinks.overwrite_table(_main(spark, [(2020, 1, 10, 1.0, 100, 100.0)]), path)
    before = set(r.f for r in spark.read.parquet(path).select(F.input_file_name().alias("f")).collect())
    sinks.append_rows(_main(spark, [(2020, 1, 10, 2.0, 100, 50.0)]), path)
    after = set(r.f for r in spark.read.parquet(path).select(F.input_file_name().alias("f")).collect())
    assert before < after
    assert sinks.read_folder(spark, path).count() == 2


def test_loads_pick_up_whatever_arrived_since_the_last_one(spark, scratch):
    # Made-up records: a late one for January, and a new HR version that moves employee 2.
    T, main = dt.datetime, f"{scratch}/main"
    row = lambda i, e, month, at: (i, e, dt.date(2024, month, 9), "08:00:00", "16:00:00", at, "kiosk", None)
    version = lambda e, branch, salary, at: (e, branch, salary, "n", "clerk", dt.date(2020, 1, 1), at)
    ts = spark.createDataFrame([row(1, 1, 1, T(2024, 1, 9)), row(2, 2, 2, T(2024, 2, 9)), row(3, 3, 3, T(2024, 3, 9)), row(4, 1, 1, T(2024, 5, 2))], schemas.TIMESHEETS)
    emp = spark.createDataFrame([version(1, 10, 100, T(2023, 1, 1)), version(2, 10, 200, T(2023, 1, 1)), version(3, 10, 300, T(2023, 1, 1)),
                                 version(2, 20, 250, T(2024, 5, 1))], schemas.EMPLOYEES)
    first = T(2024, 5, 1)
    load = lambda t, e, now: loads.load_since_last_update(spark, t, e, main, now=now)
    load(ts.where(ts.recorded_at < first), emp.where(emp.updated_at < first), first)
    assert loads.last_load_time(spark, main) == first
    keys = {tuple(r) for r in loads.affected_keys(ts, emp, first).collect()}
    assert keys == {(2024, 1, 10), (2024, 2, 10), (2024, 2, 20)}
    for now in (T(2024, 5, 3), T(2024, 5, 4)):
        assert_same_rows(load(ts, emp, now).collect(), costs.monthly_cost_exact(ts, emp).collect())
