"""Salaries spread over hours, changes explained, months restated: hand-made rows with known answers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shiftcost import schemas
from shiftcost.operators import allocation, costs, models, reports
from shiftcost.sources.tables import read_table
from tests.conftest import assert_same_rows, sf
from tests.fixtures import timesheets_df

D, T = dt.date, dt.datetime


def versions(spark, rows):
    """HR rows from (employe_id, branch_id, salary, updated_at)."""
    return spark.createDataFrame([(i, b, s, "name", "clerk", D(2019, 1, 1), at) for i, b, s, at in rows], schemas.EMPLOYEES)


def shifts(spark, rows):
    """Shifts from 08:00 of so many hours, from (employee_id, date, hours)."""
    return timesheets_df(spark, [(n, e, day, "08:00:00", f"{8 + h:02d}:00:00") for n, (e, day, h) in enumerate(rows, 1)])


def test_each_day_costs_what_its_hr_version_says(spark):
    emp = versions(spark, [
        (1, 10, 3000, T(2024, 1, 20)), (1, 20, 6000, T(2024, 2, 11, 9)), (1, 20, 6000, T(2024, 2, 11, 9)),
        (1, 99, 1, T(2024, 2, 11, 8)),  # overwritten the same day
        (2, 10, 3000, T(2023, 1, 1)), (3, 10, None, T(2023, 1, 1)), (4, None, 500, T(2023, 1, 1))])
    ts = shifts(spark, [
        (1, D(2024, 1, 2), 8),   # before the earliest version: that one counts
        (1, D(2024, 2, 10), 6), (1, D(2024, 2, 11), 2),  # a version counts from its day on
        (2, D(2024, 1, 2), 8), (2, D(2024, 1, 3), 4), (3, D(2024, 1, 2), 5), (4, D(2024, 1, 2), 2), (9, D(2024, 1, 2), 8),
        (None, D(2024, 1, 2), 8), (2, D(2024, 3, 1), 0)])
    got = allocation.payroll_cost_allocation(ts, emp).collect()
    assert_same_rows(got, [
        (2024, 1, 10, 3, 25.0, 20.0, 6000.0, 300.0),  # two equal salaries both count
        (2024, 1, None, 1, 2.0, 2.0, 500.0, 250.0),
        (2024, 2, 10, 1, 6.0, 6.0, 2250.0, 375.0), (2024, 2, 20, 1, 2.0, 2.0, 1500.0, 750.0),
        (2024, 3, 10, 1, 0.0, 0.0, 0.0, None)])


def test_salaries_add_up_over_all_branches(spark):
    d = sf("odd")
    ts, emp = read_table(spark, d, "timesheets"), read_table(spark, d, "employees")
    entries = allocation.employee_branch_costs(ts, emp)
    one_salary = (emp.groupBy("employe_id").agg(F.min("salary").alias("low"), F.max("salary").alias("salary"),
                                                F.count_if(F.col("salary").isNull()).alias("unpaid"))
                  .where("low = salary AND unpaid = 0"))
    months = entries.groupBy("employee_id", "year", "month").agg(F.sum("cost").alias("cost"), F.sum("seconds").alias("s"))
    both = months.where("s > 0").join(one_salary, F.col("employee_id") == F.col("employe_id"))
    assert both.count() > 100 and both.where(F.abs(F.col("cost") - F.col("salary")) > 1e-6).count() == 0


def test_a_raise_for_stayers_moves_only_their_pay(spark):
    emp = versions(spark, [(1, 10, 1000, T(2023, 1, 1)), (1, 10, 1500, T(2024, 2, 1)), (2, 10, 1000, T(2023, 1, 1))])
    ts = shifts(spark, [(e, D(2024, m, 5), 10) for e in (1, 2) for m in (1, 2)])
    assert_same_rows(allocation.cost_change_drivers(ts, emp).collect(), [(2024, 2, 10, 100.0, 125.0, 0.0, 25.0, 0.0, 0.0)])


def test_leavers_joiners_and_gaps(spark):
    emp = versions(spark, [(i, 10, s, T(2023, 1, 1)) for i, s in [(1, 1000), (2, 4000), (3, 100)]])
    ts = shifts(spark, [(1, D(2023, 12, 5), 10), (2, D(2023, 12, 5), 10), (1, D(2024, 1, 5), 8), (3, D(2024, 1, 5), 2),
                        (1, D(2024, 3, 5), 8), (2, D(2024, 4, 5), 8)])
    got = {(r.year, r.month): tuple(r)[3:] for r in allocation.cost_change_drivers(ts, emp).collect()}
    assert got == {(2024, 1): (250.0, 110.0, -150.0, 0.0, 25.0, -15.0),  # they add up to 110 - 250
                   (2024, 4): (125.0, 500.0, None, None, None, None)}  # nobody stayed; February has no entries


def test_late_records_restate_a_month(spark):
    emp = versions(spark, [(1, 10, 100, T(2023, 1, 1)), (2, 20, 200, T(2023, 1, 1)), (3, 30, 300, T(2023, 1, 1)), (4, 40, 400, T(2023, 1, 1))])
    close = T(2024, 2, 5)
    before = close - dt.timedelta(microseconds=1)
    rows = [(1, 1, D(2024, 1, 31), "08:00:00", None, before),          # open record, 10 h by its filled checkout ...
            (2, 1, D(2024, 1, 31), "08:00:00", "12:00:00", close),     # ... until the complete one arrives too late
            (3, 2, D(2024, 1, 31), "08:00:00", "12:00:00", before),
            (4, 3, D(2024, 1, 31), "08:00:00", "12:00:00", close),
            (5, 4, D(2024, 1, 31), "08:00:00", "12:00:00", before), (6, 4, D(2024, 1, 31), "08:00:00", "12:00:00", close)]
    ts = spark.createDataFrame([(*row, "manual", None) for row in rows], schemas.TIMESHEETS)
    got = reports.restated_months(costs.monthly_cost_exact(reports.known_at_close(ts, 5), emp), costs.monthly_cost_exact(ts, emp))
    assert got.columns == ["year", "month", "branch_id", "closed_hours", "final_hours", "closed_salary", "final_salary",
                           "closed_ratio", "final_ratio", "restated"]
    assert_same_rows(got.collect(), [
        (2024, 1, 10, 10.0, 4.0, 100, 100, 10.0, 25.0, True), (2024, 1, 20, 4.0, 4.0, 200, 200, 50.0, 50.0, False),
        (2024, 1, 30, None, 4.0, None, 300, None, 75.0, True), (2024, 1, 40, 4.0, 4.0, 400, 400, 100.0, 100.0, False)])


def test_both_sides_of_a_month_close_come_from_one_pass(spark, monkeypatch):
    emp = versions(spark, [(1, 10, 100, T(2023, 1, 1)), (2, 10, 200, T(2023, 1, 1)), (3, 20, 300, T(2023, 1, 1))])
    day, close = D(2024, 1, 31), T(2024, 2, 5)
    before = close - dt.timedelta(days=1)
    rows = [(1, 1, day, "08:00:00", "12:00:00", close),     # unknown at the close, so the next two are the pair then ...
            (2, 1, day, "08:00:00", "12:00:00", before),
            (3, 1, day, "08:00:00", "12:00:00", before),
            (4, 1, day, "13:00:00", None, close),           # ... and this open record is removed since
            (5, 2, day, None, None, before),                # no hours, but the pay counts at both times
            (6, 3, day, "08:00:00", None, close), (6, 3, day, "08:00:00", None, close),  # a record delivered twice
            (7, None, day, "08:00:00", "12:00:00", before)]
    ts = spark.createDataFrame([(*row, "manual", None) for row in rows], schemas.TIMESHEETS)
    stored = []
    monkeypatch.setattr(reports, "materialise", lambda df, _: stored.append(df) or df.localCheckpoint())
    got = reports.month_close_restatement(ts, emp, 5)
    assert [df._jdf.queryExecution().optimizedPlan().toString().count("RepartitionByExpression") for df in stored] == [1]
    want = reports.restated_months(costs.monthly_cost_exact(reports.known_at_close(ts, 5), emp), costs.monthly_cost_exact(ts, emp))
    assert_same_rows(got.collect(), want.collect())
    assert_same_rows(got.collect(), [(2024, 1, 10, 4.0, 12.0, 300, 300, 75.0, 25.0, True), (2024, 1, 20, None, 10.0, None, 300, None, 30.0, True)])


def test_fill_evaluation_by_hand(spark):
    emp = versions(spark, [(1, 10, 100, T(2023, 1, 1)), (2, None, 100, T(2023, 1, 1))])
    split = D(2024, 7, 1)
    ts = shifts(spark, [(1, D(2024, 5, d), 6) for d in range(1, 31)] + [(1, split, 6), (1, D(2024, 7, 2), 8), (2, split, 9), (None, split, 10)])
    got = {r.branch_id: r for r in models.punch_fill_model_evaluation(ts, emp, split).collect()}
    # The true ends are 14:00 and 16:00, the fixed one is 18:00 and the learned one 14:00.
    assert got[10].shifts == 2 and got[10].fixed_error == 3.0 and got[10].learned_error == pytest.approx(1.0)
    assert got[None].shifts == 2 and got[None].fixed_error == got[None].learned_error == pytest.approx(0.5)


def test_learned_fills_beat_fixed_ones_and_never_see_later_shifts(spark):
    d, split = sf("sf0.01"), D(2024, 7, 1)
    ts, emp = read_table(spark, d, "timesheets"), read_table(spark, d, "employees")
    rows = models.punch_fill_model_evaluation(ts, emp, split).collect()
    total = sum(r.shifts for r in rows)
    mean = lambda name: sum(r.shifts * r[name] for r in rows) / total
    assert mean("learned_error") < mean("fixed_error")
    # With all later ends moved to the same time, the fixed errors and the learned ones change by what the fills imply.
    roster = models.branch_of_employee(emp)
    known = lambda t: models.complete_shifts(t).where(F.col("date") < F.lit(split))
    moved = ts.withColumn("checkout", F.when(F.col("date") >= F.lit(split), F.lit("23:00:00")).otherwise(F.col("checkout")))
    for one, other in zip(models.fit_shift_ends(known(ts), roster), models.fit_shift_ends(known(moved), roster)):
        assert_same_rows(one.collect(), other.collect())
