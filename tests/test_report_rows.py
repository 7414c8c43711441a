"""Hand-made expected rows for the reports over records, staff and stored months (all values are made up)."""

import datetime as dt

from shiftcost import schemas
from shiftcost.operators import audits, employees, reports
from tests.conftest import assert_same_rows
from tests.fixtures import employees_df, timesheets_df

D = dt.date
T = dt.datetime


def report_df(spark, rows):
    return spark.createDataFrame(rows, schemas.REPORT)


def branches_df(spark, regions):
    return spark.createDataFrame([(i, f"branch {i}", "city", region, D(2019, 1, 1)) for i, region in regions.items()], schemas.BRANCHES)


def test_records_with_faults(spark):
    ts, emp = timesheets_df(spark), employees_df(spark)
    assert_same_rows(audits.orphan_timesheets(ts, emp).collect(), [(99, 2020, 1, 1, D(2020, 1, 6), D(2020, 1, 6))])
    assert_same_rows(audits.open_shift_report(ts, emp).collect(), [
        (2019, 12, 10, 1, 0, 0, 0, 0), (2020, 1, 10, 8, 2, 2, 0, 0), (2020, 1, 20, 8, 0, 1, 0, 0), (2020, 1, 30, 1, 1, 1, 1, 0),
        (2020, 1, None, 1, 0, 0, 0, 0)])
    odd = timesheets_df(spark, [(1, 1, D(2020, 1, 6), "junk", "17:00:00"), (2, 1, D(2020, 1, 6), None, "25:00"),
                                (3, 1, D(2020, 1, 6), "x", "y"), (4, 1, D(2020, 1, 6), "", "17:00:00")])
    got = audits.punch_validation(odd).select("timesheet_id", "checkin_state", "checkout_state", "problem").collect()
    assert_same_rows(got, [(1, "unreadable", "valid", "checkin"), (2, "missing", "unreadable", "checkout"), (3, "unreadable", "unreadable", "both")])


def test_late_records_count_whole_days_once_per_record(spark):
    # All records arrive at midnight of the first of February.
    rows = [(1, 1, D(2020, 1, 31), None, None), (2, 1, D(2020, 1, 30), None, None), (2, 1, D(2020, 1, 30), None, None), (3, None, D(2020, 1, 2), None, None)]
    got = audits.late_records(timesheets_df(spark, rows), 2).select("timesheet_id", "lateness_days").collect()
    assert_same_rows(got, [(2, 2), (3, 30)])


def test_hours_and_badges_of_employees(spark):
    ts = timesheets_df(spark)
    months = {(r.employee_id, r.month): tuple(r)[3:] for r in audits.employee_month_hours(ts).collect()}
    assert months[4, 1] == (5, 3, 32.0, 0) and months[5, 1] == (1, 1, 0.0, 1) and months[1, 12] == (1, 1, 8.0, 0)
    days = {(r.employee_id, r.date): tuple(r)[2:] for r in audits.daily_hours_by_employee(ts).collect()}
    assert days[4, D(2020, 1, 8)] == (2, 9.0, 8 * 3600, 18 * 3600) and days[2, D(2020, 1, 31)] == (1, 8.0, 22 * 3600, 30 * 3600)
    shared = [(1, 7, D(2020, 1, 6), None, None), (2, 7, D(2020, 1, 6), None, None), (3, 7, D(2020, 1, 7), None, None), (4, None, D(2020, 1, 6), None, None)]
    assert_same_rows(audits.badge_concentration(timesheets_df(spark, shared)).collect(), [(7, 3, 0.75, 2, 2)])


def test_pay_and_fills_behind_a_month(spark):
    ts, emp = timesheets_df(spark), employees_df(spark)
    assert_same_rows(audits.salary_overlap_audit(ts, emp).collect(), [(2020, 1, 10, 15000, 21000, 6000, 1)])
    got = audits.imputation_impact(ts, emp).where("branch_id < 30").collect()
    assert_same_rows(got, [(2019, 12, 10, 8.0, 0.0, 0, 0, 0.0), (2020, 1, 10, 25.75, 35.0, 4, 0, 35 / 60.75), (2020, 1, 20, 32.0, 0.0, 0, 0, 0.0)])


def test_staff_versions_and_faults(spark):
    person = lambda i, branch, salary, year: (i, branch, salary, "name", "clerk", D(2018, 1, 1), T(year, 1, 1))
    emp = spark.createDataFrame([person(1, 10, 100, 2019), person(1, 20, 200, 2020), person(1, 20, 200, 2020), person(2, 10, 100, 2019),
                                 person(3, None, 100, 2019), person(4, 77, None, 2019)], schemas.EMPLOYEES)
    latest = employees.latest_employee_version(emp).select("employe_id", "branch_id", "salary", "versions").collect()
    assert_same_rows(latest, [(1, 20, 200, 2), (2, 10, 100, 1), (3, None, 100, 1), (4, 77, None, 1)])
    faults = employees.employee_validation(emp, branches_df(spark, {10: "north", 20: "north"})).collect()
    assert_same_rows(faults, [(1, 3, 2, 2, False, False, False), (3, 1, 1, 1, False, True, False), (4, 1, 1, 0, True, False, True)])
    assert_same_rows(employees.employees_without_shifts(employees_df(spark), timesheets_df(spark)).collect(), [(7, 20, 7000, D(2019, 1, 1))])


def test_views_over_the_report(spark):
    rows = [(2020, 1, 1, 10.0, 100, 10.0), (2020, 2, 1, 10.0, 300, 30.0), (2020, 1, 2, 20.0, 200, 10.0)]
    rolled = reports.cost_rollup(report_df(spark, rows), branches_df(spark, {1: "north", 2: None})).collect()
    assert_same_rows(rolled, [
        ("branch_month", 2020, 1, 1, None, 10.0, 100, 10.0), ("branch_month", 2020, 2, 1, None, 10.0, 300, 30.0),
        ("branch_month", 2020, 1, 2, None, 20.0, 200, 10.0), ("branch_year", 2020, None, 1, None, 20.0, 400, 20.0),
        ("branch_year", 2020, None, 2, None, 20.0, 200, 10.0), ("region_year", 2020, None, None, "north", 20.0, 400, 20.0),
        ("region_year", 2020, None, None, None, 20.0, 200, 10.0), ("year", 2020, None, None, None, 40.0, 600, 15.0)])
    before = report_df(spark, rows + [(2019, 12, 2, 0.0, 50, 0.0)])
    assert_same_rows(reports.branch_cost_trend(before).collect(), [
        (2020, 1, 1, 10.0, None, None, None), (2020, 2, 1, 30.0, 10.0, 20.0, 2.0), (2020, 1, 2, 10.0, 0.0, 10.0, None),
        (2019, 12, 2, 0.0, None, None, None)])
    assert_same_rows(reports.top_branches_by_cost_per_hour(report_df(spark, rows), 1).collect(),
                     [(2020, 1, 1, 1, 10.0, 10.0), (2020, 2, 1, 1, 30.0, 10.0)])


def test_stored_report_against_a_fresh_one(spark):
    same, old, new, gone = (2020, 1, 1, 10.0, 100, 10.0), (2020, 2, 1, 5.0, 100, 20.0), (2020, 2, 1, 10.0, 100, 10.0), (2019, 1, 1, 1.0, 1, 1.0)
    fresh = report_df(spark, [same, new, (2020, 3, 1, 1.0, 2, 2.0)])
    stored = report_df(spark, [same, same, old, new, gone])
    assert_same_rows(audits.main_table_duplicate_keys(stored).collect(), [(2020, 1, 1, 2, 1, 10.0, 10.0), (2020, 2, 1, 2, 2, 5.0, 10.0)])
    assert_same_rows(audits.main_table_drift(stored, fresh).collect(), [
        (2020, 1, 1, 2, 10.0, 10.0, "same"), (2020, 2, 1, 2, 10.0, 10.0, "changed"), (2020, 3, 1, 0, None, 1.0, "missing_in_main"),
        (2019, 1, 1, 1, 1.0, None, "missing_in_report")])
    hourly = spark.createDataFrame([(2020, 1, 1, 15.0), (2020, 1, None, 3.0)], schemas.HOURLY_REPORT)
    assert_same_rows(audits.profile_comparison(report_df(spark, [same, new]), hourly).collect(), [
        (2020, 1, 1, 10.0, 15.0, 0.5, True), (2020, 2, 1, 10.0, None, None, False), (2020, 1, None, None, 3.0, None, False)])
