"""Every job with result-stating SQL agrees with it, on the small and the odd table folders."""

import pytest

from shiftcost import catalog, sql_checks
from tests.conftest import assert_same_rows, duck, sf

NAMES = sorted(sql_checks.ORACLE_SQL)


@pytest.mark.parametrize("name", NAMES)
def test_sf0001(spark, name):
    folder = sf("sf0.001")
    got = getattr(catalog, name)(spark, folder).collect()
    want = duck(folder).execute(sql_checks.ORACLE_SQL[name]).fetchall()
    assert_same_rows(got, want)


ODD = ["dedup_drop_one", "dedup_keep_first", "monthly_cost_exact", "monthly_cost_hourly", "clock_seconds",
       "csv_export_parse", "csv_export_quarantine", "duplicate_group_summary", "redelivered_records",
       "employee_validation", "main_table_drift", "quality_counts", "open_shift_report",
       "payroll_cost_allocation", "cost_change_drivers", "month_close_restatement", "overlapping_shifts", "hourly_staffing",
       "rolling_week_hours", "export_record_history", "upload_sessions", "load_since_last_update",
       "all_sites_monthly_cost"]


@pytest.mark.parametrize("name", ODD)
def test_odd(spark, name):
    folder = sf("odd")
    got = getattr(catalog, name)(spark, folder).collect()
    want = duck(folder).execute(sql_checks.ORACLE_SQL[name]).fetchall()
    assert_same_rows(got, want)


SHUFFLE_JOINS = ["monthly_cost_exact", "monthly_cost_hourly", "dedup_drop_one", "duplicate_rows", "quality_counts",
                 "join_employees", "main_table_drift", "incremental_load", "salary_overlap_audit",
                 "employees_without_shifts", "csv_export_latest"]


@pytest.fixture()
def no_broadcast(spark):
    """Plan every join as a shuffle join, as on data far larger than the broadcast threshold."""
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    yield spark
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("name", SHUFFLE_JOINS)
def test_shuffle_join_plans(no_broadcast, name):
    folder = sf("odd")
    got = getattr(catalog, name)(no_broadcast, folder).collect()
    want = duck(folder).execute(sql_checks.ORACLE_SQL[name]).fetchall()
    assert_same_rows(got, want)
