"""Ready-to-run jobs over a folder of input tables.

Each function takes a session and a folder holding ``timesheets.parquet``,
``employees.parquet``, ``branches.parquet``, ``branch_month_costs.parquet``
and ``timesheet_exports.parquet`` and returns the job's result as a
DataFrame. Jobs that publish or load tables write below a fresh run folder in
the session's shared work folder (``spark.checkpoint.dir``) and return what
they wrote, read back. Parameters a scheduler would pass (run date, day
ranges) have defaults so each job can run unattended over whole tables.
"""

from __future__ import annotations

import datetime as dt
import zlib

from pyspark.sql import DataFrame, SparkSession

from shiftcost import session
from shiftcost.operators import (
    allocation, analytics, audits, costs, dedup, employees as roster, models, reports, shifts, working_time,
)
from shiftcost.plans import csv_load, headcounts, loads, named_tables, publish
from shiftcost.sinks import tables as sinks
from shiftcost.sources import exports
from shiftcost.sources.csv_files import csv_scan as read_csv, write_csv
from shiftcost import schemas
from shiftcost.sources.tables import read_table, register_table, table_scan as read_catalog_table
from shiftcost.streaming import jobs as streams, sessions
from shiftcost.streaming.sources import export_line_stream, timesheet_stream

# Run date used when a daily job is started without one.
DEFAULT_AS_OF = dt.datetime(2024, 10, 20, 9, 30)
# Day range of the default backfill.
DEFAULT_BACKFILL = (dt.date(2024, 10, 18), dt.date(2024, 10, 21))
# First day of the shifts on which learned fills are tested.
DEFAULT_SPLIT_DAY = dt.date(2024, 7, 1)
# Periods of the default headcount estimates, both days included.
DEFAULT_PERIODS = [(dt.date(2023, 1, 1), dt.date(2024, 12, 31)), (dt.date(2024, 1, 1), dt.date(2024, 3, 31)),
                   (dt.date(2024, 2, 10), dt.date(2024, 2, 23))]
SESSION_GAP_MINUTES = 30
# Time of the load before, for a main table that has no record of one.
DEFAULT_LAST_LOAD = dt.datetime(2024, 11, 1)


def _ts(spark, d):
    return read_table(spark, d, "timesheets")


def _emp(spark, d):
    return read_table(spark, d, "employees")


def _exact(spark, d):
    return costs.monthly_cost_exact(_ts(spark, d), _emp(spark, d))


def _main_copy(spark: SparkSession, d: str, name: str) -> str:
    """A fresh main table in a new run folder, initialised from ``branch_month_costs``."""
    path = session.new_run_dir(spark, name) + "/main"
    loads.initialise_main(spark, read_table(spark, d, "branch_month_costs"), path)
    return path


# Reports ------------------------------------------------------------------

def monthly_cost_exact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact report, published as a table partitioned by year and month, with a run-log entry."""
    run = session.new_run_dir(spark, "monthly_cost_exact")
    return publish.publish_exact_report(spark, _ts(spark, sf_dir), _emp(spark, sf_dir),
                                        f"{run}/report", f"{session.work_root(spark)}/run_log",
                                        {"source": sf_dir})


def monthly_cost_hourly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hourly report, replacing its table wholly, laid out by branch."""
    run = session.new_run_dir(spark, "monthly_cost_hourly")
    return publish.publish_hourly_report(spark, _ts(spark, sf_dir), _emp(spark, sf_dir), f"{run}/report")


def hours_by_salary(spark, sf_dir):
    return costs.exact_hours_by_salary(_ts(spark, sf_dir), _emp(spark, sf_dir))


def monthly_cost_current_roster(spark, sf_dir):
    return costs.monthly_cost_current_roster(_ts(spark, sf_dir), _emp(spark, sf_dir))


def profile_comparison(spark, sf_dir):
    ts, emp = _ts(spark, sf_dir), _emp(spark, sf_dir)
    return audits.profile_comparison(costs.monthly_cost_exact(ts, emp), costs.monthly_cost_hourly(ts, emp))


def cost_rollup(spark, sf_dir):
    return reports.cost_rollup(_exact(spark, sf_dir), read_table(spark, sf_dir, "branches"))


def branch_cost_trend(spark, sf_dir):
    session.work_root(spark)
    # The report is joined with itself; materialise the small result once.
    return reports.branch_cost_trend(_exact(spark, sf_dir).checkpoint())


def top_branches_by_cost_per_hour(spark, sf_dir):
    return reports.top_branches_by_cost_per_hour(_exact(spark, sf_dir), 3)


def payroll_cost_allocation(spark, sf_dir):
    return allocation.payroll_cost_allocation(_ts(spark, sf_dir), _emp(spark, sf_dir))


def cost_change_drivers(spark, sf_dir):
    return allocation.cost_change_drivers(_ts(spark, sf_dir), _emp(spark, sf_dir))


def month_close_restatement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The exact report beside what it said when each month closed on the fifth of the next."""
    return reports.month_close_restatement(_ts(spark, sf_dir), _emp(spark, sf_dir), 5)


# Row-level steps ------------------------------------------------------------

def recent_rows(spark, sf_dir):
    return audits.recent_rows(_ts(spark, sf_dir), DEFAULT_AS_OF, 1)


def clock_seconds(spark, sf_dir):
    return shifts.clock_seconds_table(_ts(spark, sf_dir))


def duplicate_rows(spark, sf_dir):
    return dedup.duplicate_rows(_ts(spark, sf_dir))


def dedup_drop_one(spark, sf_dir):
    return dedup.dedup_drop_one(_ts(spark, sf_dir))


def dedup_keep_first(spark, sf_dir):
    return dedup.dedup_keep_first(_ts(spark, sf_dir))


def duplicate_group_summary(spark, sf_dir):
    return dedup.duplicate_group_summary(_ts(spark, sf_dir))


def redelivered_records(spark, sf_dir):
    return dedup.redelivered_records(_ts(spark, sf_dir))


def shift_hours_exact(spark, sf_dir):
    return shifts.shift_hours_exact(dedup.kept_punches(_ts(spark, sf_dir)))


def shift_hours_hourly(spark, sf_dir):
    return shifts.shift_hours_hourly(dedup.dedup_keep_first(_ts(spark, sf_dir)))


def punch_timestamps(spark, sf_dir):
    return shifts.punch_timestamps(dedup.dedup_keep_first(_ts(spark, sf_dir)))


def overnight_shifts(spark, sf_dir):
    return shifts.overnight_shifts(dedup.kept_punches(_ts(spark, sf_dir)))


def imputed_punches(spark, sf_dir):
    return shifts.imputed_punches(dedup.kept_punches(_ts(spark, sf_dir)))


def join_employees(spark, sf_dir):
    kept = shifts.shift_hours_exact(dedup.kept_punches(_ts(spark, sf_dir)))
    return roster.join_employees(kept, _emp(spark, sf_dir))


# Roster ---------------------------------------------------------------------

def latest_employee_version(spark, sf_dir):
    return roster.latest_employee_version(_emp(spark, sf_dir))


def employee_validation(spark, sf_dir):
    return roster.employee_validation(_emp(spark, sf_dir), read_table(spark, sf_dir, "branches"))


def employees_without_shifts(spark, sf_dir):
    return roster.employees_without_shifts(_emp(spark, sf_dir), _ts(spark, sf_dir))


# Audits ---------------------------------------------------------------------

def punch_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows with unreadable punches, written as a quarantine table and read back."""
    path = session.new_run_dir(spark, "punch_validation") + "/quarantine"
    sinks.overwrite_table(audits.punch_validation(_ts(spark, sf_dir)), path, partition_by=())
    return spark.read.parquet(path)


def quality_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run counts of the exact job, appended to the run log with the run's parameters."""
    ts, emp = _ts(spark, sf_dir), _emp(spark, sf_dir)
    counts = audits.quality_counts(ts, emp)
    logged = publish.append_run_log(spark, counts, f"{session.work_root(spark)}/run_log",
                                    {"source": sf_dir, "job": "quality_counts"})
    return logged.select(*counts.columns)


def orphan_timesheets(spark, sf_dir):
    return audits.orphan_timesheets(_ts(spark, sf_dir), _emp(spark, sf_dir))


def open_shift_report(spark, sf_dir):
    return audits.open_shift_report(_ts(spark, sf_dir), _emp(spark, sf_dir))


def late_records(spark, sf_dir):
    return audits.late_records(_ts(spark, sf_dir), 2)


def badge_concentration(spark, sf_dir):
    return audits.badge_concentration(_ts(spark, sf_dir))


def employee_month_hours(spark, sf_dir):
    return audits.employee_month_hours(_ts(spark, sf_dir))


def daily_hours_by_employee(spark, sf_dir):
    return audits.daily_hours_by_employee(_ts(spark, sf_dir))


def branch_month_headcount(spark, sf_dir):
    return audits.branch_month_headcount(_ts(spark, sf_dir), _emp(spark, sf_dir))


def salary_overlap_audit(spark, sf_dir):
    return audits.salary_overlap_audit(_ts(spark, sf_dir), _emp(spark, sf_dir))


def imputation_impact(spark, sf_dir):
    return audits.imputation_impact(_ts(spark, sf_dir), _emp(spark, sf_dir))


def main_table_duplicate_keys(spark, sf_dir):
    return audits.main_table_duplicate_keys(read_table(spark, sf_dir, "branch_month_costs"))


def main_table_drift(spark, sf_dir):
    return audits.main_table_drift(read_table(spark, sf_dir, "branch_month_costs"), _exact(spark, sf_dir))


# Analytics ------------------------------------------------------------------

def overlapping_shifts(spark, sf_dir):
    return working_time.overlapping_shifts(_ts(spark, sf_dir))


def hourly_staffing(spark, sf_dir):
    return working_time.hourly_staffing(_ts(spark, sf_dir), _emp(spark, sf_dir))


def rolling_week_hours(spark, sf_dir):
    return working_time.rolling_week_hours(_ts(spark, sf_dir))


def work_streaks(spark, sf_dir):
    return analytics.work_streaks(_ts(spark, sf_dir))


def coincident_punch_groups(spark, sf_dir):
    return analytics.coincident_punch_groups(_ts(spark, sf_dir), 3)


def approx_distinct_employees(spark, sf_dir):
    return analytics.approx_distinct_employees(_ts(spark, sf_dir), _emp(spark, sf_dir))


def distinct_employees_any_period(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated headcounts of three periods, from summaries stored per branch and day."""
    path = session.new_run_dir(spark, "distinct_employees_any_period") + "/summaries"
    headcounts.add_summaries(_ts(spark, sf_dir), _emp(spark, sf_dir), path)
    return headcounts.employees_in_periods(spark, path, DEFAULT_PERIODS)


def approx_shift_length_quantiles(spark, sf_dir):
    return analytics.approx_shift_length_quantiles(_ts(spark, sf_dir), _emp(spark, sf_dir))


def heavy_hitter_badges(spark, sf_dir):
    return analytics.heavy_hitter_badges(_ts(spark, sf_dir), 0.01)


def checkout_imputation_model(spark, sf_dir):
    return models.checkout_imputation_model(_ts(spark, sf_dir), _emp(spark, sf_dir))


def punch_fill_model_evaluation(spark, sf_dir):
    return models.punch_fill_model_evaluation(_ts(spark, sf_dir), _emp(spark, sf_dir), DEFAULT_SPLIT_DAY)


def branch_cost_forecast(spark, sf_dir):
    return models.branch_cost_forecast(_exact(spark, sf_dir))


def anomalous_shift_scoring(spark, sf_dir):
    return models.anomalous_shift_scoring(_ts(spark, sf_dir), _emp(spark, sf_dir))


# Sinks and loads ------------------------------------------------------------

def overwrite_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The exact report written to a table location, replacing what it held, and read back."""
    path = session.new_run_dir(spark, "overwrite_table") + "/report"
    sinks.overwrite_table(_exact(spark, sf_dir), path)
    return sinks.read_folder(spark, path)


def _recent_batch(spark, sf_dir):
    return loads.incremental_batch(_ts(spark, sf_dir), _emp(spark, sf_dir), DEFAULT_AS_OF, 1)


def append_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The recent-rows batch appended to a copy of the main table, existing files untouched."""
    main = _main_copy(spark, sf_dir, "append_rows")
    sinks.append_rows(_recent_batch(spark, sf_dir), main)
    return sinks.read_folder(spark, main)


def delete_matching_keys(spark, sf_dir):
    main = read_table(spark, sf_dir, "branch_month_costs")
    return sinks.delete_matching_keys(main, _recent_batch(spark, sf_dir))


def replace_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The full exact report upserted by key into a copy of the main table."""
    main = _main_copy(spark, sf_dir, "replace_by_key")
    loads.keyed_replace(spark, _exact(spark, sf_dir), main)
    return loads.read_main(spark, main)


def incremental_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    main = _main_copy(spark, sf_dir, "incremental_load")
    return loads.incremental_load(spark, _ts(spark, sf_dir), _emp(spark, sf_dir), main, DEFAULT_AS_OF)


def incremental_load_months(spark: SparkSession, sf_dir: str) -> DataFrame:
    main = _main_copy(spark, sf_dir, "incremental_load_months")
    return loads.incremental_load_months(spark, _ts(spark, sf_dir), _emp(spark, sf_dir), main, DEFAULT_AS_OF)


def load_since_last_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main table after all keys were recomputed that rows since November 2024 may change."""
    main = _main_copy(spark, sf_dir, "load_since_last_update")
    return loads.load_since_last_update(spark, _ts(spark, sf_dir), _emp(spark, sf_dir), main, DEFAULT_LAST_LOAD)


def staged_load_recovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A daily load stopped after staging its merged months, then finished by recovery."""
    main = _main_copy(spark, sf_dir, "staged_load_recovery")
    ts, emp = _ts(spark, sf_dir), _emp(spark, sf_dir)
    try:
        loads.incremental_load(spark, ts, emp, main, DEFAULT_AS_OF, stop_after="merged")
    except loads.LoadInterrupted:
        pass
    loads.recover(spark, main)
    return loads.read_main(spark, main)


def named_tables_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Both reports refreshed as catalog tables; the main table starts from the folder's earlier report."""
    stem = f"branch_costs_{zlib.crc32(sf_dir.encode()):08x}"
    main, staging, hourly = f"{stem}_main", f"{stem}_staging", f"{stem}_hourly"
    named_tables.write_named_table(read_table(spark, sf_dir, "branch_month_costs"), main)
    return named_tables.refresh_reports(spark, _ts(spark, sf_dir), _emp(spark, sf_dir), main, staging, hourly)


def backfill_daily_loads(spark: SparkSession, sf_dir: str) -> DataFrame:
    main = _main_copy(spark, sf_dir, "backfill_daily_loads")
    first, last = DEFAULT_BACKFILL
    return loads.backfill_daily_loads(spark, _ts(spark, sf_dir), _emp(spark, sf_dir), main, first, last)


# CSV exports ----------------------------------------------------------------

def _lines(spark, sf_dir):
    return read_table(spark, sf_dir, "timesheet_exports")


def table_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The timesheet file registered as an external catalog table and read by name."""
    path = f"{sf_dir.rstrip('/')}/timesheets.parquet"
    name = f"timesheets_{zlib.crc32(path.encode()):08x}"  # one table per location, whatever the number of calls
    if not spark.catalog.tableExists(name):
        register_table(spark, name, path)
    return read_catalog_table(spark, name)


def csv_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The timesheet records written as CSV files and read back with the declared record schema."""
    path = session.new_run_dir(spark, "csv_scan") + "/timesheets_csv"
    write_csv(_ts(spark, sf_dir).select(*schemas.EXPORT_RECORD.fieldNames()), path)
    return read_csv(spark, path, schemas.EXPORT_RECORD)


def csv_export_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export lines parsed into a typed records table; failing lines go to a quarantine table."""
    run = session.new_run_dir(spark, "csv_export_parse")
    return csv_load.ingest_export_lines(spark, _lines(spark, sf_dir), f"{run}/records", f"{run}/quarantine")


def csv_export_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unparseable export lines with their reason, written as their own table."""
    path = session.new_run_dir(spark, "csv_export_quarantine") + "/quarantine"
    sinks.overwrite_table(exports.quarantine_export_lines(_lines(spark, sf_dir)), path, partition_by=())
    return spark.read.parquet(path)


def csv_export_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Latest export version per record id, merged into a records table."""
    path = session.new_run_dir(spark, "csv_export_latest") + "/records"
    return csv_load.merge_latest_records(spark, exports.parse_export_lines(_lines(spark, sf_dir)), path)


def export_record_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every version of every exported record with the dates it was valid, from a stored history."""
    path = session.new_run_dir(spark, "export_record_history") + "/history"
    return csv_load.extend_record_history(spark, exports.parse_export_lines(_lines(spark, sf_dir)), path)


def all_sites_monthly_cost(spark: SparkSession, sf_dir: str) -> DataFrame:
    run = session.new_run_dir(spark, "all_sites_monthly_cost")
    return csv_load.all_sites_monthly_cost(spark, _ts(spark, sf_dir), _lines(spark, sf_dir), _emp(spark, sf_dir),
                                           f"{run}/report", f"{run}/quarantine")


def daily_csv_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    run = session.new_run_dir(spark, "daily_csv_load")
    main = f"{run}/main"
    loads.initialise_main(spark, read_table(spark, sf_dir, "branch_month_costs"), main)
    return csv_load.daily_csv_load(spark, _lines(spark, sf_dir), _emp(spark, sf_dir), main,
                                   f"{run}/quarantine", DEFAULT_AS_OF.date())


# Streaming ------------------------------------------------------------------
# Each job streams the table's files (the glob matches ``timesheets.parquet``
# and any further landed ``timesheets*.parquet`` files), runs until the
# available input is consumed, and returns its output folder read back.

def _ts_files(sf_dir):
    return f"{sf_dir.rstrip('/')}/timesheets*.parquet"


def streaming_redelivery_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    run = session.new_run_dir(spark, "streaming_redelivery_dedup")
    streams.run_redelivery_dedup(spark, timesheet_stream(spark, _ts_files(sf_dir)), f"{run}/records",
                                 f"{run}/checkpoint")
    return streams.read_landed(spark, f"{run}/records")


def streaming_csv_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    run = session.new_run_dir(spark, "streaming_csv_ingest")
    lines = export_line_stream(spark, f"{sf_dir.rstrip('/')}/timesheet_exports*.parquet")
    streams.run_csv_ingest(spark, lines, f"{run}/parsed", f"{run}/quarantine", f"{run}/checkpoint")
    return streams.read_parsed(spark, f"{run}/parsed")


def streaming_monthly_cost(spark: SparkSession, sf_dir: str) -> DataFrame:
    run = session.new_run_dir(spark, "streaming_monthly_cost")
    streams.run_monthly_cost(spark, timesheet_stream(spark, _ts_files(sf_dir)), _emp(spark, sf_dir),
                             f"{run}/out", f"{run}/checkpoint", lag_days=3)
    return streams.read_report(spark, f"{run}/out")


def streaming_daily_punch_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    run = session.new_run_dir(spark, "streaming_daily_punch_counts")
    streams.run_daily_punch_counts(spark, timesheet_stream(spark, _ts_files(sf_dir)), f"{run}/out",
                                   f"{run}/checkpoint", lag_days=3)
    streams.publish_open_dates(spark, f"{run}/out")
    return streams.read_daily_counts(spark, f"{run}/out")


def upload_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The bursts in which each branch's records arrived; the end of the input closes the last ones."""
    run = session.new_run_dir(spark, "upload_sessions")
    latest = _ts(spark, sf_dir).agg({"recorded_at": "max"}).first()[0]
    if latest is not None:  # all files are read in one batch, so the clock cannot overtake them
        sessions.advance_clock(spark, f"{run}/clock", sessions.end_of_input(latest, SESSION_GAP_MINUTES))
    sessions.run_upload_sessions(spark, timesheet_stream(spark, _ts_files(sf_dir)), f"{run}/clock", _emp(spark, sf_dir),
                                 f"{run}/sessions", f"{run}/checkpoint", SESSION_GAP_MINUTES)
    return sessions.read_sessions(spark, f"{run}/sessions")
