"""Physical-plan properties: no Python UDFs, pushed filters, pruned columns, bounded shuffles."""

import contextlib
import datetime as dt
import io
import re

import pytest

from shiftcost import catalog
from shiftcost.functions.clock import clock_seconds
from shiftcost.operators import audits, costs, dedup, models, working_time
from shiftcost.sources.exports import classify_lines, parse_export_lines, quarantine_export_lines
from shiftcost.sources.tables import read_table
from tests.conftest import sf


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark):
    d = sf("sf0.001")
    return read_table(spark, d, "timesheets"), read_table(spark, d, "employees")


PURE = ["monthly_cost_exact", "monthly_cost_hourly", "dedup_drop_one", "shift_hours_exact", "quality_counts",
        "coincident_punch_groups", "anomalous_shift_scoring", "csv_export_parse", "imputation_impact",
        "approx_shift_length_quantiles", "checkout_imputation_model"]


@pytest.mark.parametrize("name", PURE)
def test_no_python_udf(spark, name):
    p = plan(getattr(catalog, name)(spark, sf("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in p


def test_recency_filter_reaches_scan(spark, tables):
    ts, _ = tables
    p = plan(audits.recent_rows(ts, dt.datetime(2024, 10, 20, 9, 30)))
    assert "PushedFilters: [IsNotNull(date), GreaterThan(date,2024-10-19)]" in p


def test_report_reads_only_needed_columns(spark, tables):
    ts, emp = tables
    p = plan(costs.monthly_cost_exact(ts, emp))
    assert "note" not in p and "recorded_at" not in p and "full_name" not in p


def test_keep_first_is_a_group_limit(spark, tables):
    ts, _ = tables
    assert "WindowGroupLimit" in plan(dedup.dedup_keep_first(ts))


def exchange_inputs(df) -> list[str]:
    """The input column lists of every shuffle in the formatted plan."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    text = buf.getvalue()
    return re.findall(r"\(\d+\) Exchange\s*\nInput \[\d+\]: \[([^\]]*)\]", text)


def test_drop_one_shuffles_full_rows_once(spark, tables):
    ts, _ = tables
    inputs = exchange_inputs(dedup.dedup_drop_one(ts))
    assert inputs, "expected shuffles"
    assert sum("note" in cols for cols in inputs) == 1


def test_exact_report_shuffles_no_full_rows(spark, tables):
    ts, emp = tables
    inputs = exchange_inputs(costs.monthly_cost_exact(ts, emp))
    assert inputs and not any("note" in cols or "recorded_at" in cols for cols in inputs)


@pytest.mark.parametrize("name", ["overlapping_shifts", "hourly_staffing", "anomalous_shift_scoring", "overnight_shifts"])
def test_punch_texts_are_parsed_before_the_shuffle_only(spark, name, monkeypatch):
    # Filters on repaired punches must not parse the texts again; what would be stored is looked at as a plan.
    seen = []
    monkeypatch.setattr(models, "materialise", lambda df, _: seen.append(df) or df)
    seen.append(getattr(catalog, name)(spark, sf("sf0.001")))
    after, before = seen[0]._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression")
    assert "regexp_extract" in before and "regexp_extract" not in after


def test_matched_punch_texts_are_not_split(spark):
    # Texts made up for this test; all but the first three are no punches.
    texts = ["08:15:09", " 8:15:09 ", "23:59:59", "24:00:00", "8:5:09", "08:15", "08:15:09.5", "8:15:09Z", "", None]
    read = spark.createDataFrame([(text,) for text in texts], "punch string").select(clock_seconds("punch").alias("s"))
    assert [r.s for r in read.collect()] == [29709, 29709, 86399] + [None] * 7
    assert "split(" not in read._jdf.queryExecution().optimizedPlan().toString()


def test_norms_shuffle_only_counts_of_shift_lengths(spark):
    lengths = spark.createDataFrame([(1, 3600, 2), (1, 7200, 1), (2, 60, 1)], "employee_id long, shift_s long, shifts long")
    norms = models._robust_norm(lengths, "employee_id", "employee")
    inputs = exchange_inputs(norms)
    assert inputs and all("shift_s" in cols and "shifts" in cols for cols in inputs)
    assert {(r.employee_id, r.employee_median, r.employee_mad) for r in norms.collect()} == {(1, 1.0, 0.0), (2, 1 / 60, 0.0)}


def test_staffing_is_summed_by_branch_before_hours_become_rows(spark, tables):
    p = working_time.hourly_staffing(*tables)._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= p.find("Generate posexplode") < p.find("Aggregate [branch_id")


def test_export_lines_are_split_once(spark):
    lines = read_table(spark, sf("sf0.001"), "timesheet_exports")
    assert parse_export_lines(lines)._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_checked_export_lines_are_not_checked_again(spark):
    lines = classify_lines(read_table(spark, sf("sf0.001"), "timesheet_exports")).localCheckpoint()
    for df in (parse_export_lines(lines), quarantine_export_lines(lines)):
        assert "split(" not in df._jdf.queryExecution().optimizedPlan().toString()


def test_drift_check_computes_the_fresh_report_once(spark):
    assert "Window" not in plan(catalog.main_table_drift(spark, sf("sf0.001")))  # duplicates were removed before it was stored
