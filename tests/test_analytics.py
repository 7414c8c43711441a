"""Analytics checked against brute-force computations on small inputs."""

import datetime as dt
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiftcost import schemas
from shiftcost.operators import models
from shiftcost.operators.components import connected_components
from shiftcost.operators.employees import join_employees
from shiftcost.operators.dedup import dedup_drop_one
from shiftcost.operators.shifts import shift_hours_exact
from shiftcost.sources.tables import read_table
from tests.conftest import sf
from tests.fixtures import employees_df, timesheets_df

D = dt.date


@pytest.fixture(scope="module")
def small(spark):
    d = sf("sf0.01")
    return read_table(spark, d, "timesheets"), read_table(spark, d, "employees")


def _brute_groups(rows, min_days):
    """Pairs sharing a checkin second on min_days dates, then union-find components."""
    by_token = {}
    for emp, date, sec in rows:
        by_token.setdefault((date, sec), set()).add(emp)
    shared = {}
    for (date, _), emps in by_token.items():
        for a in emps:
            for b in emps:
                if a < b:
                    shared.setdefault((a, b), set()).add(date)
    links = [p for p, days in shared.items() if len(days) >= min_days]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    degree = {}
    for a, b in links:
        degree[a] = degree.get(a, 0) + 1
        degree[b] = degree.get(b, 0) + 1
    comps = {}
    for v in degree:
        comps.setdefault(find(v), []).append(v)
    return [(v, min(c), len(c), degree[v]) for c in comps.values() for v in c]


def test_checkout_model_beats_fixed_fill_on_held_out_shifts(spark, small):
    ts, emp = small
    complete = models.complete_shifts(ts).where(F.col("filled").isNull())
    held = F.abs(F.xxhash64("timesheet_id")) % 5 == 0
    roster = models.branch_of_employee(emp)
    model = models.fit_shift_ends(complete.where(~held), roster)
    scored = models.apply_checkout_model(complete.where(held), model, roster).select(
        "checkout_s", "rule_checkout_s", "model_checkout_s").toPandas()
    assert len(scored) == complete.where(held).count()
    mae_rule = (scored.checkout_s - scored.rule_checkout_s).abs().mean()
    mae_model = (scored.checkout_s - scored.model_checkout_s).abs().mean()
    assert mae_model < mae_rule


def test_forecast_matches_weighted_least_squares_over_all_months(spark):
    # Made-up reports: branch 1 has 18 months, branch 2 a single one.
    rng = np.random.default_rng(2)
    rows = [(2023 + i // 12, i % 12 + 1, 1, float(100 + 3 * i + rng.random()), 1000, float(10 + i + rng.random())) for i in range(18)]
    rows.append((2024, 12, 2, 50.0, 100, 2.0))
    got = {r.branch_id: r for r in models.branch_cost_forecast(spark.createDataFrame(rows, schemas.REPORT), fade=0.7).collect()}
    t, weights = np.arange(18), 0.7 ** (17 - np.arange(18))
    for column, name in ((3, "hours_forecast"), (5, "salary_per_hour_forecast")):
        slope, start = np.polyfit(t, [r[column] for r in rows[:18]], 1, w=np.sqrt(weights))
        assert math.isclose(got[1][name], start + 18 * slope, rel_tol=1e-9)
    assert (got[1].year, got[1].month, got[1].history_months) == (2024, 7, 18)
    assert (got[2].year, got[2].month, got[2].hours_forecast, got[2].salary_per_hour_forecast) == (2025, 1, 50.0, 2.0)


def test_anomaly_scores_by_hand(spark):
    # Made-up shifts of 8, 8, 8, 8 and 14 hours, and one of an employee without a branch.
    rows = [(i, 1, D(2024, 1, i), "08:00:00", "16:00:00") for i in range(1, 5)]
    rows += [(5, 1, D(2024, 1, 5), "06:00:00", "20:00:00"), (6, 9, D(2024, 1, 1), "08:00:00", "18:00:00"),
             (7, None, D(2024, 1, 1), "08:00:00", "09:00:00")]
    got = {r.timesheet_id: r for r in models.anomalous_shift_scoring(timesheets_df(spark, rows), employees_df(spark)).collect()}
    assert len(got) == 7 and [got[i].score for i in (1, 2, 3, 4)] == [0.0] * 4
    assert math.isclose(got[5].score, 60.0) and math.isclose(got[5].branch_z, 60.0)
    assert got[6].branch_id is None and got[6].branch_z is None and got[6].score == 0.0 and got[7].score is None


def test_long_chains_are_one_component(spark):
    order = np.random.default_rng(1).permutation(300)
    edges = [(int(a), int(b)) for a, b in zip(order, order[1:])] + [(1000, 1000), (None, 3), (2001, 2000), (2000, 2001)]
    got = {r.v: r.label for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(300)} | {1000: 1000, 2000: 2000, 2001: 2000}
