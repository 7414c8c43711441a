import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest

from shiftcost.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]
TABLES = ["timesheets", "employees", "branches", "branch_month_costs", "timesheet_exports"]


def sf(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = build_session("local[4]", shuffle_partitions=8,
                      extra_conf={"spark.checkpoint.dir": f"{scratch}/checkpoints",
                                  "spark.sql.warehouse.dir": f"{scratch}/warehouse"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(got, want, rel=1e-7):
    """Multiset equality of rows, floats compared with a relative tolerance."""
    got = sorted([tuple(_norm(x) for x in r) for r in got], key=_key)
    want = sorted([tuple(_norm(x) for x in r) for r in want], key=_key)
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} rows"
    for a, b in zip(got, want):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, (int, float)) and not isinstance(y, bool):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), f"{a} != {b}"
            else:
                assert x == y, f"{a} != {b}"
