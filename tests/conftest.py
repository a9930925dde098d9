"""Shared fixtures: one Spark session, the test tables and a DuckDB comparison helper."""

from __future__ import annotations

import math
import os
import sys
import tempfile
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from logsentry.clock import set_default_now
from logsentry.session import build_session

CLOCK = "2026-03-11 00:15:00"
TABLES = ["waf_events", "raw_docs", "site_pages", "asn_networks", "ae_runs", "ae_tensors", "ae_scalers"]


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "logsentry-tests", 8)
    configured = session.conf.get("spark.checkpoint.dir", None)
    session.sparkContext.setCheckpointDir(configured or tempfile.mkdtemp(prefix="logsentry-ckpt-"))
    set_default_now(CLOCK)
    yield session


@pytest.fixture(scope="session")
def root_small() -> str:
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def root_mid() -> str:
    return data_root("sf0.01")


def duck(root: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of(records) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def assert_same(df, sql: str, root: str):
    """The Spark result equals the DuckDB result as a bag of rows (doubles to 6 places)."""
    got = rows_of(df.collect())
    con = duck(root)
    rel = con.sql(sql)
    expected = rows_of(rel.fetchall())
    assert list(df.columns) == [c for c in rel.columns], (df.columns, rel.columns)
    assert len(got) == len(expected), (len(got), len(expected))
    for a, b in zip(got, expected):
        assert len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)), (a, b)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y
