"""Shared fixtures: one local Spark session, the test-data folders, DuckDB views."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from newsbeat.session import build_session

PROJECT_TABLES = ("fetch_specs", "api_responses", "messages", "sentiment_replies", "corpus_files")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="newsbeat-tests", shuffle_partitions=8,
                            extra={"spark.ui.showConsoleProgress": "false",
                                   "spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with every table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    """A comparable form of one result value."""
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def rows_of(df, columns=None) -> Counter:
    cols = columns or df.columns
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def duck_rows(con, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(norm(row[i]) for i in idx) for row in rel.fetchall())


def assert_close_rows(got: list[tuple], want: list[tuple], n_key: int, label: str = "",
                      tol: float = 1e-9) -> None:
    """Rows keyed by their first ``n_key`` values; other values equal or within ``tol``."""
    g = {r[:n_key]: r[n_key:] for r in got}
    w = {r[:n_key]: r[n_key:] for r in want}
    assert len(g) == len(got) and len(w) == len(want), f"{label}: repeated keys"
    assert set(g) == set(w), f"{label}: keys differ, e.g. {list(set(g) ^ set(w))[:3]}"
    for k, vals in w.items():
        for a, b in zip(g[k], vals):
            if isinstance(b, float) and a is not None:
                assert abs(a - b) <= tol * max(1.0, abs(b)), f"{label}: {k}: {a} != {b}"
            else:
                assert a == b, f"{label}: {k}: {a} != {b}"


def assert_same_rows(got: Counter, want: Counter, label: str = "") -> None:
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{label}: {sum(missing.values())} missing, {sum(extra.values())} unexpected; "
        f"missing e.g. {list(missing)[:3]}; unexpected e.g. {list(extra)[:3]}")
