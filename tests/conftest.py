"""Shared fixtures: one local Spark session, the test tables and a DuckDB comparer."""

from __future__ import annotations

import math
import os
import tempfile
from pathlib import Path

import pytest

from pitwall.session import build_session


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    warehouse = tempfile.mkdtemp(prefix="pitwall-warehouse-")
    session = build_session("local[*]", "pitwall-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": warehouse,
    })
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pitwall-checkpoints-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in Path(folder).glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v, places: int | None = None):
    """A comparable form of a value; floats rounded to ``places`` when given (sort keys)."""
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, places) if places is not None else v
    if isinstance(v, list):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalise(rows) -> list[tuple]:
    """Rows in a canonical order: sorted on a key with floats rounded to 4 places, so
    that values differing only in the last bits of a double pair up."""
    pairs = [(tuple(_norm(v, 4) for v in r), tuple(_norm(v) for v in r)) for r in rows]
    return [full for _, full in sorted(pairs, key=lambda p: (_key(p[0]), _key(p[1])))]


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, folder: str, sql: str, float_tol: float = 1e-6):
    """The Spark result equals the DuckDB statement's result as a multiset of rows."""
    cols, expected = duckdb_rows(folder, sql)
    assert df.columns == cols, (df.columns, cols)
    got = normalise(tuple(r) for r in df.collect())
    want = normalise(expected)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            assert _close(a, b, float_tol), (g, w)
