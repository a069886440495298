"""Shared fixtures: one local session, the test-data folders and a DuckDB runner."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from reviewlens.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]
TABLES = ("businesses", "reviews", "reviewers", "review_messages", "review_export",
          "review_dump_lines", "api_payloads", "valence_lexicon", "token_dictionary")


def data_folder(sf: str = "sf0.01") -> str:
    return os.path.join(DATA_DIR, sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="reviewlens-tests-")
    session = build_session("local[4]", "reviewlens-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folder():
    return data_folder("sf0.01")


def duckdb_rows(sql: str, folder: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.sql(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def normalize(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same_rows(actual, expected, ordered: bool = False):
    a, e = normalize(actual), normalize(expected)
    if not ordered:
        a, e = sorted(a, key=repr), sorted(e, key=repr)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"{x} != {y}"
