"""Shared fixtures: one local Spark session and the folders of test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR
environment variable.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from kgchron.session import build_session

TABLES = ["dump_revisions", "fetch_list", "class_membership", "entity_pagerank",
          "instance_triples", "class_scores", "term_labels"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8, driver_memory="6g")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def duck(folder: str, extra: dict | None = None):
    """A DuckDB connection with the folder's tables (and extra DataFrames) as views."""
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    for name, frame in (extra or {}).items():
        con.register(name, frame)
    return con


def rows(df, cols=None, digits: int = 9):
    """Sorted, rounded tuples of a Spark DataFrame."""
    cols = cols or df.columns
    return normalise([tuple(r[c] for c in cols) for r in df.select(*cols).collect()], digits)


def sql_rows(con, sql: str, cols, digits: int = 9):
    frame = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM ({sql})").fetchall()
    return normalise(frame, digits)


def normalise(values, digits):
    def fix(v):
        if isinstance(v, float):
            return round(v, digits)
        if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
            return round(float(v), digits)
        if isinstance(v, (list, tuple)):
            return tuple(fix(x) for x in v)
        if hasattr(v, "tzinfo") and v.tzinfo is not None:
            return v.replace(tzinfo=None)
        return v
    return sorted((tuple(fix(x) for x in row) for row in values), key=repr)
