"""Shared fixtures: one local Spark session, the test-data folders and DuckDB views."""

from __future__ import annotations

import functools
import inspect
import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

from wardlens.sources.schemas import TABLE_SCHEMAS


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="wardlens-test-")


@pytest.fixture(scope="session")
def spark(scratch) -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .appName("wardlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    return session


# Cut-off of the reference SQL, after all rows of the tables.
AS_OF = "2020-01-01 00:00:00"
# Made up for the tests; keys the pseudonyms of the research extract.
SECRET = "test"


def at_cut_off(job):
    """``job`` with its cut-off fixed and the test's secret, where it takes them."""
    values = {"as_of": AS_OF, "at": AS_OF, "secret": SECRET}
    return functools.partial(job, **{name: values[name] for name in values.keys() & inspect.signature(job).parameters})


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    return tuple(v) if isinstance(v, list) else v


def _key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def as_multiset(rows) -> list[tuple]:
    """Rows as sorted tuples with floats rounded, for order-insensitive comparison."""
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)
