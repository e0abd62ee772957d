"""Shared fixtures: one local Spark session and the folders of input tables.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd``.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "admissions",
    "dim_medical_condition",
    "dim_admission_type",
    "dim_insurance",
    "dim_medication",
    "dim_test_result",
    "load_audit",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(params=["sf0.001", "odd"])
def table_dir(request) -> str:
    return os.path.join(data_root(), request.param)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every input table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "as_tuple"):
        return round(float(v), 6)
    return v


def normalized_rows(rows) -> list[tuple]:
    """Rows as tuples with floats rounded, sorted with nulls first, for order-free comparison."""
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is not None, str(type(v)), v if v is not None else 0) for v in r))
