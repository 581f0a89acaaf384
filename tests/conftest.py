"""Shared fixtures: one local Spark session and DuckDB views over test tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from orderlens.session import build_session

RAW_TABLES = (
    "customer_records",
    "shop_orders",
    "order_items",
    "products",
    "order_payments",
    "order_status_updates",
    "category_translation",
)


def data_dir(name: str) -> str:
    """A folder of test tables below TEST_DATA_DIR (sf0.001, sf0.01, odd, ...)."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        "local[*]",
        app_name="orderlens-tests",
        shuffle_partitions=8,
        extra_conf={
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{location}/{name}.parquet')")
    return con
