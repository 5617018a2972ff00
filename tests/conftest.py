"""Shared fixtures: one local session per test run, scratch storage, test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from cartwheel.session import build_session

TABLES = ("store_orders", "order_items", "customers", "products", "clickstream", "score_requests")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="cartwheel-tests-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session("local[8]", app_name="cartwheel-tests", shuffle_partitions=8, settings={
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def source(name: str) -> str:
    """Folder of one copy of the raw tables: sf0.001, sf0.01, sf0.1 or the odd copy."""
    root = data_root()
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(root.rstrip("/")), name)
    return path


def duck(folder: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
