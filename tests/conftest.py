"""Shared fixtures: a local Spark session and DuckDB views over the same Parquet tables."""

from __future__ import annotations

import tempfile

import pytest

from mercato.session import build_session
from mercato.shop import Shop
from table_checks import data_dir, duck_over


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="mercato-tests", shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="mercato-test-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return data_dir("odd")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_shop(spark, odd_dir) -> Shop:
    return Shop.read(spark, odd_dir)


@pytest.fixture(scope="session")
def small_shop(spark, small_dir) -> Shop:
    return Shop.read(spark, small_dir)


@pytest.fixture(scope="session")
def odd_duck(odd_dir):
    return duck_over(odd_dir)
