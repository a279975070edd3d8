"""Fixtures: a shared local SparkSession, input directories, and a fresh warehouse per test."""

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fareweather.session import build_local_session
from fareweather.sources.warehouse import Warehouse
from tests.builders import write_data_dir
from tests.odd_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A SparkSession in a time zone with DST, to expose any dependence on the session time zone."""
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.sql.session.timeZone": "America/Chicago",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_local_session(4, spark_conf)
    yield session
    session.stop()


def _input_data_dir(scale_factor: str) -> str:
    if not (base_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(base_dir, scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Input directory with about 4,000 trips."""
    return _input_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Input directory with about 40,000 trips."""
    return _input_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Input directory with about 400,000 trips."""
    return _input_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Edge-case inputs: nulls, duplicates, boundary values, bad timestamps, invalid responses."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Input directory with one catalog month and no trip or weather data."""
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_dir(request: pytest.FixtureRequest) -> str:
    """Input directory selected by indirect parametrisation, such as "odd" for ``odd_dir``."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """An empty warehouse under ``tmp_path / "warehouse"``."""
    return Warehouse(
        spark, str(tmp_path / "warehouse"), f"test_{uuid.uuid4().hex[:8]}_"
    )
