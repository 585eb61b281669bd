from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallyworks.session import build_session
from tallyworks.sources.tables import SCHEMAS
from tests.odd_tables import generate_edge_case_tables
from tests.support import data_dir, write_parquet


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tallyworks-tests", "local[*]", settings, log_level="ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of input tables with realistic sample data."""
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of small input tables in which nearly every row has a data quality issue."""
    tables_dir = tmp_path_factory.mktemp("odd")
    for table_name, rows in generate_edge_case_tables().items():
        write_parquet(tables_dir / f"{table_name}.parquet", table_name, rows)
    return str(tables_dir)


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of empty input tables."""
    tables_dir = tmp_path_factory.mktemp("empty")
    for table_name in SCHEMAS:
        write_parquet(tables_dir / f"{table_name}.parquet", table_name, [])
    return str(tables_dir)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def filled_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
