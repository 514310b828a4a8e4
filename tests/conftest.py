"""Shared fixtures for the Spark session and source data folders."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from spokeledger.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import sample_folder, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Realistic tables, large enough for some cities to have a reportable fleet."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Edge-case tables with nulls, ties, duplicates and hot keys."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Empty source tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def source(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Factory that writes rows, keyed by table name, to a new source folder."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("source"), **tables)
