"""Shared fixtures: the Spark session, test data directories and an empty warehouse."""

import os
from collections.abc import Iterator
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starloom.session import build_session
from starloom.sources.warehouse import Warehouse
from tests.awkward_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny jobs, where the optimising JIT compiler never pays off.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
    }
    # Allow two attempts per task to mimic task retries on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


class _DataDirs(dict):
    """Resolve realistic datasets lazily, so only tests that use them need TEST_DATA_DIR."""

    def __missing__(self, name: str) -> str:
        return str(
            Path(
                os.environ["TEST_DATA_DIR"],
                {"sample": "sf0.01", "large": "sf0.1"}[name],
            )
        )


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return the directories of exported tables: realistic (two sizes), edge-case and empty."""
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(edge_case_dir, seed=1)
    write_edge_case_tables(empty_dir, seed=1, rows=0)
    return _DataDirs(awkward=str(edge_case_dir), empty=str(empty_dir))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), datetime(2024, 3, 1))
