from __future__ import annotations

import os
from pathlib import Path

import pytest

from shelftick import Warehouse, build_session
from shelftick.config import REPORT_TIME
from tests.awkward import build_edge_case_feeds
from tests.rows import write_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession with a large UTC offset to expose time zone dependencies."""
    session = build_session(
        "tests",
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the generated tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def generated_dir(data_root) -> Path:
    return data_root / "sf0.01"


@pytest.fixture(scope="session")
def odd_dir(data_root) -> Path:
    """Return the path to generated tables with extra nulls, duplicate rows and duplicate keys."""
    if not (data_root / "odd").is_dir():
        pytest.skip("There are no generated tables with odd rows")
    return data_root / "odd"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> Path:
    return write_feeds(tmp_path_factory.mktemp("awkward"), **build_edge_case_feeds())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> Path:
    return write_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse", now=REPORT_TIME)
