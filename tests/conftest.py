"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from cuadre.session import build_session, session_settings
from tests.builders import write_edge_case_dataset

FORCE_SHUFFLE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session in a DST time zone, since results must be time zone independent."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def spread_out(spark: SparkSession) -> Iterator[None]:
    """Disable partition coalescing and automatic broadcast joins to simulate large inputs."""
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        yield


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to a sample dataset with a few thousand documents."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a small generated dataset with nulls, ties, duplicates and hot keys."""
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample", "awkward"])
def any_dataset(request: pytest.FixtureRequest) -> str:
    """Parametrize over the sample and edge-case datasets, forcing shuffles for the latter."""
    if request.param == "awkward":
        request.getfixturevalue("spread_out")
    return request.getfixturevalue(request.param)
