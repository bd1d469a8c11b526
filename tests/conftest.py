"""Shared Spark session fixture and config overrides that force the large-input code paths."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import SqlReferenceResults, session_settings
from venuescout import settings
from venuescout.session import build_session

# Lower the thresholds so that even a few rows are salted, split into finer grid cells and processed in multiple Python chunks.
LARGE_INPUT_CONF = {
    settings.SMALL_INPUT_BYTES.name: "0",
    settings.BROADCAST_INPUT_BYTES.name: "0",
    settings.ROWS_PER_TASK.name: "3",
    settings.PAIRS_PER_TASK.name: "50",
    settings.PAIRS_PER_ROW.name: "6",
    settings.BROADCAST_EDGES.name: "0",
    settings.SHAPES_PER_UNION.name: "3",
    settings.BROADCAST_PATCH_BYTES.name: "0",
    settings.BROADCAST_BLOCKS.name: "0",
    settings.BROADCAST_LABELS.name: "1",
    settings.CHUNK_ROWS.name: "200",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def at_any_size(request: pytest.FixtureRequest) -> None:
    """Run a test with the default settings and again with `LARGE_INPUT_CONF`."""
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def sample(data_dir: Path) -> SqlReferenceResults:
    """Provide the sample tables and their SQL reference results."""
    return SqlReferenceResults(data_dir / "sf0.01")
