"""Shared pytest fixtures for the Spark session and test tables."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tacholab.operators.ecg import tiles
from tacholab.operators.ordered import ROWS_PER_TASK_SETTING
from tacholab.runtime.session import start_session
from tacholab.sources import csv_text
from tests import odd_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    options = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # On tables this small, the optimising JIT compiler (C2) costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Use a large UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        # Use the minimum tile size so that a recording of a few minutes crosses several tile boundaries.
        tiles.CORE_TO_OVERLAP_SETTING: "1",
    }
    session = start_session("tests", "local[8]", options)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the sample tables at the smallest scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the standard tables with handcrafted edge-case rows and return their directory."""
    data_dir = str(tmp_path_factory.mktemp("odd-tables"))
    odd_tables.write_all_tables(data_dir)
    return data_dir


@pytest.fixture
def tiny_tasks(spark: SparkSession) -> Iterator[None]:
    """Lower the rows-per-task limit so that even small groups are too large for one task."""
    spark.conf.set(ROWS_PER_TASK_SETTING, "40")
    yield
    spark.conf.unset(ROWS_PER_TASK_SETTING)


@pytest.fixture
def tiny_csv_pieces(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the large-file threshold to a few bytes and split CSV files into two-record chunks."""
    monkeypatch.setattr(csv_text, "_LARGE_FILE_BYTES", 6)
    monkeypatch.setattr(csv_text, "_RECORDS_PER_PIECE", 2)


@pytest.fixture
def no_broadcasts(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Disable broadcast joins to exercise the shuffle joins used for large tables."""
    monkeypatch.setattr(tiles, "_BROADCAST_LAYOUT_BLOCKS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def unmerged_shuffles(spark: SparkSession, no_broadcasts: None) -> Iterator[None]:
    """Disable AQE so shuffle partitions are not coalesced and tests can see how a key's rows are distributed."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")
