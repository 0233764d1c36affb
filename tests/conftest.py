"""Shared fixtures for the Spark session, test tables and warehouses."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_exports
from tests.rows import FakeProducer
from tillstream.operators.skew import HOT_KEY_ROWS_SETTING
from tillstream.session import SHARED_FOLDER_SETTING, create_session, temporary_settings
from tillstream.sources.brokers import FolderBroker
from tillstream.streaming.runner import StreamRunner
from tillstream.warehouse import Warehouse

# Test time is dominated by planning small jobs, which is faster with only the JVM's C1 compiler enabled.
_FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"{_FAST_STARTUP_JVM_OPTIONS} -Dderby.system.home={tmp_path_factory.mktemp('derby')}",
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the session time zone, so use one with a half-hour offset and DST.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = create_session("tillstream-tests", settings)
    if session.conf.get(SHARED_FOLDER_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def example_tables() -> Path:
    """Return the directory containing the example exports `sf0.001`, `sf0.01` and `sf0.1`."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_exports(tmp_path_factory: pytest.TempPathFactory) -> str:
    exports_dir = tmp_path_factory.mktemp("awkward")
    write_exports(exports_dir)
    return str(exports_dir)


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force large-table plans: disable auto-broadcast and partition coalescing, and split hot keys at 12 rows."""
    settings = {
        HOT_KEY_ROWS_SETTING: "12",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def feed(tmp_path: Path) -> FakeProducer:
    return FakeProducer(tmp_path / "topics")


@pytest.fixture
def streams(warehouse: Warehouse, feed: FakeProducer) -> StreamRunner:
    """Return a runner whose streaming jobs process all messages sent to `feed` and then stop."""
    return StreamRunner(
        warehouse, FolderBroker(str(feed.folder)), "earliest", trigger_seconds=None
    )
