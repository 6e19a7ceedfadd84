"""Shared fixtures for the Spark session, warehouses and snapshot directories."""

import os
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from quotemill.session import build_session
from quotemill.warehouse.environment import Warehouse
from tests.rough import write_edge_case_snapshot

# The tests run thousands of tiny queries, so avoid overhead that only pays off for large ones.
TINY_QUERY_SETTINGS = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC"
    ),
    "spark.buffer.pageSize": "1m",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.leafNodeDefaultParallelism": "2",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            **TINY_QUERY_SETTINGS,
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            # Results must not depend on the session time zone, so test with an unusual one.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(
        spark, str(tmp_path / "warehouse"), name=f"test_{uuid.uuid4().hex[:8]}"
    )


@pytest.fixture
def setting(spark) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def no_broadcast(setting) -> None:
    """Disable automatic broadcast joins."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def many_tasks(setting) -> None:
    """Disable AQE partition coalescing so small shuffles run as multiple tasks, like large ones."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def market(data_dir) -> str:
    """Return the path of a snapshot with enough companies for statistical checks."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def rough_market(market, tmp_path_factory) -> str:
    """Copy the `market` snapshot, adding handwritten edge-case rows to every table."""
    return write_edge_case_snapshot(Path(market), tmp_path_factory.mktemp("rough"))
