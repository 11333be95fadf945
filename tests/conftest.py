"""Shared fixtures for the Spark session and test data."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import samples
from tillroll.plans.refresh import Refresh
from tillroll.session import build_session
from tillroll.sources.inputs import Lookups
from tillroll.sources.warehouse import Warehouse

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": " ".join(FAST_STARTUP_JVM_OPTIONS),
        "spark.buffer.pageSize": "1m",
        "spark.shuffle.sort.bypassMergeThreshold": "1",
        "spark.sql.leafNodeDefaultParallelism": "3",
        "spark.ui.showConsoleProgress": "false",
        # Keep small inputs spread across multiple tasks and range partitions.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Europe/London",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the test data root, which has one subdirectory per scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(params=["10MB", "-1"], ids=["broadcast", "shuffle"])
def join_strategy(request, configure) -> None:
    """Run a test with automatic broadcast joins enabled, then disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", request.param)


@pytest.fixture
def many_buckets(monkeypatch) -> None:
    """Distribute even a small log across all tasks so that it spans multiple buckets."""
    monkeypatch.setattr("tillroll.scale.copies.FEWEST_ROWS_PER_TASK", 1)


@pytest.fixture(scope="session")
def shop(spark, tmp_path_factory) -> Warehouse:
    """Return the refreshed warehouse for the sample shop, whose expected values are hand-computed. Do not modify."""
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("shop"))
    Refresh(warehouse, Lookups(spark), samples.log(spark, samples.SHOP_LINES)).run()
    return warehouse
