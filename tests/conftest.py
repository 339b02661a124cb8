from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from tests import made_up
from tillcast import limits
from tillcast.session import create_session_builder

JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"

# These limits let a few hundred rows exercise the code paths meant for very large tables.
TINY_LIMITS = {
    limits.LOOKUP_BYTES: 0,
    limits.MODEL_BYTES: 12_000,
    limits.BLOCK_ROWS: 16,
    limits.FILE_ROWS: 12,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = (
        create_session_builder()
        # Retry failed tasks, as a cluster would.
        .master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # On tables this small, the JVM's optimising JIT compiler costs more time than it saves.
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # Table timestamps are timezone-naive, and results must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_all_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_all_tables(tmp_path_factory.mktemp("empty"), empty=True)


@contextmanager
def limited(spark: SparkSession, values: dict[limits.Limit, int]) -> Iterator[None]:
    for limit, value in values.items():
        spark.conf.set(limit.key, value)
    try:
        yield
    finally:
        for limit in values:
            spark.conf.unset(limit.key)


@pytest.fixture
def tiny_limits(spark: SparkSession) -> Iterator[None]:
    with limited(spark, TINY_LIMITS):
        yield
