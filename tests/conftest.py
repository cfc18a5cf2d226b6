"""Shared fixtures for the Spark session and the sample libraries."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from shelfscope.session import build_session
from tests import limits


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # With tiny inputs, compiling and describing plans dominates runtime. Reduce that overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.buffer.pageSize": "1m",
    }
    session = build_session("tests", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_libraries():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def settings(spark):
    """Yield a function that overrides a Spark config value for the duration of one test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            limits.setting(spark, name, value)
        )


@pytest.fixture
def at_scale(spark):
    with limits.shrunk(spark):
        yield
