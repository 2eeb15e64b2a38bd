from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from hazeline.models.pooled.shards import SHARD_ROWS_SETTING
from hazeline.operators.segments import SEGMENT_ROWS_SETTING
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a non-UTC SparkSession with segments and shards small enough to split all test data."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
        .config("spark.python.sql.dataFrameDebugging.enabled", False)
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.session.timeZone", "America/Denver")
        .config(SEGMENT_ROWS_SETTING, "150")
        .config(SHARD_ROWS_SETTING, "1000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def small_tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def odd_tables(small_tables, tmp_path_factory) -> str:
    """Return the path to a copy of the small tables with edge-case rows added to each."""
    output_dir = tmp_path_factory.mktemp("odd_tables")
    write_edge_case_tables(Path(small_tables), output_dir)
    return str(output_dir)
