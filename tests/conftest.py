"""Shared fixtures, including the local Spark session and the recorded feed datasets."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from snapfold.operators.ordered import MIN_SLICE_ROWS_SETTING
from snapfold.session import build_session, temporary_sql_conf
from snapfold.sinks import incremental

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a session in a non-UTC time zone to catch results that depend on the time zone."""
    session = build_session(
        "snapfold tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def recorded() -> Path:
    """Return the folder containing the recorded feeds at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def tiny_slices(spark: SparkSession) -> Iterator[None]:
    """Force small groups through the slicing code path used for very large groups."""
    with temporary_sql_conf(spark, {MIN_SLICE_ROWS_SETTING: 1}):
        yield


@pytest.fixture
def large_tables(monkeypatch: pytest.MonkeyPatch) -> None:
    """Force small incremental tables to use the bucketing and filtering applied to large ones."""
    monkeypatch.setattr(incremental, "BUCKET_BYTES", 8 << 10)
    monkeypatch.setattr(incremental, "SHUFFLE_FREELY_BYTES", 0)
