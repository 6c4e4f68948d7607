from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial

import pytest
from pyspark.sql import DataFrame, SparkSession

from lanetide.operators.lookup import BROADCAST_BYTES_SETTING
from lanetide.operators.ordering import (
    MIN_SLICE_ROWS_SETTING,
    SMALL_SAMPLE_ROWS_SETTING,
)
from lanetide.runtime import small_table
from lanetide.session import build_session
from lanetide.sources.outputs import VersionedOutput

# Force small tables through the large-data code paths: disable broadcasts and split groups into small slices.
LARGE_DATA_SETTINGS = {
    BROADCAST_BYTES_SETTING: "0",
    MIN_SLICE_ROWS_SETTING: "1",
    SMALL_SAMPLE_ROWS_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def large_spark(spark: SparkSession) -> SparkSession:
    """Return a session that treats every table as too large to broadcast or process in a single task."""
    session = spark.newSession()
    for key, value in LARGE_DATA_SETTINGS.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from rows and a schema."""
    return partial(small_table, spark)


@pytest.fixture(scope="session")
def large_table(large_spark: SparkSession) -> Callable[..., DataFrame]:
    return partial(small_table, large_spark)


@pytest.fixture
def output(spark: SparkSession, tmp_path) -> VersionedOutput:
    return VersionedOutput(spark, str(tmp_path / "output"))


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def stored_plans(spark, plan_of, monkeypatch):
    """Capture the query plan of every DataFrame that is checkpointed or written to Parquet during the test."""
    captured_dfs, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = df_class.write.fget
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: captured_dfs.append(df) or checkpoint(df)
    )
    monkeypatch.setattr(
        df_class, "write", property(lambda df: captured_dfs.append(df) or write(df))
    )
    return lambda: "".join(map(plan_of, captured_dfs))
