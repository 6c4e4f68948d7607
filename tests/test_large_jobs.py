"""Tests for what jobs materialize when their training sets count as large. Features are stubbed with synthetic values."""

import pytest

from lanetide.models.boosting import BINNED_ROWS_SETTING, TrainingSet
from lanetide.plans import hourly
from lanetide.plans.features import FULL
from lanetide.queries import models


@pytest.fixture(scope="module")
def rows(spark):
    session = spark.newSession()
    session.conf.set(BINNED_ROWS_SETTING, "1")
    return session.range(0, 200, 1, 1).selectExpr(
        "id AS row_id", "int(id % 7) AS day", "id / 200D AS demand"
    )


@pytest.fixture
def written(spark, monkeypatch):
    """Record the columns of each DataFrame a job checkpoints or writes, and interrupt the job at its first tree fit."""
    column_lists, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget

    def interrupt(*_):
        raise InterruptedError

    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: column_lists.append(df.columns) or original_checkpoint(df),
    )
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: column_lists.append(df.columns) or original_write(df)),
    )
    monkeypatch.setattr(TrainingSet, "fit", interrupt)
    return column_lists


def make_feature_stub(feature_names):
    column_exprs = (
        "side",
        "row_id",
        "int(row_id % 2) AS fold",
        "demand",
        *(f"row_id % 9 AS {name}" for name in feature_names),
    )
    return lambda panel_df, *_: panel_df.selectExpr(*column_exprs)


def test_ordered_encoding_is_materialized_once_without_unused_columns(rows, written):
    column_exprs = (
        "string(row_id % 3) AS geohash",
        "timestamp_ntz'2025-03-17 08:00:00' AS ts",
        "'rain' AS weather",
    )
    with pytest.raises(InterruptedError):
        hourly.compare_cell_encodings(
            rows.selectExpr("row_id", "demand", *column_exprs)
        )
    row_level_writes = [columns for columns in written if "row_id" in columns]
    assert len(row_level_writes) == 3 and not any(
        "weather" in columns for columns in row_level_writes
    )


def test_feature_importance_does_not_materialize_inputs(rows, written, monkeypatch):
    monkeypatch.setattr(
        models, "road_panel", lambda *_: rows.selectExpr("*", "'train' AS side")
    )
    monkeypatch.setattr(models, "read_table", lambda *_: None)
    monkeypatch.setattr(models, "road_features", make_feature_stub(FULL.names))
    with pytest.raises(InterruptedError):
        models.feature_importance(rows.sparkSession, "")
    assert written == []
