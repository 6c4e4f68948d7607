"""Queries that compute lag and rolling-window features from each cell's time series."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from lanetide.models.persistence import load_step, save_step
from lanetide.operators.cleaning import MedianImputer
from lanetide.operators.history import (
    FULL_HISTORY,
    HOURLY_HISTORY,
    History,
    build_road_series,
    with_history,
)
from lanetide.operators.ordering import OrderedGroups
from lanetide.operators.panel import PANEL_KEY, get_train_rows
from lanetide.operators.saved_history import SavedHistory
from lanetide.operators.series_audit import audit_series
from lanetide.operators.temporal import with_clock_parts
from lanetide.plans.features import with_hourly_history
from lanetide.runtime import materialise_columns
from lanetide.sources.outputs import VersionedOutput
from lanetide.sources.tables import (
    read_hourly_panel,
    read_table,
    read_tables,
    road_panel,
)


def demand_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand lags at offsets between 1 and 48 rows within each cell."""
    lag_spec = History(FULL_HISTORY.lags)
    return with_history(_load_road_series(spark, data_dir), lag_spec).rows.select(
        *PANEL_KEY, *lag_spec.columns
    )


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean, dispersion, median, min and max of preceding demand, and its expanding mean."""
    rolling_spec = replace(FULL_HISTORY, lags=())
    return with_history(_load_road_series(spark, data_dir), rolling_spec).rows.select(
        *PANEL_KEY, *rolling_spec.columns
    )


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 20 lag and rolling features, imputing missing values with training medians."""
    features_df = materialise_columns(
        with_history(_load_road_series(spark, data_dir), FULL_HISTORY).rows.select(
            *PANEL_KEY, *FULL_HISTORY.columns
        )
    )
    return (
        MedianImputer(FULL_HISTORY.columns)
        .fit(get_train_rows(features_df))
        .transform(features_df)
    )


def saved_history_features(
    spark: SparkSession, data_dir: str, output: VersionedOutput | None = None
) -> DataFrame:
    """Save the observation history and compute the requests' 20 imputed features from the saved copy only."""
    observations_df, requests_df = map(
        with_clock_parts, read_tables(spark, data_dir, "road_obs", "road_requests")
    )
    with (output or VersionedOutput.scratch(spark)).replacing("history") as path:
        save_step(spark, SavedHistory.of(observations_df, FULL_HISTORY), path)
    return (
        load_step(spark, path)
        .describe(requests_df)
        .select("row_id", *FULL_HISTORY.columns)
    )


def hourly_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag and rolling features for hourly counts, substituting the cell mean for requests."""
    features_df = with_hourly_history(read_hourly_panel(spark, data_dir))
    return features_df.select(
        *PANEL_KEY, *HOURLY_HISTORY.columns, "geohash_hour_mean_demand"
    )


def series_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each cell's gaps, duplicate time slots, late arrivals, constant-value runs and lag time alignment."""
    return audit_series(
        with_clock_parts(read_table(spark, data_dir, "road_obs")), FULL_HISTORY.lags
    )


def _load_road_series(spark: SparkSession, data_dir: str) -> OrderedGroups:
    return build_road_series(with_clock_parts(road_panel(spark, data_dir)))
