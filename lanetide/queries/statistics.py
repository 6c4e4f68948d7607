"""Queries that add aggregate statistics of observed demand to observations and requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lanetide.operators.cell_statistics import with_group_statistics
from lanetide.operators.cleaning import clean_categories
from lanetide.operators.groupings import (
    CELL_DAY,
    CELL_DAY_HOUR,
    CELL_HOUR,
    CONTEXT_GROUPINGS,
    DAY,
    HOUR,
    PREFIX_GROUPINGS,
    TIME_GROUPINGS,
    Grouping,
    get_output_columns,
    out_of_fold,
)
from lanetide.operators.panel import PANEL_KEY, with_id_folds
from lanetide.operators.spatial import with_prefixes
from lanetide.operators.statistics import RELATIVE_DEMAND, with_relative_demand
from lanetide.operators.temporal import with_clock_parts
from lanetide.plans.baselines import backtest_cell_hour_means
from lanetide.sources.tables import read_table, road_panel


def time_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network-wide mean demand for each row's hour, day and 15-minute interval."""
    return _select_group_statistics(road_panel(spark, data_dir), TIME_GROUPINGS)


def cell_hour_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, standard deviation, count and quartiles of demand for each row's cell and hour."""
    return _select_group_statistics(road_panel(spark, data_dir), [CELL_HOUR])


def cell_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and standard deviation of demand for each row's cell and day."""
    return _select_group_statistics(road_panel(spark, data_dir), [CELL_DAY])


def cell_day_hour_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean demand by cell, day and hour, falling back to the cell-hour mean and then the global mean."""
    return _select_group_statistics(
        road_panel(spark, data_dir), [CELL_HOUR.only("mean"), CELL_DAY_HOUR]
    ).drop("gh_hour_mean")


def prefix_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean demand by hour and by day for each row's 3- and 4-character geohash prefixes."""
    return _select_group_statistics(
        with_prefixes(road_panel(spark, data_dir)), PREFIX_GROUPINGS
    )


def context_hour_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean demand by road type and hour, and by weather and hour."""
    return _select_group_statistics(
        clean_categories(road_panel(spark, data_dir), ["road_type", "weather"]),
        CONTEXT_GROUPINGS,
    )


def relative_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratios of cell to network-wide mean demand for each row's hour and for its day."""
    means = _select_group_statistics(
        road_panel(spark, data_dir),
        [HOUR, DAY, CELL_HOUR.only("mean"), CELL_DAY.only("mean")],
    )
    return with_relative_demand(means).select(*PANEL_KEY, *RELATIVE_DEMAND)


def fold_safe_cell_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cell statistics that exclude each training row's fold, to prevent target leakage in cross-validation."""
    groupings = out_of_fold(
        [
            CELL_HOUR.only("mean", "cnt"),
            CELL_DAY.only("mean"),
            CELL_DAY_HOUR.only("mean"),
        ]
    )
    return _select_group_statistics(
        with_id_folds(road_panel(spark, data_dir)), groupings, keep=["fold"]
    )


def cell_hour_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the cell-hour mean baseline on the last two observed days and return metrics by hour."""
    return backtest_cell_hour_means(read_table(spark, data_dir, "road_obs"))


def _select_group_statistics(
    panel: DataFrame, groupings: Sequence[Grouping], keep: Sequence[str] = ()
) -> DataFrame:
    return with_group_statistics(with_clock_parts(panel), groupings).select(
        *PANEL_KEY, *keep, *get_output_columns(groupings)
    )
