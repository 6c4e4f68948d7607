"""Queries that profile the observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from lanetide.functions.numeric import to_indicator
from lanetide.functions.text import contains_ignore_case
from lanetide.operators import profiling
from lanetide.operators.cleaning import numeric_columns
from lanetide.operators.panel import SCORE, TARGET, TRAIN
from lanetide.operators.ranking import top_rows
from lanetide.operators.reshape import union_labelled
from lanetide.operators.temporal import with_clock_parts
from lanetide.runtime import run_in_parallel
from lanetide.sources.tables import read_table, road_panel


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and missing values for each column of the observations and requests."""
    tables = {TRAIN: "road_obs", SCORE: "road_requests"}
    return union_labelled(
        "side",
        {
            side: profiling.null_profile(read_table(spark, data_dir, name))
            for side, name in tables.items()
        },
    )


def describe_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics, including exact quartiles, for each numeric column."""
    observations = read_table(spark, data_dir, "road_obs")
    return profiling.describe_numbers(observations, numeric_columns(observations))


def describe_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct count and most frequent value of each string column."""
    observations = read_table(spark, data_dir, "road_obs")
    return profiling.describe_text(
        observations, [name for name, dtype in observations.dtypes if dtype == "string"]
    )


def demand_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of demand with 60 equal-width bins."""
    return profiling.histogram(read_table(spark, data_dir, "road_obs"), TARGET)


def demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean demand by hour, by day and by rain indicator."""
    dimensions = {
        "hour": col("hour"),
        "day": col("day"),
        "rain": to_indicator(contains_ignore_case(col("weather"), "rain")),
    }
    return profiling.mean_profile(
        with_clock_parts(read_table(spark, data_dir, "road_obs")), dimensions, TARGET
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw weather, road type and geohash values and rank them by frequency."""
    return profiling.rank_values(
        read_table(spark, data_dir, "road_obs"), ["weather", "road_type", "geohash"]
    )


def busiest_cells(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return the cells with the most observations: the hot keys that can skew joins and windows."""
    cell_counts = (
        read_table(spark, data_dir, "road_obs")
        .groupBy("geohash")
        .agg(count("*").alias("row_count"))
    )
    return top_rows(cell_counts, [-col("row_count"), col("geohash")], top_n)


def distinct_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct days in the training and scoring sets. Scoring-only days have no daily statistics."""
    return road_panel(spark, data_dir).select("side", "day").distinct()


def pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 2D histograms of temperature vs. demand and actual vs. predicted demand."""
    temperature_density, prediction_density = run_in_parallel(
        spark,
        [
            lambda: profiling.pair_density(
                read_table(spark, data_dir, "road_obs"), "temperature", TARGET
            ),
            lambda: profiling.pair_density(
                read_table(spark, data_dir, "member_oof"), TARGET, "pred_a"
            ),
        ],
    )
    return union_labelled(
        "plot",
        {
            "temperature_demand": temperature_density,
            "actual_predicted": prediction_density,
        },
    )


def approx_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of demand, temperature and lanes in a single pass."""
    return profiling.approximate_percentiles(
        read_table(spark, data_dir, "road_obs"), [TARGET, "temperature", "lanes"]
    )


def approx_cell_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of cells and (cell, time) slots per day."""
    distinct_keys = {
        "cell_count": ["geohash"],
        "slot_count": ["geohash", "day", "clock"],
    }
    return profiling.approximate_coverage(
        read_table(spark, data_dir, "road_obs"), "day", distinct_keys
    )
