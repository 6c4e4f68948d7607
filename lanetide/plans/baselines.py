"""Baseline forecasts that use only group means. A model must outperform these to justify its cost."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, hour, lit, sqrt

from lanetide.functions.numeric import clip
from lanetide.operators.groupings import CELL, CELL_HOUR
from lanetide.operators.metrics import mse, r2
from lanetide.operators.panel import TARGET
from lanetide.operators.splits import with_last_days_held_out
from lanetide.operators.statistics import GroupStatistics
from lanetide.operators.temporal import with_clock_parts

UNKNOWN_HOUR = -1


def backtest_cell_hour_means(observations: DataFrame, days: int = 2) -> DataFrame:
    """Forecast the last `days` days from earlier means per cell and hour, and report error metrics by hour."""
    df = with_clock_parts(with_last_days_held_out(observations, days))
    model = GroupStatistics([CELL_HOUR.only("mean")]).fit(df.filter(~col("held_out")))
    actual = col(TARGET)
    forecast = col("gh_hour_mean")
    return (
        model.transform(df.filter("held_out"))
        .groupBy(coalesce("hour", lit(UNKNOWN_HOUR)).alias("hour"))
        .agg(
            count("*").alias("row_count"),
            avg(actual).alias("mean_demand"),
            avg(forecast).alias("mean_forecast"),
            sqrt(mse(actual, forecast)).alias("rmse"),
            r2(actual, forecast).alias("r2"),
        )
    )


def forecast_by_hourly_means(counts: DataFrame, requests: DataFrame) -> DataFrame:
    """Predict each request's `demand` as its cell-hour mean, falling back to the cell mean, then the global mean."""
    estimator = GroupStatistics(
        [CELL, replace(CELL_HOUR.only("mean"), backoff="gh_mean")]
    )
    counts, requests = (df.withColumn("hour", hour("ts")) for df in (counts, requests))
    return (
        estimator.fit(counts)
        .transform(requests)
        .select("row_id", clip(col("gh_hour_mean")).alias(TARGET))
    )
