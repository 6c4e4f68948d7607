"""Check whether each cell's time series is regular enough to use row-based lags instead of time-based lags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lit, struct

from lanetide.functions.clock import MINUTES_PER_DAY
from lanetide.operators.ordering import ordered_groups, running_max, running_sum
from lanetide.operators.panel import TARGET


def audit_series(
    observations: DataFrame, lags: Sequence[int], slot_minutes: int = 15
) -> DataFrame:
    """Return one row of data quality metrics per cell. `observations` must include clock parts.

    ================  ============================================================================
    row_count         total rows
    unreadable_count  rows with a missing or unparseable time, excluded from the metrics below
    filled_slots      time slots with at least one row
    shared_slots      time slots with multiple rows
    gap_count         runs of empty slots between filled slots
    longest_gap       length of the longest gap, in slots
    late_count        rows that arrived after a row with a later event time
    longest_flat_run  length of the longest run of consecutive rows with the same demand
    aligned_lag_N     rows whose Nth predecessor is exactly N slots earlier, for each N in `lags`
    ================  ============================================================================

    Metrics default to 0 when no rows apply. Series are sorted newest first, which reduces late-arrival detection to a
    running extreme of the row ids. The other metrics do not depend on direction, so one sliced pass computes them all.
    """
    event_minute = col("day").cast("long") * MINUTES_PER_DAY + col("time_of_day_min")
    df = observations.select(
        "geohash",
        event_minute.isNotNull().alias("readable"),
        (-event_minute).alias("age"),
        (-col("row_id")).alias("seniority"),
        floor(event_minute / slot_minutes).alias("slot"),
        TARGET,
    )
    series = ordered_groups(df, ["geohash", "readable"], ["age", "seniority"]).lag(
        struct("slot", TARGET),
        {offset: f"next{offset}" for offset in sorted({1, 2, *lags})},
        {"rows": running_sum(lit(1)), "seniority": running_max(col("seniority"))},
    )
    run_start = F.max(
        F.expr(
            f"if(next1 IS NULL OR NOT {TARGET} <=> next1.{TARGET}, rows_before, NULL)"
        )
    )
    running_window = series.window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    series = series.transform(
        lambda sliced_df: sliced_df.withColumn(
            "run_start", run_start.over(running_window)
        )
    )

    metric_exprs = {
        "filled_slots": "count_if(NOT slot <=> next1.slot)",
        "shared_slots": "count_if(slot = next1.slot AND NOT slot <=> next2.slot)",
        "gap_count": "count_if(next1.slot > slot + 1)",
        "longest_gap": "max(next1.slot - slot - 1)",
        "late_count": "count_if(seniority_before > seniority)",
        "longest_flat_run": "max(rows_before - run_start + 1)",
        **{
            f"aligned_lag_{offset}": f"count_if(next{offset}.slot = slot + {offset})"
            for offset in lags
        },
    }
    # The first rows of a slice may continue a run that started in an earlier slice.
    boundary_exprs = {
        "last_start": "max(run_start)",
        "inherited_end": "max(if(run_start IS NULL, rows_before + 1, NULL))",
    }
    aggregates = {"rows": "count(*)", **metric_exprs, **boundary_exprs}
    slice_stats, preceding_window = series.per_slice(
        {name: F.expr(expr) for name, expr in aggregates.items()}
    )
    cross_slice_run_length = col("inherited_end") - F.max("last_start").over(
        preceding_window
    )
    slice_stats = slice_stats.withColumn(
        "longest_flat_run", greatest("longest_flat_run", cross_slice_run_length)
    )
    total_exprs = (
        f"greatest({'max' if name.startswith('longest') else 'sum'}(if(readable, {name}, 0)), 0) AS {name}"
        for name in metric_exprs
    )
    count_exprs = (
        "sum(rows) AS row_count",
        "sum(if(readable, 0, rows)) AS unreadable_count",
    )
    return slice_stats.groupBy("geohash").agg(
        *map(F.expr, (*count_exprs, *total_exprs))
    )
