"""Lag and rolling features for each geohash cell's time series.

Windows are row-based, not time-based, and end just before the current row. A row with a null target
counts towards the window size but contributes no value.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanetide.functions.numeric import EPSILON, sql_double
from lanetide.operators.ordering import (
    OrderedGroups,
    ordered_groups,
    running_count,
    running_sum,
)
from lanetide.operators.panel import (
    SERIES_ORDER,
    TARGET,
    TRAIN,
    is_train,
    with_series_order,
)
from lanetide.operators.reshape import with_sql_columns

# Spark sizes tasks by shuffle bytes, but adding the history features makes rows several times wider.
TASK_ROWS_SETTING = "spark.lanetide.historyTaskRows"
TASK_ROWS = 200_000


@dataclass(frozen=True)
class History:
    """Specification of the lag, rolling and expanding features to build.

    `rolling` lists (statistic, window size) pairs. The statistics are `mean`, `median`, `max`, `min`, `std`
    (sample standard deviation, 0 for fewer than two values) and `cv` (coefficient of variation).
    """

    lags: Sequence[int] = ()
    rolling: Sequence[tuple[str, int]] = ()
    expanding: bool = False
    target: str = TARGET
    suffix: str = ""

    @property
    def reach(self) -> int:
        """Maximum lookback, in rows, across all lags and rolling windows."""
        return max([1, *self.lags, *(size for _, size in self.rolling)])

    @property
    def earlier_values(self) -> dict[int, str]:
        """Mapping from each required lag offset to its temporary column."""
        max_window_size = max((size for _, size in self.rolling), default=0)
        return {
            offset: f"_back_{offset}"
            for offset in sorted({*self.lags, *range(1, max_window_size + 1)})
        }

    @property
    def columns(self) -> list[str]:
        expanding_cols = [self.expanding_name] if self.expanding else []
        return [
            *map(self.lag_name, self.lags),
            *(self.rolling_name(*pair) for pair in self.rolling),
            *expanding_cols,
        ]

    @property
    def expanding_name(self) -> str:
        return f"{self.target}_expanding_mean"

    def lag_name(self, offset: int) -> str:
        return f"{self.target}_lag_{offset}{self.suffix}"

    def rolling_name(self, statistic: str, window_size: int) -> str:
        feature_type = statistic if statistic == "cv" else f"roll_{statistic}"
        return f"{self.target}_{feature_type}_{window_size}{self.suffix}"


def rolling(statistic: str, *window_sizes: int) -> tuple[tuple[str, int], ...]:
    """Build `History.rolling` entries for one statistic over several window sizes."""
    return tuple((statistic, size) for size in window_sizes)


FULL_HISTORY = History(
    lags=(1, 2, 3, 6, 12, 24, 48),
    rolling=(
        *rolling("mean", 3, 6, 12, 24),
        *rolling("std", 3, 6, 24),
        ("median", 6),
        ("max", 6),
        ("min", 6),
        ("max", 12),
        ("cv", 6),
    ),
    expanding=True,
)
REDUCED_HISTORY = History(
    lags=(1, 2, 3, 6, 24),
    rolling=(
        *rolling("mean", 3, 6, 24),
        *rolling("std", 3, 6, 24),
        ("max", 6),
        ("min", 6),
    ),
    expanding=True,
)
HOURLY_HISTORY = History(
    lags=(1, 24, 168), rolling=(*rolling("mean", 3, 24), ("std", 24)), suffix="h"
)


def build_road_series(panel: DataFrame, row_count: int | None = None) -> OrderedGroups:
    """Build one series per geohash from a panel with time components, interleaving training and scoring rows.

    If `row_count` is given, a large panel is repartitioned to a target number of rows per task.
    """
    spark = panel.sparkSession
    series = ordered_groups(
        with_series_order(panel), ["geohash"], SERIES_ORDER, row_count
    )
    num_tasks = math.ceil(
        (row_count or 0) / int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS)))
    )
    return (
        series.in_tasks(num_tasks)
        if num_tasks >= max(spark.sparkContext.defaultParallelism, 2)
        else series
    )


def build_hourly_series(panel: DataFrame) -> OrderedGroups:
    """Build one series per geohash from a timestamped panel, with scoring rows after all training rows."""
    return ordered_groups(
        panel.withColumn("_requested", ~is_train()),
        ["geohash"],
        ["_requested", "ts", "row_id"],
    )


def with_history(series: OrderedGroups, spec: History) -> OrderedGroups:
    """Add the history features to series of any length. Missing values stay null."""
    target = F.col(spec.target).cast("double")
    running_totals = (
        {"_sum": running_sum(target), "_count": running_count(target)}
        if spec.expanding
        else None
    )
    series = series.lag(target, spec.earlier_values, running_totals)
    with_features = series.transform(
        lambda df: compute_history_features(
            df, spec, "try_divide(_sum_before, _count_before)"
        )
    )
    return with_features.transform(lambda df: df.drop("_sum_before", "_count_before"))


def compute_history_features(
    df: DataFrame, spec: History, expanding_mean_sql: str
) -> DataFrame:
    """Replace the temporary lag columns in `spec.earlier_values` with the history features.

    Rolling statistics are computed arithmetically from the lag columns. This is several times faster than
    sliding window frames, which Spark re-aggregates for every row.
    """
    lag_cols = spec.earlier_values
    window_cols = {
        size: [lag_cols[i + 1] for i in range(size)] for _, size in spec.rolling
    }
    count_exprs = {
        f"_count_{size}": " + ".join(f"int({col} IS NOT NULL)" for col in cols)
        for size, cols in window_cols.items()
    }
    mean_exprs = {
        f"_mean_{size}": f"try_divide({' + '.join(f'coalesce({col}, 0)' for col in cols)}, _count_{size})"
        for size, cols in window_cols.items()
    }
    feature_exprs = {
        **{spec.lag_name(offset): lag_cols[offset] for offset in spec.lags},
        **{
            spec.rolling_name(statistic, size): _rolling_statistic_sql(
                statistic, window_cols[size]
            )
            for statistic, size in spec.rolling
        },
        **({spec.expanding_name: expanding_mean_sql} if spec.expanding else {}),
    }
    return reduce(with_sql_columns, (count_exprs, mean_exprs, feature_exprs), df).drop(
        *lag_cols.values(), *count_exprs, *mean_exprs
    )


def _rolling_statistic_sql(statistic: str, lag_cols: Sequence[str]) -> str:
    count = f"_count_{len(lag_cols)}"
    mean = f"_mean_{len(lag_cols)}"
    args_sql = ", ".join([*lag_cols, "NULL"])
    sum_of_squares = " + ".join(
        f"coalesce(pow({col} - {mean}, 2), 0)" for col in lag_cols
    )
    # The lambda stops whole-stage codegen from fusing these long sums into a method too large for the JVM to compile.
    std = f"sqrt(({sum_of_squares}) / transform(array({count}), n -> greatest(n - 1, 1))[0])"
    sorted_values = f"sort_array(array({args_sql}), false)"
    formulas = {
        "mean": mean,
        "std": std,
        "cv": f"{std} / (abs({mean}) + {sql_double(EPSILON)})",
        "median": f"(get({sorted_values}, shiftright({count} - 1, 1)) + get({sorted_values}, shiftright({count}, 1))) / 2",
        "max": f"greatest({args_sql})",
        "min": f"least({args_sql})",
    }
    return formulas[statistic]


def backfill_requests(panel: DataFrame, spec: History, fallback_col: str) -> DataFrame:
    """Set every history feature to `fallback_col` for scoring rows, which are too far ahead to have history."""
    return with_sql_columns(
        panel,
        {
            name: f"if(side = '{TRAIN}', {name}, {fallback_col})"
            for name in spec.columns
        },
    )
