"""Incrementally compute history features for requests that arrive after training, avoiding a full recomputation.

Inserting a request into its cell's series changes the lags and windows of the next few observations, and therefore
the training medians used for imputation. Both effects are limited to the tail of that series, so only those rows are
recomputed, and the medians are updated from saved rank counts. When requests reach far back into many series, an
incremental update saves little, so the medians are recomputed from scratch.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, try_divide

from lanetide.functions.numeric import sql_double
from lanetide.operators.buckets import BUCKET_COLUMN, Buckets
from lanetide.operators.cleaning import Fill, MedianImputer
from lanetide.operators.history import History, compute_history_features
from lanetide.operators.lookup import Lookup, support_aggregate
from lanetide.operators.ordering import (
    ordered_groups,
    running_count,
    running_max,
    running_sum,
)
from lanetide.operators.panel import (
    SCORE,
    SERIES_ORDER,
    TRAIN,
    get_score_rows,
    build_panel,
    get_train_rows,
    with_series_order,
)
from lanetide.operators.rank_counts import RankCounts
from lanetide.operators.reshape import with_sql_columns
from lanetide.runtime import Materialiser, materialise_columns, materialise_with_metrics

# Update medians incrementally if requests affect at most this fraction or number of observations, whichever is larger.
CORRECTED_SHARE = 1 / 16
CORRECTED_ROWS = 1000

_NEVER = 2**63 - 1


@dataclass(frozen=True)
class SavedHistory:
    """Observations with their unimputed history features, bucketed by cell, and the rank counts of those features.

    `_through` holds the running count and mean of the series, including the current observation. `_horizon` is the
    time of the last row whose lookback includes the observation, so later requests do not need it.

    The series is many times larger than the observations, so `stored` writes it once and ranks the stored values.
    """

    history: History
    series: DataFrame
    buckets: Buckets
    ranks: RankCounts | None = None

    @classmethod
    def of(cls, observations: DataFrame, history: History) -> SavedHistory:
        """Build the history from observations with clock parts. Save it with `save_step` to allow partial reads."""
        value = col(history.target).cast("double")
        row_count = observations.count()
        df = _with_series_order_for_side(observations, TRAIN).select(
            "geohash", *SERIES_ORDER, value.alias(history.target)
        )
        descending_keys = {f"_minus_{name}": -col(name) for name in SERIES_ORDER}
        reversed_series = ordered_groups(
            df.withColumns(descending_keys),
            ["geohash"],
            list(descending_keys),
            row_count,
        )
        df = reversed_series.lag(col("_moment"), {history.reach: "_horizon"}).rows.drop(
            *descending_keys
        )
        df = materialise_columns(
            df.withColumn("_horizon", coalesce("_horizon", lit(_NEVER)))
        )

        running_totals = {"_sum": running_sum(value), "_count": running_count(value)}
        spark = df.sparkSession
        column_count = len(df.columns) + len(history.columns) + 1
        buckets = Buckets.for_size(spark, ["geohash"], 8 * column_count * row_count)
        # Partition by bucket before adding the feature columns, so the shuffled rows are narrow.
        series = ordered_groups(
            buckets.mark(df), [BUCKET_COLUMN, "geohash"], SERIES_ORDER, row_count
        )
        series = series.in_tasks(
            max(buckets.count, spark.sparkContext.defaultParallelism), [BUCKET_COLUMN]
        )
        df = series.lag(value, history.earlier_values, running_totals).rows
        cumulative_count = col("_count_before") + value.isNotNull().cast("long")
        mean = try_divide(
            col("_sum_before") + coalesce(value, lit(0)), cumulative_count
        )
        df = df.withColumn(
            "_through", struct(cumulative_count.alias("count"), mean.alias("mean"))
        )
        features_df = compute_history_features(
            df, history, "try_divide(_sum_before, _count_before)"
        )
        return cls(history, features_df.drop("_sum_before", "_count_before"), buckets)

    def stored(self, materialiser: Materialiser) -> SavedHistory:
        """Return a copy with the series materialised and rank counts computed from the exact values stored."""
        series = materialiser(self.series)
        return replace(
            self, series=series, ranks=RankCounts.of(series, self.history.columns)
        )

    def affected_by(self, requests: DataFrame) -> DataFrame:
        """Return each cell's observations from the start of its `_first` request's lookback window onwards.

        Only the requests' buckets are read, and rows too old for any request are filtered out at the scan.
        """
        return self._affected(*_get_first_request_times(requests))

    def describe(self, requests: DataFrame) -> DataFrame:
        """Add imputed history features to materialised requests with clock parts, matching a full recomputation."""
        if self.ranks is None:
            return self.stored(materialise_columns).describe(requests)
        columns, (first_request_times, earliest) = (
            self.history.columns,
            _get_first_request_times(requests),
        )
        affected_df = self._affected(first_request_times, earliest)
        if affected_df.count() <= max(
            CORRECTED_SHARE * max(self.ranks.totals), CORRECTED_ROWS
        ):
            old_value_columns = {name: f"_former_{name}" for name in columns}
            df = materialise_columns(
                self._recomputed(
                    affected_df.withColumnsRenamed(old_value_columns), requests
                )
            )
            medians = self.ranks.medians(
                get_train_rows(df).filter("_moment > _first"),
                list(old_value_columns.values()),
            )
        else:
            df = self._recomputed(affected_df.drop(*columns), requests).filter(
                f"side = '{SCORE}' OR _moment > _first"
            )
            unchanged = first_request_times.attach(self.series).filter(
                "(_moment > _first) IS NOT TRUE"
            )
            df, medians = self._with_new_medians(
                df.select("side", *requests.columns, *columns), unchanged
            )
        return Fill(medians).transform(
            get_score_rows(df).select(*requests.columns, *columns)
        )

    def _affected(self, first_request_times: Lookup, earliest: int) -> DataFrame:
        recent_df = self.buckets.narrow(self.series, first_request_times.table).filter(
            col("_horizon") > earliest
        )
        return first_request_times.attach(recent_df).filter("_horizon > _first")

    def _recomputed(self, affected_df: DataFrame, requests: DataFrame) -> DataFrame:
        history = self.history
        panel, metrics = materialise_with_metrics(
            build_panel(affected_df, _with_series_order_for_side(requests, SCORE)),
            {"rows": count("*")},
        )
        series = ordered_groups(panel, ["geohash"], SERIES_ORDER, metrics["rows"])
        series = series.lag(
            col(history.target),
            history.earlier_values,
            {"_through": running_max(col("_through"))},
        )
        return compute_history_features(series.rows, history, "_through_before.mean")

    def _with_new_medians(
        self, recomputed: DataFrame, unchanged: DataFrame
    ) -> tuple[DataFrame, Mapping]:
        """Return the materialised union of `recomputed` and `unchanged`, and the exact medians of all observations.

        Training values far below or above the previous median are stored as -inf or +inf, respectively.
        If any resulting median is not finite, fall back to storing all the original values.
        """
        columns = self.history.columns
        unchanged_features = unchanged.select(lit(TRAIN).alias("side"), *columns)
        panel = recomputed.unionByName(unchanged_features, allowMissingColumns=True)
        sentinel_exprs = {
            name: f"""CASE WHEN side = '{SCORE}' OR isnan(`{name}`) THEN `{name}`
                WHEN `{name}` < {sql_double(low)} THEN double('-inf')
                WHEN `{name}` > {sql_double(high)} THEN double('inf') ELSE `{name}` END"""
            for name, (low, high) in self.ranks.middle_ranges().items()
        }
        for replacements in (sentinel_exprs, {}):
            df = materialise_columns(with_sql_columns(panel, replacements))
            medians = MedianImputer(columns).fit(get_train_rows(df)).values
            if all(
                median is None or math.isfinite(median) for median in medians.values()
            ):
                break
        return df, medians


def _get_first_request_times(requests: DataFrame) -> tuple[Lookup, int]:
    """Return a lookup of each cell's first request time (`_first`), and the earliest time across all cells."""
    first_times_df = (
        _with_series_order_for_side(requests, SCORE)
        .groupBy("geohash")
        .agg(F.min("_moment").alias("_first"), support_aggregate())
    )
    first_times_df, metrics = materialise_with_metrics(
        first_times_df, {"earliest": coalesce(F.min("_first"), lit(_NEVER))}
    )
    return Lookup.of_stored(first_times_df, ["geohash"]), metrics["earliest"]


def _with_series_order_for_side(rows: DataFrame, side: str) -> DataFrame:
    return with_series_order(rows.withColumn("side", lit(side))).drop("side")
