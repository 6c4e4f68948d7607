"""Build the three feature tables: full and reduced for road observations, and one for hourly counts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, hour, lit, when

from lanetide.operators import context
from lanetide.operators.audits import audit_coverage, require_no_failure
from lanetide.operators.cell_statistics import (
    split_groupings_by_lookup_size,
    with_cell_parts,
    with_cell_statistics,
)
from lanetide.operators.cleaning import (
    Fill,
    MedianImputer,
    clean_categories,
    replace_nan_with_null,
)
from lanetide.operators.encoding import (
    ENCODED_KEYS,
    LabelEncoder,
    build_encoding_groupings,
)
from lanetide.operators.groupings import (
    CELL,
    CELL_DAY,
    CELL_DAY_HOUR,
    CELL_HOUR,
    CONTEXT_GROUPINGS,
    PREFIX_GROUPINGS,
    TIME_GROUPINGS,
    Grouping,
    get_output_columns,
    out_of_fold,
)
from lanetide.operators.history import (
    FULL_HISTORY,
    HOURLY_HISTORY,
    REDUCED_HISTORY,
    History,
    backfill_requests,
    build_hourly_series,
    build_road_series,
    with_history,
)
from lanetide.operators.lookup import SUPPORT, Lookup
from lanetide.operators.ordering import OrderedGroups
from lanetide.operators.panel import (
    PANEL_KEY,
    TARGET,
    TRAIN,
    count_by_keys,
    is_train,
    build_panel,
    get_train_rows,
    split_panel,
    with_id_folds,
)
from lanetide.operators.reshape import without_whole_stage_codegen
from lanetide.operators.saved_history import SavedHistory
from lanetide.operators.spatial import (
    CITY_CENTRE,
    SPATIAL_FEATURES,
    build_cell_lookup,
    with_prefixes,
)
from lanetide.operators.statistics import (
    RELATIVE_DEMAND,
    GroupStatistics,
    GroupStatisticsModel,
    with_relative_demand,
)
from lanetide.operators.temporal import (
    TIME_FEATURES,
    day_period,
    day_period_aggregate,
    with_calendar_features,
    with_clock_parts,
    with_time_features,
)
from lanetide.runtime import run_in_parallel, materialise, materialise_with_metrics
from lanetide.sources.outputs import VersionedOutput

_ENCODINGS = build_encoding_groupings(ENCODED_KEYS, "target_enc", "freq")
_CELL_COLUMNS = (*SPATIAL_FEATURES, "nearest_landmark_type")


@dataclass(frozen=True)
class FeatureSet:
    """Configuration of the features to compute for road observations."""

    groupings: Sequence[Grouping]
    history: History
    interactions: Sequence[str]
    relative_demand: bool = False
    omitted: Sequence[str] = ()

    @property
    def names(self) -> list[str]:
        names = (
            *("day", "lanes", "temperature"),
            *TIME_FEATURES,
            *SPATIAL_FEATURES,
            *context.WEATHER_FEATURES,
            *context.ROAD_FEATURES,
            *get_output_columns(self.groupings),
            *self.history.columns,
            *get_output_columns(_ENCODINGS),
            *self.interactions,
            *(RELATIVE_DEMAND if self.relative_demand else ()),
        )
        return [name for name in names if name not in self.omitted]

    def out_of_fold(self) -> FeatureSet:
        """Return a copy whose target statistics exclude each training row's own fold."""
        return replace(self, groupings=out_of_fold(self.groupings))


FULL = FeatureSet(
    groupings=(
        *TIME_GROUPINGS,
        *(CELL_HOUR, CELL_DAY, CELL_DAY_HOUR),
        *PREFIX_GROUPINGS,
        *CONTEXT_GROUPINGS,
    ),
    history=FULL_HISTORY,
    interactions=context.INTERACTIONS,
    relative_demand=True,
)
REDUCED = FeatureSet(
    groupings=(CELL_HOUR.only("mean", "std", "cnt"), CELL_DAY),
    history=REDUCED_HISTORY,
    interactions=(
        *("rain_x_rush", "fog_x_rush", "bad_wx_x_rush", "temp_x_hour", "temp_x_shift"),
        *("capacity_x_rush", "lanes_x_rush", "prox_x_rush"),
    ),
    omitted=("is_business", "time_block", "log_landmark_km"),
)

HOURLY_FEATURES = (
    *(
        "hour",
        "minute",
        "day",
        "dayofweek",
        "is_weekend",
        "is_morning_rush",
        "is_evening_rush",
        "time_bucket",
        "shift",
    ),
    *("hour_sin", "hour_cos", "dow_sin", "dow_cos", "minute_sin", "minute_cos"),
    *("latitude", "longitude", "landmark_proximity_score", "nearest_landmark_km"),
    *(
        "geohash_encoded",
        "geohash_freq",
        "geohash_target_enc",
        "geohash_hour_mean_demand",
    ),
    *(
        "temperature",
        "is_rainy",
        "is_foggy",
        "is_hot",
        "is_cold",
        "rain_x_rush",
        "temp_x_shift",
    ),
    *("num_lanes", *context.HOURLY_ROAD_FEATURES),
    *HOURLY_HISTORY.columns,
)
_HOURLY_SPATIAL_NAMES = {
    "lat": "latitude",
    "lon": "longitude",
    "landmark_prox_score": "landmark_proximity_score",
    "nearest_landmark_km": "nearest_landmark_km",
}


def road_features(
    panel: DataFrame,
    landmarks: DataFrame,
    features: FeatureSet = FULL,
    centre: tuple[float, float] = CITY_CENTRE,
) -> DataFrame:
    """Return the panel key, `fold`, `demand` and the selected features for every row of a road panel.

    Rows are shuffled once, by cell, to compute history features and any other cell-keyed values too large to
    broadcast, then materialised as Parquet. Counts, global means and temperature moments are collected as observed
    metrics during that write, and the medians and coarser-grained statistics read back only the columns they need.
    Row-level features are added last, so they are neither shuffled nor materialised.
    """
    spark = panel.sparkSession
    keyed_df = _with_grouping_keys(panel)
    groupings = [*features.groupings, *_ENCODINGS]
    count_exprs = {"rows": coalesce(F.sum(SUPPORT), lit(0)), "cells": count("*")}
    cells_df, counts = materialise_with_metrics(
        count_by_keys(panel, ["geohash"]), count_exprs
    )
    series, cell_lookup, groupings_by_strategy = run_in_parallel(
        spark,
        [
            lambda: with_history(
                build_road_series(keyed_df, counts["rows"]), features.history
            ),
            lambda: build_cell_lookup(cells_df, landmarks, _CELL_COLUMNS, centre),
            lambda: split_groupings_by_lookup_size(keyed_df, groupings, **counts),
        ],
    )
    partition_stats, lookup_stats = map(GroupStatistics, groupings_by_strategy)
    df, skewed_cells = with_cell_parts(
        series.attach(cell_lookup), keyed_df, partition_stats
    )
    aggregates = {
        "overall": GroupStatistics(groupings).overall(f"side = '{TRAIN}'"),
        "temperature": context.temperature_moments(is_train()),
        "period": day_period_aggregate(when(is_train(), col("day"))),
    }
    materialised_df, metrics = materialise_with_metrics(df.drop("clock"), aggregates)
    materialised_df = with_prefixes(materialised_df)

    def add_group_statistics() -> DataFrame:
        lookup_model = lookup_stats.model(
            lookup_stats.lookups(
                get_train_rows(materialised_df), metrics["overall"].rows
            ),
            metrics["overall"],
        )
        return lookup_model.transform(
            partition_stats.model(skewed_cells, metrics["overall"]).with_measures(
                materialised_df
            )
        )

    imputer = MedianImputer([*features.history.columns, "temperature"])
    df, medians = run_in_parallel(
        spark,
        [
            add_group_statistics,
            lambda: dict(imputer.fit(get_train_rows(materialised_df)).values),
        ],
    )
    temperature_model = context.build_temperature_model(
        medians.pop("temperature"), metrics["temperature"]
    )
    df = _with_row_features(
        Fill(medians).transform(df), temperature_model, metrics["period"], features
    )
    return df.selectExpr(*PANEL_KEY, "fold", TARGET, *features.names)


@dataclass(frozen=True)
class FeatureState:
    """State fitted on observations and landmarks, used to compute the `FULL` features of later requests."""

    landmarks: DataFrame
    centre: Sequence[float]
    history: SavedHistory
    statistics: GroupStatisticsModel
    temperature: PipelineModel
    period: int

    @classmethod
    def fit(
        cls,
        observations: DataFrame,
        landmarks: DataFrame,
        centre: Sequence[float] = CITY_CENTRE,
    ) -> FeatureState:
        def fit_statistics() -> GroupStatisticsModel:
            cell_lookup = build_cell_lookup(
                observations, landmarks, ["nearest_landmark_type"], centre
            )
            df = with_prefixes(
                cell_lookup.attach(
                    _with_grouping_keys(observations.withColumn("side", lit(TRAIN)))
                )
            )
            return GroupStatistics([*FULL.groupings, *_ENCODINGS]).fit(df)

        fit_history = partial(
            SavedHistory.of, with_clock_parts(observations), FULL.history
        )
        fit_tasks = [
            fit_history,
            fit_statistics,
            partial(context.fit_temperature, observations),
            partial(day_period, observations),
        ]
        return cls(
            landmarks, centre, *run_in_parallel(observations.sparkSession, fit_tasks)
        )

    def describe(
        self, requests: DataFrame, passthrough_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return `row_id`, `passthrough_columns` and the same features as `road_features` for materialised requests.

        Nothing is refitted. For a saved state, only the data relevant to the requested cells is read.
        """
        history_df, cell_lookup = run_in_parallel(
            requests.sparkSession,
            [
                lambda: self.history.describe(
                    with_clock_parts(clean_categories(requests))
                ),
                lambda: build_cell_lookup(
                    requests, self.landmarks, _CELL_COLUMNS, self.centre
                ),
            ],
        )
        df = with_prefixes(cell_lookup.attach(history_df))
        df = _with_row_features(
            self.statistics.for_rows(df).transform(df),
            self.temperature,
            self.period,
            FULL,
        )
        return df.selectExpr("row_id", *passthrough_columns, *FULL.names)


def _with_grouping_keys(panel: DataFrame) -> DataFrame:
    return with_id_folds(with_clock_parts(clean_categories(panel)))


def _with_row_features(
    df: DataFrame, temperature_model: PipelineModel, period: int, features: FeatureSet
) -> DataFrame:
    def break_codegen(stage_df: DataFrame) -> DataFrame:
        return stage_df.withColumn("lat", expr(without_whole_stage_codegen("lat")))

    df = break_codegen(
        context.with_weather_features(
            break_codegen(with_time_features(break_codegen(df), period)),
            temperature_model,
        )
    )
    df = break_codegen(
        context.with_interactions(
            break_codegen(context.with_road_features(df)), features.interactions
        )
    )
    return break_codegen(with_relative_demand(df)) if features.relative_demand else df


def with_hourly_history(
    panel: DataFrame,
    groupings: Sequence[Grouping] = (),
    cell_lookups: Sequence[Lookup] = (),
) -> DataFrame:
    """Add history features and `geohash_hour_mean_demand` to an hourly panel, backfilling requests with the cell mean.

    Any extra `groupings` and `cell_lookups` are attached in the same shuffle.
    """
    panel = panel.withColumn("hour", hour("ts"))
    partition_groupings, lookup_groupings = split_groupings_by_lookup_size(
        panel, [CELL, CELL_HOUR.only("mean", "cnt"), *groupings]
    )

    def build_cell_features() -> DataFrame:
        series = reduce(
            OrderedGroups.attach,
            cell_lookups,
            with_history(build_hourly_series(panel), HOURLY_HISTORY),
        )
        return with_cell_statistics(series, panel, partition_groupings)

    df, lookup_model = run_in_parallel(
        panel.sparkSession,
        [
            build_cell_features,
            lambda: GroupStatistics(lookup_groupings).fit(get_train_rows(panel)),
        ],
    )
    observed_mean = when(col("gh_hour_cnt") > 0, col("gh_hour_mean"))
    return backfill_requests(
        lookup_model.transform(df), HOURLY_HISTORY, "gh_mean"
    ).withColumn("geohash_hour_mean_demand", observed_mean)


def hourly_features(
    panel: DataFrame, landmarks: DataFrame, centre: tuple[float, float] = CITY_CENTRE
) -> DataFrame:
    """Return the panel key, `geohash`, `fold`, `demand` and `HOURLY_FEATURES` for every row of an hourly panel."""
    keyed_df = with_id_folds(
        context.with_hourly_road_capacity(replace_nan_with_null(panel))
    )
    train = get_train_rows(keyed_df)
    cell_lookup, cell_encoder, road_encoder, (max_cell_share,) = run_in_parallel(
        panel.sparkSession,
        [
            lambda: build_cell_lookup(
                panel, landmarks, list(_HOURLY_SPATIAL_NAMES), centre
            ),
            lambda: LabelEncoder("geohash").fit(panel),
            lambda: LabelEncoder("road_type").fit(train),
            train.groupBy("geohash").count().agg(F.max("count") / F.sum("count")).first,
        ],
    )
    df = with_hourly_history(
        keyed_df,
        build_encoding_groupings(["geohash"], "target_enc", "freq"),
        [cell_lookup, cell_encoder.vocabulary],
    )
    df = context.with_hourly_weather_features(
        with_calendar_features(road_encoder.transform(df))
    )
    # Normalise each cell's frequency by that of the most frequent cell.
    derived_columns = {
        "shift": col("time_bucket"),
        "geohash_freq": col("geohash_freq") / (max_cell_share or 1),
    }
    features_df = df.withColumnsRenamed(_HOURLY_SPATIAL_NAMES).withColumns(
        derived_columns
    )
    return features_df.selectExpr(
        *PANEL_KEY, "geohash", "fold", TARGET, *HOURLY_FEATURES
    )


def write_feature_tables(
    features: DataFrame, panel: DataFrame, output: VersionedOutput
) -> DataFrame:
    """Write `train_features` and `score_features`, and check that they contain each row of `panel` exactly once."""
    train, score = split_panel(materialise(features))
    written_df = build_panel(
        *output.tables({"train_features": train, "score_features": score}).values()
    )
    require_no_failure(
        audit_coverage(written_df, panel, PANEL_KEY), "the feature table"
    )
    return written_df
