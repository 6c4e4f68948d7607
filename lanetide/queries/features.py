"""Data cleaning and feature engineering queries."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import hour

from lanetide.models.inputs import Inputs
from lanetide.operators import cleaning, context, spatial, temporal
from lanetide.operators.audits import audit_features
from lanetide.operators.encoding import LabelEncoder
from lanetide.operators.panel import PANEL_KEY, TARGET, get_train_rows
from lanetide.plans import features
from lanetide.runtime import run_in_parallel
from lanetide.sources.outputs import VersionedOutput
from lanetide.sources.tables import read_hourly_panel, read_table, road_panel


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing categories, trim whitespace, and impute temperature with the training median."""
    panel = road_panel(spark, data_dir)
    return (
        cleaning.MedianImputer(["temperature"])
        .fit(get_train_rows(panel))
        .transform(cleaning.clean_categories(panel))
    )


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations with no missing context values, for analyses that must not use imputed data."""
    return cleaning.drop_incomplete_rows(read_table(spark, data_dir, "road_obs"))


def impute_and_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-impute and standardise temperature, lanes and hour, fitting on the training rows only."""
    panel = read_hourly_panel(spark, data_dir).withColumn("hour", hour("ts"))
    columns = ["temperature", "num_lanes", "hour"]
    pipeline = Pipeline(
        stages=[
            cleaning.MedianImputer(columns),
            cleaning.Standardiser(columns, "_scaled"),
        ]
    )
    return (
        pipeline.fit(get_train_rows(panel))
        .transform(panel)
        .select(*PANEL_KEY, *(f"{name}_scaled" for name in columns))
    )


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the 22 time-of-day, cyclical and daypart features from day numbers and clock strings."""
    panel = temporal.with_clock_parts(road_panel(spark, data_dir))
    return temporal.with_time_features(
        panel, temporal.day_period(get_train_rows(panel))
    ).select(*PANEL_KEY, *temporal.TIME_FEATURES)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar fields, rush-hour flags and cyclical encodings from timestamps."""
    return temporal.with_calendar_features(read_hourly_panel(spark, data_dir)).select(
        *PANEL_KEY, *temporal.CALENDAR_FEATURES
    )


def weather_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weather flags and the imputed temperature with its bins and z-score."""
    panel = cleaning.clean_categories(road_panel(spark, data_dir), ["weather"])
    features_df = context.with_weather_features(
        panel, context.fit_temperature(get_train_rows(panel))
    )
    return features_df.select(*PANEL_KEY, "temperature", *context.WEATHER_FEATURES)


def hourly_weather_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive rain and fog flags from free text, labelled temperature bins, and time-of-day interactions."""
    panel = temporal.with_calendar_features(read_hourly_panel(spark, data_dir))
    return context.with_hourly_weather_features(panel).select(
        *PANEL_KEY, *context.HOURLY_WEATHER_FEATURES
    )


def road_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute road capacity and complexity features for each row."""
    return context.with_road_features(
        cleaning.clean_categories(road_panel(spark, data_dir))
    ).select(*PANEL_KEY, *context.ROAD_FEATURES)


def hourly_road_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute road capacity and a case-insensitive label encoding of road type for the hourly tables."""
    panel = context.with_hourly_road_capacity(read_hourly_panel(spark, data_dir))
    return (
        LabelEncoder("road_type")
        .fit(get_train_rows(panel))
        .transform(panel)
        .select(*PANEL_KEY, *context.HOURLY_ROAD_FEATURES)
    )


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 11 interaction terms between time of day and the weather, road and landmark features."""
    panel = road_panel(spark, data_dir)
    imputer_model, cell_lookup, context_df = run_in_parallel(
        spark,
        [
            lambda: cleaning.MedianImputer(["temperature"]).fit(get_train_rows(panel)),
            lambda: spatial.build_cell_lookup(
                panel, _read_landmarks(spark, data_dir), ["landmark_prox_score"]
            ),
            lambda: context.with_road_features(
                context.with_weather_flags(cleaning.clean_categories(panel))
            ),
        ],
    )
    features_df = temporal.with_dayparts(
        temporal.with_clock_parts(cell_lookup.attach(context_df))
    )
    return context.with_interactions(imputer_model.transform(features_df)).select(
        *PANEL_KEY, *context.INTERACTIONS
    )


def datetime_features(
    spark: SparkSession, data_dir: str, output: VersionedOutput | None = None
) -> DataFrame:
    """Write the 40-feature training and scoring tables for hourly counts, validate them, and read them back."""
    panel = read_hourly_panel(spark, data_dir)
    features_df = features.hourly_features(
        panel, _read_landmarks(spark, data_dir)
    ).drop("geohash", "fold")
    return features.write_feature_tables(
        features_df, panel, output or VersionedOutput.scratch(spark)
    )


def full_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all 111 model features for road observations and requests."""
    return features.road_features(
        road_panel(spark, data_dir), _read_landmarks(spark, data_dir), features.FULL
    ).drop("fold")


def reduced_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lightweight ensemble's 84 features, which omit the network-wide and finest-grained statistics."""
    return features.road_features(
        road_panel(spark, data_dir), _read_landmarks(spark, data_dir), features.REDUCED
    ).drop("fold")


def feature_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and infinite values in each of the 111 features and the target, for review before training."""
    return audit_features(full_features(spark, data_dir), features.FULL.names)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the hourly numeric and calendar features into one array per row, filling missing values with 0.

    Training and scoring rows use the same feature order, as required by models outside Spark.
    """
    panel = temporal.with_calendar_features(read_hourly_panel(spark, data_dir))
    inputs = Inputs(
        cleaning.numeric_columns(panel, exclude=("row_id", TARGET)), missing=0.0
    )
    return (
        inputs.fit(get_train_rows(panel))
        .transform(panel)
        .select(*PANEL_KEY, TARGET, vector_to_array("features").alias("features"))
    )


def _read_landmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landmark_sites")
