"""Weather and road features, and their interactions with the time of day.

Road observations use fixed category names, which are matched exactly after cleaning. Hourly counts
use free text, which is matched case-insensitively.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    lower,
    struct,
    var_pop,
    when,
)

from lanetide.functions.clock import is_rush_hour
from lanetide.functions.numeric import EPSILON, band, to_indicator, nan_to_null
from lanetide.functions.text import contains_ignore_case, lookup_score
from lanetide.operators.cleaning import Fill, MedianImputer, Rescale, Standardiser

# Temperature thresholds and the upper edges of the temperature bins, in degrees Celsius.
HOT_ABOVE = 35
COLD_BELOW = 15
TEMPERATURE_EDGES = (5, 15, 25, 35, math.inf)
NAMED_TEMPERATURE_EDGES = {"cold": 15, "mild": 25, "warm": 32, "hot": 38, "extreme": 60}
NO_TEMPERATURE_BAND = "nan"

# Capacity score of each road type, for road observations and for hourly counts.
ROAD_SCORES = {
    "Residential": 1,
    "Local": 2,
    "Collector": 3,
    "Arterial": 3,
    "Highway": 4,
    "Expressway": 4,
}
HOURLY_ROAD_SCORES = {"residential": 1, "secondary": 2, "primary": 3, "highway": 4}

WEATHER_FEATURES = (
    *("is_sunny", "is_rainy", "is_foggy", "is_snowy", "bad_weather"),
    *("is_hot", "is_cold", "temp_bin", "temp_norm"),
)
HOURLY_WEATHER_FEATURES = (
    "is_rainy",
    "is_foggy",
    "is_hot",
    "is_cold",
    "temp_bin",
    "rain_x_rush",
    "temp_x_shift",
)
ROAD_FEATURES = (
    "road_capacity_score",
    "road_capacity_proxy",
    "has_landmarks",
    "large_vehicles_allowed",
    "road_complexity",
)
HOURLY_ROAD_FEATURES = (
    "road_capacity_score",
    "road_capacity_proxy",
    "road_type_encoded",
)

# An interaction `<left>_x_<right>` is the product of two of these SQL expressions.
INTERACTION_FACTORS = {
    "rain": "is_rainy",
    "fog": "is_foggy",
    "bad_wx": "bad_weather",
    "temp": "temperature",
    "capacity": "road_capacity_proxy",
    "lanes": "double(coalesce(lanes, 1))",
    "prox": "landmark_prox_score",
    "rush": "is_rush_hour",
    "night": "is_night",
    "hour": "hour",
    "shift": "time_shift",
}
INTERACTIONS = (
    *(
        "rain_x_rush",
        "fog_x_rush",
        "bad_wx_x_rush",
        "bad_wx_x_night",
        "temp_x_hour",
        "temp_x_rush",
    ),
    *(
        "capacity_x_rush",
        "lanes_x_rush",
        "capacity_x_hour",
        "prox_x_rush",
        "prox_x_hour",
    ),
)


def fit_temperature(train: DataFrame) -> PipelineModel:
    """Fit a pipeline that imputes `temperature` with its median and adds its z-score as `temperature_norm`."""
    columns = ["temperature"]
    return Pipeline(
        stages=[MedianImputer(columns), Standardiser(columns, "_norm", sample=True)]
    ).fit(train)


def temperature_moments(is_train: Column) -> Column:
    """Return the aggregate that `build_temperature_model` needs, for use in a job that already scans the rows."""
    temperature = when(is_train, nan_to_null(col("temperature")))
    return struct(
        count_if(is_train), count(temperature), avg(temperature), var_pop(temperature)
    )


def build_temperature_model(median: float | None, moments: Sequence) -> PipelineModel:
    """Build the same model as `fit_temperature` from precomputed statistics.

    The moments of the observed values are adjusted to include the rows imputed with the median.
    """
    row_count, observed_count, mean, variance = moments
    centre = scale = None
    if observed_count:
        imputed_fraction = 1 - observed_count / row_count
        centre = mean + imputed_fraction * (median - mean)
        sum_of_squares = observed_count * (
            variance + imputed_fraction * (median - mean) ** 2
        )
        scale = (
            (sum_of_squares / (row_count - 1)) ** 0.5 + EPSILON
            if row_count > 1
            else None
        )
    scaler = Rescale({"temperature": centre}, {"temperature": scale}, "_norm")
    return PipelineModel([Fill({"temperature": median}), scaler])


def with_temperature_flags(df: DataFrame) -> DataFrame:
    temperature = nan_to_null(col("temperature"))
    return df.withColumns(
        {
            "is_hot": to_indicator(temperature > HOT_ABOVE),
            "is_cold": to_indicator(temperature < COLD_BELOW),
        }
    )


def with_weather_flags(df: DataFrame) -> DataFrame:
    weather = col("weather")
    flags = {
        f"is_{label.lower()}": to_indicator(weather == label)
        for label in ("Sunny", "Rainy", "Foggy", "Snowy")
    }
    return df.withColumns(flags).withColumn(
        "bad_weather", greatest("is_rainy", "is_foggy", "is_snowy")
    )


def with_weather_features(df: DataFrame, temperature_model: PipelineModel) -> DataFrame:
    """Add the `WEATHER_FEATURES` to cleaned rows, using the model from `fit_temperature`."""
    imputed_df = temperature_model.transform(df).withColumnRenamed(
        "temperature_norm", "temp_norm"
    )
    flagged_df = with_temperature_flags(with_weather_flags(imputed_df))
    return flagged_df.withColumn(
        "temp_bin", band(col("temperature"), TEMPERATURE_EDGES)
    )


def with_hourly_weather_features(df: DataFrame) -> DataFrame:
    """Add the `HOURLY_WEATHER_FEATURES` to rows with calendar features. Temperature is not imputed."""
    temperature = nan_to_null(col("temperature"))
    is_rainy = contains_ignore_case(col("weather"), "rain")
    bin_label = band(
        temperature,
        list(NAMED_TEMPERATURE_EDGES.values()),
        list(NAMED_TEMPERATURE_EDGES),
    )
    return with_temperature_flags(df).withColumns(
        {
            "is_rainy": to_indicator(is_rainy),
            "is_foggy": to_indicator(contains_ignore_case(col("weather"), "fog")),
            "temp_bin": coalesce(
                when(temperature > 0, bin_label), lit(NO_TEMPERATURE_BAND)
            ),
            "rain_x_rush": to_indicator(is_rainy & is_rush_hour(col("hour"))),
            "temp_x_shift": temperature * col("time_bucket"),
        }
    )


def with_road_features(
    df: DataFrame, scores: Mapping[str, int] = ROAD_SCORES, default: int = 2
) -> DataFrame:
    """Add the `ROAD_FEATURES` to cleaned rows. A null lane count defaults to 1."""
    score = lookup_score(col("road_type"), scores, default)
    capacity = score.cast("double") * coalesce("lanes", lit(1))
    landmarks = to_indicator(col("landmarks") == "Yes")
    large_vehicles = to_indicator(col("large_vehicles") == "Allowed")
    values = (
        score,
        capacity,
        landmarks,
        large_vehicles,
        capacity * (1 + landmarks) * (1 + large_vehicles),
    )
    return df.withColumns(dict(zip(ROAD_FEATURES, values, strict=True)))


def with_hourly_road_capacity(
    df: DataFrame, scores: Mapping[str, int] = HOURLY_ROAD_SCORES, default: int = 1
) -> DataFrame:
    """Lowercase `road_type` and add its capacity score and proxy. The proxy is null if the lane count is null."""
    score = lookup_score(col("road_type"), scores, default)
    return df.withColumn(
        "road_type", coalesce(lower("road_type"), lit("unknown"))
    ).withColumns(
        {
            "road_capacity_score": score,
            "road_capacity_proxy": score.cast("double") * col("num_lanes"),
        }
    )


def with_interactions(df: DataFrame, names: Sequence[str] = INTERACTIONS) -> DataFrame:
    """Add the named interaction features, each the product of two `INTERACTION_FACTORS`."""
    pairs = {name: name.split("_x_") for name in names}
    return df.withColumns(
        {
            name: expr(f"{INTERACTION_FACTORS[left]} * {INTERACTION_FACTORS[right]}")
            for name, (left, right) in pairs.items()
        }
    )
