"""Test queries on small datasets against hand-calculated expected values."""

from datetime import datetime
from math import inf, nan, sqrt

import pytest

from lanetide.queries import encoding, ensembling, features, profiling, submissions
from lanetide.sources.tables import TABLES
from tests.comparing import assert_same_rows

# The only landmark is at the centre of geohash cell "s", thousands of kilometres from cell "0".
ROWS = {
    "road_obs": [
        (0, "s", 2, "18:15", 0.1, " Highway", 3, "Allowed", "Yes", 5.0, "Rainy\u00a0"),
        (1, "s", 8, "3", 0.2, "highway", None, None, "No", nan, "Snowy"),
        (2, "s", 4, "7:75", 0.6, "Residential", 2, "Allowed", None, 25.0, "Snowy"),
    ],
    "road_requests": [
        (0, "0", 6, "08:30", "Arterial", 2, "Not Allowed", "Yes", 36.0, "Foggy")
    ],
    "landmark_sites": [(0, "Centre", 22.5, 22.5, "mall")],
    "hourly_counts": [
        (0, "s", datetime(2025, 3, 2, 18, 15, 59), 7, "Heavy RAIN", 15.0, "Primary", 2),
        (1, "s", datetime(2025, 2, 17, 12, 0), 9, None, 0.0, None, None),
    ],
    "hourly_requests": [
        (0, "s", datetime(2025, 3, 18, 7, 30), "fog in the drain", nan, "highway", 1)
    ],
    "tuning_trials": [
        ("x", trial, score, *[None] * 5)
        for trial, score in [(3, 0.7), (0, 0.2), (1, nan), (2, 0.7), (2, 0.7), (4, 0.1)]
    ],
    "member_oof": [
        (n, 0, demand, 0.0, 0.0, 0.0) for n, demand in enumerate([0.0, 1.0, 0.5])
    ],
    "member_scores": [(n, 0.0, 0.0, 0.0) for n in (2, 0, 1)],
    "submission_lines": [
        *[("good", 0, 0, 0.2), ("good", 5, 1, inf), ("good", 9, 2, 0.4)],
        *[("bad", 0, 0, None), ("bad", 1, None, nan)],
    ],
}
ROAD = [("train", 0), ("train", 1), ("train", 2), ("score", 0)]
HOURLY = [("train", 0), ("train", 1), ("score", 0)]


def make_expected_table(keys, **columns):
    return ["side", "row_id", *columns], [
        (*key, *values) for key, *values in zip(keys, *columns.values(), strict=True)
    ]


EXPECTED = {
    features.time_features: make_expected_table(
        ROAD,
        time_of_day_min=[1095, 180, None, 510],
        time_block=[73, 12, None, 34],
        hour_sin=[-1.0, sqrt(0.5), None, sqrt(0.75)],
        min_cos=[0.0, 1.0, None, -1.0],
        day_sin=[1.0, 0.0, 0.0, -1.0],
        is_rush_hour=[1, 0, None, 1],
        is_night=[0, 1, None, 0],
        is_business=[1, 0, None, 1],
        time_shift=[3, 0, None, 1],
        hour_cub=[5832.0, 27.0, None, 512.0],
    ),
    features.calendar_features: make_expected_table(
        HOURLY,
        day=[2, 17, 18],
        dayofweek=[6, 0, 1],
        is_weekend=[1, 0, 0],
        is_morning_rush=[0, 0, 1],
        time_bucket=[3, 2, 1],
        minute_sin=[1.0, 0.0, 0.0],
    ),
    features.weather_features: make_expected_table(
        ROAD,
        temperature=[5.0, 15.0, 25.0, 36.0],
        is_rainy=[1, 0, 0, 0],
        is_hot=[0, 0, 0, 1],
        is_cold=[1, 0, 0, 0],
        temp_bin=[0, 1, 2, 4],
        temp_norm=[-10 / 10.000001, 0.0, 10 / 10.000001, 21 / 10.000001],
    ),
    features.hourly_weather_features: make_expected_table(
        HOURLY,
        is_foggy=[0, 0, 1],
        is_cold=[0, 1, 0],
        temp_bin=["cold", "nan", "nan"],
        rain_x_rush=[1, 0, 1],
        temp_x_shift=[45.0, 0.0, None],
    ),
    features.road_features: make_expected_table(
        ROAD, road_capacity_score=[4, 2, 1, 3], road_complexity=[48.0, 2.0, 4.0, 12.0]
    ),
    features.hourly_road_features: make_expected_table(
        HOURLY, road_capacity_proxy=[6.0, None, 4.0], road_type_encoded=[0, 1, None]
    ),
    features.interaction_features: make_expected_table(
        ROAD,
        fog_x_rush=[0, 0, None, 1],
        bad_wx_x_night=[0, 1, None, 0],
        temp_x_hour=[90.0, 45.0, None, 288.0],
        capacity_x_hour=[216.0, 6.0, None, 48.0],
        prox_x_hour=[18.0, 3.0, None, 0.0],
    ),
    # The shuffled row order is 2, 1, 0, and the global target mean is 0.3.
    encoding.ordered_target_encode: make_expected_table(
        ROAD,
        geohash_enc=[3.8 / 12, 3.6 / 11, 0.3, 0.3],
        landmarks_enc=[0.3, 0.3, 0.3, 3.1 / 11],
    ),
    ensembling.trial_history: (
        ["trial", "best_so_far", "study_best", "is_best"],
        [
            (0, 0.2, 0.7, False),
            (2, 0.7, 0.7, True),
            (3, 0.7, 0.7, False),
            (4, 0.7, 0.7, False),
        ],
    ),
    submissions.alignment_audit: (
        ["file_name", "line_count", "first_mismatches", "status"],
        [("good", 3, [], "PASS"), ("bad", 2, [1, 2], "FAIL")],
    ),
    submissions.percentile_compare: (
        ["file_name", "pct", "target_value", "predicted_value"],
        [("good", pct, pct / 100, 0.2 + pct / 500) for pct in (10, 25, 50, 75, 90)]
        + [("bad", pct, pct / 100, None) for pct in (10, 25, 50, 75, 90)],
    ),
    profiling.value_counts: (
        ["category", "row_count", "place"],
        [("s", 3, 1), ("Snowy", 2, 1), ("Rainy\u00a0", 1, 2)]
        + [(" Highway", 1, 1), ("Residential", 1, 2), ("highway", 1, 3)],
    ),
}


@pytest.fixture(scope="module")
def folder(table, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("examples")
    for name, rows in ROWS.items():
        table(rows, TABLES[name]).write.parquet(str(path / f"{name}.parquet"))
    return str(path)


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_values(spark, folder, query):
    columns, expected_rows = EXPECTED[query]
    assert_same_rows(
        query(spark, folder).select(*columns).collect(), expected_rows, columns
    )
