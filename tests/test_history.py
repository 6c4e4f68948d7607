import random

import pandas as pd

from lanetide.operators.history import (
    FULL_HISTORY,
    History,
    build_road_series,
    rolling,
    with_history,
)
from lanetide.operators.ordering import ordered_groups
from lanetide.operators.temporal import with_clock_parts
from tests.comparing import assert_same_rows


def collect_history_features(create_df, values, spec):
    df = create_df(
        [("cell", *observation) for observation in enumerate(values)],
        "key string, step int, demand double",
    )
    series = ordered_groups(df, ["key"], ["step"])
    return [
        tuple(row)
        for row in with_history(series, spec)
        .rows.orderBy("step")
        .select(*spec.columns)
        .collect()
    ]


def test_nulls_count_toward_window_size_but_are_ignored_by_aggregates(table):
    spec = History(
        lags=(1,),
        rolling=(("mean", 6), ("median", 6), ("std", 6), ("max", 1)),
        expanding=True,
    )
    assert collect_history_features(table, [1.0, 2.0, None, 8.0], spec) == [
        (None, None, None, 0, None, None),
        (1, 1, 1, 0, 1, 1),
        (2, 1.5, 1.5, 0.5**0.5, 2, 1.5),
        (None, 1.5, 1.5, 0.5**0.5, None, 1.5),
    ]


def test_sliced_series_features_match_pandas(large_table):
    rng = random.Random(1)
    values = [None if rng.random() < 0.3 else 1000 + rng.random() for _ in range(600)]
    spec = History(
        (48,),
        (*rolling("mean", 24), *rolling("std", 3, 24), ("median", 6), ("min", 6)),
        expanding=True,
    )
    shifted = pd.Series(values, dtype=float).shift(1)
    expected = [
        shifted.shift(47),
        shifted.rolling(24, min_periods=1).mean(),
        *(
            shifted.rolling(window_size, min_periods=1).apply(pd.Series.std).fillna(0)
            for window_size in (3, 24)
        ),
        shifted.rolling(6, min_periods=1).median(),
        shifted.rolling(6, min_periods=1).min(),
        shifted.expanding().mean(),
    ]
    actual_pdf = pd.DataFrame(
        collect_history_features(large_table, values, spec), dtype=float
    )
    pd.testing.assert_frame_equal(
        actual_pdf, pd.concat(expected, axis=1), rtol=0, atol=1e-9
    )


def test_history_features_do_not_leak_current_or_future_values(table):
    values = [n / 7 % 1 for n in range(60)]
    before, after = (
        collect_history_features(
            table, [*values[:30], replacement, *values[31:]], FULL_HISTORY
        )
        for replacement in (0.0, 1.0)
    )
    assert before[:31] == after[:31]
    assert before[31] != after[31]


def test_road_series_sort_order(table):
    rows = [
        ("train", 9, 1, "9:00", 0.1),
        ("train", 8, 1, "10:00", 0.2),
        ("score", 0, 1, "10", None),
        ("train", 1, 1, "24:00", 0.3),
        ("train", 2, 1, "--", 0.4),
        ("train", 0, 2, "0:00", 0.5),
    ]
    panel_df = table(
        [("cell", *row) for row in rows],
        "geohash string, side string, row_id bigint, day int, clock string, demand double",
    )
    lagged_df = with_history(
        build_road_series(with_clock_parts(panel_df)), History(lags=(1,))
    ).rows
    expected = [
        (row[3], lag_value)
        for row, lag_value in zip(rows, [None, 0.1, 0.2, None, 0.3, 0.4], strict=True)
    ]
    assert_same_rows(lagged_df.select("clock", "demand_lag_1").collect(), expected)
