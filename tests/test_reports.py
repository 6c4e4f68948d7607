"""Edge-case tests for metrics, blends, profiles and audits: ties, constant values and empty input."""

from math import inf, nan

import numpy as np
import pytest

from lanetide.errors import DataCheckError
from lanetide.models.ridge import RidgeStack
from lanetide.operators import audits, blending, drift, metrics, profiling, submissions
from tests.comparing import assert_same_rows

MODELS = {"a": "a", "b": "b"}
PREDICTION_SCHEMA = "fold int, demand double, a double, b double"


def test_metrics_exclude_non_finite_predictions_per_model(table):
    df = table(
        [
            (0, 1.0, 1.0, nan),
            (0, 2.0, 2.0, None),
            (1, 3.0, 4.0, inf),
            (1, 9.0, -inf, nan),
        ],
        PREDICTION_SCHEMA,
    )
    assert_same_rows(
        metrics.regression_metrics(df, MODELS).collect(),
        [
            ("a", 3, 1 / 3, 3**-0.5, 0.5, 0.5, 50.0),
            ("b", 0, None, None, None, None, None),
        ],
    )


def test_constant_fold_has_null_r2_and_is_excluded_from_mean(table):
    df = table(
        [(0, 1.0, 1.0, None), (0, 3.0, 2.0, None), (1, 2.0, 3.0, None)],
        PREDICTION_SCHEMA,
    )
    report = {row.scope: row.r2 for row in metrics.fold_report(df, MODELS).collect()}
    assert report == pytest.approx(
        {"0": 0.5, "1": None, "mean": 0.5, "std": 0, "pooled": 0}
    )


def test_leaderboard_breaks_ties_by_model_order_and_includes_external_scores(table):
    df = table([(0, 0.0, -1.0, 0.0), (0, 2.0, 2.0, 2.0)], PREDICTION_SCHEMA)
    external_df = table(
        [("a", 80.0), ("earlier", 70.0)], "model string, outside double"
    )
    assert [row.model for row in metrics.leaderboard(df, MODELS).collect()] == [
        "b",
        "a",
    ]
    assert_same_rows(
        metrics.leaderboard(df, MODELS, floor=True, external=external_df)
        .select("model", "place", "outside")
        .collect(),
        [("a", 1, 80.0), ("b", 2, None), ("earlier", None, 70.0)],
    )


def test_weight_grids():
    assert blending.weight_grid(2, 2) == [[0, 2], [1, 1], [2, 0]]
    grid = blending.weight_grid(3, 20)
    assert len(grid) == 231
    assert grid == sorted(grid)
    assert {sum(shares) for shares in grid} == {20}


def test_opposite_errors_cancel_in_equal_weight_blend(table):
    search = blending.search_blends(
        table([(0, y, y + 1, y - 1) for y in (1.0, 2.0, 4.0)], PREDICTION_SCHEMA),
        "ab",
        40,
    )
    assert blending.best_weights(search) == [0.5, 0.5]
    assert search.filter("is_best").first().r2 == pytest.approx(1)


@pytest.mark.parametrize("targets", [(), (0.1, 0.7, 0.35)])
def test_blend_search_breaks_ties_by_lowest_first_weight(table, targets):
    df = table([(0, y, y / 3, y / 3) for y in targets], PREDICTION_SCHEMA)
    assert blending.best_weights(blending.search_blends(df, "ab", 40)) == [0, 1]


@pytest.mark.parametrize(("floor", "weights"), [(False, [0, 1]), (True, [1, 0])])
def test_clipping_can_change_the_best_blend(table, floor, weights):
    df = table([(0, 0.0, -5.0, 0.2), (0, 1.0, 1.0, 0.8)], PREDICTION_SCHEMA)
    assert blending.best_weights(blending.search_blends(df, "ab", 2, floor)) == weights


def test_single_search_scores_blends_with_and_without_clipping(table):
    df = table([(0, 0.0, -1.0, 0.5), (0, 1.0, 1.0, 1.0)], PREDICTION_SCHEMA)
    search = blending.search_blends_with_clipping(df, "ab", 2)
    assert search.columns == [
        "shares",
        "r2",
        "is_best",
        "r2_clipped",
        "is_best_clipped",
    ]
    assert search.collect() == [
        ([0, 2], 0.5, False, 0.5, False),
        ([1, 1], 0.875, True, 1.0, True),
        ([2, 0], -1.0, False, 1.0, False),
    ]


def test_ridge_equals_penalised_least_squares(table):
    values = np.random.default_rng(0).normal(100, 1, (40, 3))
    model = RidgeStack("ab").fit(
        table(
            [(n % 2, *row) for n, row in enumerate(values.tolist())], PREDICTION_SCHEMA
        )
    )
    train = values[1::2]
    design = np.vstack([np.column_stack([train[:, 1:], np.ones(20)]), np.eye(2, 3)])
    assert model.coefficients[0] == pytest.approx(
        np.linalg.lstsq(design, np.append(train[:, 0], [0, 0]))[0]
    )


def test_ridge_needs_two_folds(table):
    df = table(
        [(3, 1.0, 1.0, 1.0), (3, 2.0, 2.0, 2.0), (4, 2.0, nan, 2.0)], PREDICTION_SCHEMA
    )
    assert (
        RidgeStack("ab")
        .fit(df)
        .transform(df)
        .filter("prediction IS NOT NULL")
        .isEmpty()
    )


def test_profiling_handles_constant_and_empty_input(table):
    constant_df = table([(2.0, "a")] * 3, "x double, text string")
    empty_df = table([], "x double, text string")
    assert_same_rows(
        profiling.histogram(constant_df, "x", bins=2).collect(),
        [(0, 1.5, 2.0, 0), (1, 2.0, 2.5, 3)],
    )
    assert_same_rows(
        profiling.pair_density(constant_df, "x", "x").collect(), [(0, 0, 3)]
    )
    assert profiling.null_profile(constant_df, only_gaps=True).isEmpty()
    assert profiling.histogram(empty_df, "x").isEmpty()
    assert profiling.pair_density(empty_df, "x", "x").isEmpty()
    assert_same_rows(
        profiling.describe_numbers(empty_df, ["x"]).collect(), [("x", 0, *[None] * 7)]
    )
    assert_same_rows(
        profiling.describe_text(empty_df, ["text"]).collect(),
        [("text", 0, 0, None, None)],
    )
    assert_same_rows(
        profiling.approximate_coverage(empty_df, "x", {"n": ["text"]}).collect(),
        [("all", 0, 0)],
    )


def test_drift_of_overlapping_equal_and_empty_samples(table):
    samples = {
        "shifted": (3.0, 4.0, 5.0, 6.0),
        "same": (1.0, 2.0, 3.0, 4.0),
        "failed": (nan, None),
    }
    predictions = table(
        [(name, value) for name, values in samples.items() for value in values],
        "source string, demand double",
    )
    report = drift.ks_drift(
        predictions,
        table([(value,) for value in samples["same"]], "demand double"),
        "source",
    )
    assert_same_rows(
        report.collect(),
        [
            ("shifted", 4, 4, 0.5, 0.6993741991310157, "PASS"),
            ("same", 4, 4, 0.0, 1.0, "PASS"),
            ("failed", 0, 4, None, None, "WARN"),
        ],
    )


def test_feature_audit_statuses(table):
    rows = [
        ("train", 1.5, None, inf, 1),
        ("train", 0.5, 1.0, 1.0, 1),
        ("score", None, nan, 1.0, 1),
    ]
    panel = table(
        rows, "side string, demand double, gappy double, wild double, sound int"
    )
    report = audits.audit_features(panel, ["gappy", "wild", "sound"])
    assert {(row.side, row.feature): row.status for row in report.collect()} == {
        ("train", "demand"): "FAIL",
        ("train", "gappy"): "WARN",
        ("train", "wild"): "FAIL",
        ("train", "sound"): "PASS",
        ("score", "gappy"): "FAIL",
        ("score", "wild"): "PASS",
        ("score", "sound"): "PASS",
    }
    with pytest.raises(DataCheckError, match="wild"):
        audits.require_no_failure(report, "the features")
    with pytest.raises(DataCheckError, match="absent.*side"):
        audits.audit_features(panel, ["side"])


def test_missing_ids_are_counted_without_enumerating_them(table):
    ids_df = table(
        [("file", row_id) for row_id in (*range(1024), 5000, -3)],
        "file_name string, row_id bigint",
    )
    report = submissions.audit_ids(ids_df, 10**15, shown=2).first()
    assert tuple(report) == ("file", 10**15 - 1025, 1, [1024, 1025], [-3], "FAIL")
