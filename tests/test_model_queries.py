"""Tests for the model queries, using synthetic tables that include edge-case rows."""

import random
from math import inf, nan

import numpy as np
import pytest

from lanetide.models.persistence import load_step
from lanetide.models.tuning import Budget
from lanetide.operators.temporal import with_clock_parts
from lanetide.queries import models
from lanetide.sources.tables import TABLES, read_table
from tests import planted

SMALL_BUDGET = Budget(rounds=2, trials=2)
INVALID_PREDICTIONS = {3: nan, 4: None, 5: inf}


def make_member_rows() -> list[tuple]:
    rng = random.Random(13)
    labels = [rng.random() for _ in range(500)]
    return [
        (
            n,
            n % 3,
            label,
            label + rng.gauss(0, 0.05),
            label + rng.gauss(0, 0.1),
            INVALID_PREDICTIONS.get(n, label / 2),
        )
        for n, label in enumerate(labels)
    ]


@pytest.fixture(scope="module")
def folder(table, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("planted")
    rows_by_table = {
        "road_obs": planted.generate_observations(),
        "road_requests": planted.requests(),
        "landmark_sites": [],
        "member_oof": make_member_rows(),
        "member_scores": [
            (0, 0.1, 0.1, 0.05),
            (1, 0.9, 0.9, 0.45),
            (2, 0.5, nan, 0.25),
        ],
    }
    for name, rows in rows_by_table.items():
        table(rows, TABLES[name]).write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_oof_predictions_match_fold_report_and_saved_models(spark, folder, output):
    result_pdf = (
        models.oof_predict(spark, folder, SMALL_BUDGET, output)
        .toPandas()
        .sort_values("row_id")
    )
    train_pdf = result_pdf[result_pdf.side == "train"]
    score_pdf = result_pdf[result_pdf.side == "score"]
    demand = np.array([row[4] for row in planted.generate_observations()])
    pooled_metrics = (
        spark.read.parquet(output.current("fold_report"))
        .where("scope = 'pooled'")
        .first()
    )
    assert (
        0.6
        < pooled_metrics.r2
        == pytest.approx(
            1 - np.mean((demand - train_pdf.prediction) ** 2) / demand.var()
        )
    )
    assert train_pdf.fold_predictions.isna().all()
    assert list(score_pdf.prediction) == pytest.approx(
        [np.mean(values) for values in score_pdf.fold_predictions]
    )
    requests_df = with_clock_parts(read_table(spark, folder, "road_requests"))
    for fold in range(5):
        rescored_df = (
            load_step(spark, f"{output.current('models')}/fold_{fold}")
            .transform(requests_df)
            .orderBy("row_id")
        )
        assert [row.prediction for row in rescored_df.collect()] == [
            values[fold] for values in score_pdf.fold_predictions
        ]


def test_budget_is_unlimited_unless_set_by_environment(monkeypatch):
    monkeypatch.delenv("LANETIDE_MAX_TRIALS", raising=False)
    monkeypatch.delenv("LANETIDE_MAX_ROUNDS", raising=False)
    assert Budget.from_environment() == Budget(None, None)
    monkeypatch.setenv("LANETIDE_MAX_ROUNDS", "7")
    assert Budget.from_environment() == Budget(7, None)


def test_environment_can_increase_or_disable_default_budget(monkeypatch):
    monkeypatch.delenv("LANETIDE_MAX_TRIALS", raising=False)
    for env_value, expected_rounds in (("", 30), ("5000", 5000), ("0", None)):
        monkeypatch.setenv("LANETIDE_MAX_ROUNDS", env_value)
        assert Budget.from_environment(models.PREVIEW) == Budget(expected_rounds, 3)


def test_early_stopping_saves_model_at_best_round(spark, folder, output):
    curve_df = models.early_stopping(spark, folder, Budget(rounds=4), output)
    assert curve_df.count() == 4
    assert (
        load_step(spark, output.current("model")).rounds
        == curve_df.where("is_best").first().round_no
    )


def test_contributions_and_base_value_sum_to_prediction(spark, folder, output):
    by_row_id = (
        models.feature_attribution(spark, folder, SMALL_BUDGET, output)
        .toPandas()
        .groupby("row_id")
    )
    assert list(by_row_id.size()) == [6] * 600
    assert list(
        by_row_id.contribution.sum() + by_row_id.base_value.first()
    ) == pytest.approx(list(by_row_id.prediction.first()))
    assert (
        spark.read.parquet(output.current("attributions"))
        .where("place = 1")
        .first()
        .feature
        == "geohash"
    )


def test_most_important_feature_is_demand_statistic(spark, folder):
    ranking = models.feature_importance(spark, folder, SMALL_BUDGET).collect()
    assert [row.place for row in ranking] == list(range(1, 31))
    assert ranking[0].feature.startswith("gh_")


def test_boosted_stack_skips_invalid_rows_and_approximates_labels(spark, folder):
    predictions = {
        (row.side, row.row_id): row.prediction
        for row in models.boosted_stack(spark, folder, SMALL_BUDGET).collect()
    }
    labels = {
        ("train", row[0]): row[2]
        for row in make_member_rows()
        if row[0] not in INVALID_PREDICTIONS
    }
    assert predictions == pytest.approx(
        labels | {("score", 0): 0.1, ("score", 1): 0.9}, abs=0.15
    )
