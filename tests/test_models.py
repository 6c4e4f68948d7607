import math
import re
import threading
from dataclasses import replace
from itertools import combinations
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F
from lanetide.models.boosting import (
    TrainingSet,
    TreeSettings,
    best_round,
    truncate_at_early_stop,
)
from lanetide.models.explain import Explainer, rank_attributions
from lanetide.models.inputs import Inputs
from lanetide.models.persistence import load_step, save_step
from lanetide.operators.splits import id_fold
from lanetide.operators.temporal import with_clock_parts
from lanetide.plans.forecast import with_first_fold_held_out
from lanetide.runtime import get_shared_dir
from lanetide.sources.tables import TABLES
from tests import planted

CELL_SCHEMA = "row_id bigint, geohash string, demand double"
SMALL_TREE_SETTINGS = TreeSettings(
    rounds=3, learning_rate=0.5, max_depth=4, min_leaf_rows=5
)


@pytest.fixture(scope="module")
def rows(table):
    observations_df = with_clock_parts(
        table(planted.generate_observations(), TABLES["road_obs"])
    )
    return with_first_fold_held_out(observations_df.withColumn("fold", id_fold(3)))


@pytest.fixture(scope="module")
def requests(table):
    return with_clock_parts(table(planted.requests(), TABLES["road_requests"]))


@pytest.fixture(scope="module")
def training_set(rows):
    return TrainingSet.prepare(
        rows,
        Inputs(
            ("hour", "temperature", "day"),
            ("geohash",),
            nominal=("weather",),
            nominal_bins=5,
        ),
    )


@pytest.fixture(scope="module")
def model(training_set):
    return training_set.fit(SMALL_TREE_SETTINGS)


@pytest.fixture(scope="module")
def explainer(spark, model):
    return Explainer(spark, model)


def test_model_learns_synthetic_signal(model, rows):
    holdout_pdf = model.transform(rows.where("held_out")).toPandas()
    assert (
        (holdout_pdf.demand - holdout_pdf.prediction) ** 2
    ).mean() < 0.25 * holdout_pdf.demand.var()


def test_transform_preserves_columns_and_predicts_finite_values_for_edge_cases(
    model, requests
):
    predictions_df = model.transform(requests)
    assert predictions_df.columns == [*requests.columns, "prediction"]
    assert np.isfinite(predictions_df.toPandas().prediction).all()


def test_save_and_load_preserves_predictions(spark, rows, requests, tmp_path):
    model = TrainingSet.prepare(
        rows, Inputs(("hour", "lanes"), ("geohash",), ("weather",), standardise=True)
    ).fit(SMALL_TREE_SETTINGS)
    save_step(spark, model, str(tmp_path / "model"))
    expected_df, actual_df = (
        fitted_model.transform(requests).select("row_id", "prediction")
        for fitted_model in (model, load_step(spark, str(tmp_path / "model")))
    )
    assert sorted(expected_df.collect()) == sorted(actual_df.collect())


def test_patience_counts_rounds_without_strict_improvement():
    errors = [5.0, 4.0, 4.0, 3.0, 3.0, 3.5, 1.0]
    assert truncate_at_early_stop(errors, 2) == errors[:6]
    assert best_round(truncate_at_early_stop(errors, 2)) == 4
    assert truncate_at_early_stop(errors, 3) == errors


def test_training_stops_early_and_keeps_best_round(training_set):
    overfit_settings = TreeSettings(
        rounds=5000, learning_rate=1.0, max_depth=5, min_leaf_rows=1, patience=1
    )
    model, curve = training_set.fit_with_curve(overfit_settings)
    curve = curve.toPandas()
    best_row = curve[curve.is_best].iloc[0]
    assert list(curve.round_no) == list(range(1, best_row.round_no + 2))
    assert curve.train_rmse.is_monotonic_decreasing
    assert model.rounds == best_row.round_no
    holdout_rmse = (
        model.regressor.transform(training_set.held_out_rows)
        .selectExpr("sqrt(avg(pow(label - prediction, 2)))")
        .first()[0]
    )
    assert holdout_rmse == pytest.approx(best_row.valid_rmse) == curve.valid_rmse.min()


def test_high_cardinality_encoding_separates_frequent_rare_and_unseen_cells(table):
    cells = [f"cell{n}" for n in range(400)]
    train_df = table(
        [(n, cell, 0.5) for n, cell in enumerate([*cells * 3, "rare", "scarce"])],
        CELL_SCHEMA,
    )
    encoder = Inputs(nominal=("geohash",), nominal_bins=16, nominal_min_rows=3).fit(
        train_df
    )
    encoded_df = encoder.transform(
        table(
            [(0, cell, None) for cell in (*cells, "rare", "scarce", "unseen")],
            CELL_SCHEMA,
        )
    )
    codes = {row.geohash: tuple(row.features) for row in encoded_df.collect()}
    assert encoder.names == ["geohash", "geohash_1", "geohash_2"]
    assert codes["rare"] == codes["scarce"]
    assert len(set(codes.values())) == 402
    assert max(map(max, codes.values())) == 15


@pytest.fixture
def grown(monkeypatch):
    """Record the number of trees requested in each MLlib call."""
    tree_counts = []
    original_estimator = TreeSettings.estimator
    monkeypatch.setattr(
        TreeSettings,
        "estimator",
        lambda self: tree_counts.append(self.rounds) or original_estimator(self),
    )
    return tree_counts


def test_improving_fit_trains_each_tree_once(spark, training_set, grown):
    settings = TreeSettings(rounds=16, max_depth=1, patience=2)
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    paths_before = set(shared_dir.iterdir())
    model = training_set.fit(settings)
    assert (model.rounds, grown) == (16, [10, 6])
    assert set(shared_dir.iterdir()) <= paths_before
    # MLlib fits a block's first tree to the residual and the rest to twice the residual, so the step sizes are equal.
    assert model.regressor.treeWeights == [1, *[0.05] * 9, 0.1, *[0.05] * 5]


def test_early_stopping_after_first_block_trains_at_most_one_extra_block_without_accuracy_loss(
    training_set, grown
):
    settings = TreeSettings(
        rounds=2000, learning_rate=0.5, max_depth=2, min_leaf_rows=5, patience=2
    )
    model, curve = training_set.fit_with_curve(settings)
    curve = curve.toPandas()
    assert (
        settings.block_rounds
        < model.rounds + 2
        == len(curve)
        <= sum(grown)
        < len(curve) + settings.block_rounds
    )
    assert curve.train_rmse.is_monotonic_decreasing

    def compute_holdout_metrics(fitted_model):
        predictions_df = fitted_model.regressor.transform(training_set.held_out_rows)
        return predictions_df.selectExpr(
            "avg(pow(label - prediction, 2))", "var_pop(label)"
        ).first()

    mse, variance = compute_holdout_metrics(model)
    assert math.sqrt(mse) == pytest.approx(curve.valid_rmse.min())
    single_block_mse, _ = compute_holdout_metrics(
        training_set.fit(replace(settings, rounds=model.rounds, patience=None))
    )
    assert (mse - single_block_mse) / variance < 0.02


def test_training_partition_count_depends_on_row_count_and_config(spark):
    session = spark.newSession()
    df = session.range(130_000).selectExpr("id AS row_id", "id AS x", "0.5 AS demand")
    assert TrainingSet.prepare(df, Inputs(("x",))).matrix.rdd.getNumPartitions() == 3
    session.conf.set("spark.lanetide.trainingPartitions", "2")
    assert TrainingSet.prepare(df, Inputs(("x",))).matrix.rdd.getNumPartitions() == 2


def test_importances_rank_informative_features_first(explainer, model):
    ranking_pdf = explainer.importances(top=30).toPandas()
    assert set(ranking_pdf.feature[:2]) == {"geohash", "hour"}
    assert list(ranking_pdf.place) == [1, 2, 3, 4, 5]
    assert ranking_pdf.gain_share.sum() == pytest.approx(1)
    assert (
        2 * ranking_pdf.split_count.sum() + model.rounds
        == model.regressor.totalNumNodes
    )


def test_split_gains_sum_to_squared_error_reduction(explainer, model, training_set):
    predictions_df = model.regressor.transform(training_set.fitted_rows)
    error_reduction = predictions_df.selectExpr(
        "count(*) * var_pop(label) - sum(pow(label - prediction, 2))"
    ).first()[0]
    assert explainer.splits.agg(F.sum("removed")).first()[0] == pytest.approx(
        error_reduction
    )


def brute_force_shapley(nodes, tree_weights, features):
    def compute_expectation(tree_id, node_id, coalition):
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return node.prediction
        if node.featureIndex in coalition:
            value = features[node.featureIndex]
            split = node.leftCategoriesOrThreshold
            goes_left = value in split if node.numCategories > 0 else value <= split[0]
            return compute_expectation(
                tree_id, node.leftChild if goes_left else node.rightChild, coalition
            )
        children = (node.leftChild, node.rightChild)
        return (
            sum(
                nodes[tree_id, child].rawCount
                * compute_expectation(tree_id, child, coalition)
                for child in children
            )
            / node.rawCount
        )

    def evaluate_coalition(coalition):
        return sum(
            weight * compute_expectation(tree_id, 0, coalition)
            for tree_id, weight in enumerate(tree_weights)
        )

    num_features = len(features)
    return [
        sum(
            (evaluate_coalition({*subset, feature}) - evaluate_coalition(subset))
            / (num_features * math.comb(num_features - 1, size))
            for size in range(num_features)
            for subset in combinations(set(range(num_features)) - {feature}, size)
        )
        for feature in range(num_features)
    ]


def test_attributions_are_exact_shapley_values(explainer, model, rows):
    sample_df = rows.where("row_id < 12")
    attributions_df = explainer.attributions(sample_df, nodes_per_broadcast=50)
    attributions_by_key = {
        (row.row_id, row.feature): row for row in attributions_df.collect()
    }
    nodes = {(node.treeID, node.id): node for node in explainer.nodes.collect()}
    assert any(
        node.leftChild >= 0 and node.numCategories > 0 for node in nodes.values()
    )
    for row in model.encoder.transform(sample_df).collect():
        row_attributions = [
            attributions_by_key[row.row_id, name] for name in explainer.names
        ]
        contributions = [attribution.contribution for attribution in row_attributions]
        assert contributions == pytest.approx(
            brute_force_shapley(nodes, explainer.weights, row.features), abs=1e-12
        )
        assert row_attributions[0].base_value + sum(contributions) == pytest.approx(
            row_attributions[0].prediction, abs=1e-12
        )
    assert {
        row.feature for row in rank_attributions(attributions_df, top=2).collect()
    } == {"geohash", "hour"}
