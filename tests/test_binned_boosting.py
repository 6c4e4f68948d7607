import threading
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import RDD
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lanetide.models import binned_boosting, binned_trees, binning
from lanetide.models.boosting import BINNED_ROWS_SETTING, TrainingSet, TreeSettings
from lanetide.models.explain import Explainer
from lanetide.models.inputs import Inputs
from lanetide.models.persistence import load_step, save_step
from lanetide.runtime import get_shared_dir

INPUTS = Inputs(("x", "y"), nominal=("kind",), nominal_bins=8)
TREE_SETTINGS = TreeSettings(
    rounds=3, learning_rate=0.5, max_depth=3, max_bins=16, min_gain=1e-3
)


@pytest.fixture(scope="module")
def rows(spark):
    session = spark.newSession()
    session.conf.set(BINNED_ROWS_SETTING, "1")
    feature_exprs = (
        "id * 37 % 1009 AS x",
        "if(id % 11 = 0, NULL, sin(id)) AS y",
        "string(id % 5) AS kind",
    )
    features_df = session.range(0, 3001, 1, 2).selectExpr(
        "id AS row_id", "int(id % 2) AS fold", *feature_exprs
    )
    return features_df.withColumn(
        "demand",
        expr("cos(x / 150) + coalesce(y, 2) * (row_id % 5 % 3) + sin(7 * row_id) / 3"),
    )


@pytest.fixture(scope="module")
def training_set(rows):
    return TrainingSet.prepare(
        rows.withColumn("held_out", expr("row_id % 7 = 0")), INPUTS
    )


@pytest.fixture(scope="module")
def model(training_set):
    return training_set.fit(TREE_SETTINGS)


def predictions(model, rows):
    return [
        row.prediction
        for row in sorted(
            model.transform(rows).select("row_id", "prediction").collect()
        )
    ]


def test_large_training_set_is_stored_as_parquet_without_shuffle(
    rows, plan_of, stored_plans
):
    assert "Scan parquet" in plan_of(
        TrainingSet.prepare(rows, Inputs(("x", "y"))).matrix
    )
    assert "Exchange" not in stored_plans()


def test_binned_trees_match_mllib_without_subsampling(model, training_set, rows):
    mllib_model = replace(training_set, is_large=False).fit(TREE_SETTINGS)
    assert model.regressor.totalNumNodes == mllib_model.regressor.totalNumNodes
    assert predictions(model, rows) == pytest.approx(
        predictions(mllib_model, rows), abs=1e-9
    )


def test_save_and_load_preserves_binned_model_predictions(model, rows, tmp_path):
    save_step(rows.sparkSession, model, str(tmp_path / "model"))
    loaded_model = load_step(rows.sparkSession, str(tmp_path / "model"))
    assert predictions(loaded_model, rows) == predictions(model, rows)
    assert (loaded_model.rounds, loaded_model.regressor.getMinInfoGain()) == (
        TREE_SETTINGS.rounds,
        TREE_SETTINGS.min_gain,
    )


def test_subsampling_is_independent_of_partitioning_and_fit_cleans_up_files(
    model, training_set, rows, monkeypatch
):
    sampling_settings = replace(TREE_SETTINGS, row_fraction=0.5, column_fraction=0.6)
    sampled_model = training_set.fit(sampling_settings)
    roots = Explainer(rows.sparkSession, sampled_model).nodes.where("id = 0").collect()
    assert len({root.rawCount for root in roots}) > 1 and all(
        1150 < root.rawCount < 1420 for root in roots
    )

    monkeypatch.setattr(binned_boosting, "MIN_TASK_BYTES", 20_000)
    monkeypatch.setattr(binned_boosting, "CHECKPOINT_ROUNDS", 1)
    shared_dir = Path(urlparse(get_shared_dir(rows.sparkSession)).path)
    paths_before = set(shared_dir.iterdir())
    repartitioned_model = replace(
        training_set, matrix=training_set.matrix.repartition(3)
    ).fit(sampling_settings)
    assert (
        predictions(repartitioned_model, rows)
        == predictions(sampled_model, rows)
        != predictions(model, rows)
    )
    assert set(shared_dir.iterdir()) <= paths_before


def test_binned_fit_continues_across_blocks_and_keeps_best_round(training_set):
    model, curve_df = training_set.fit_with_curve(
        TreeSettings(rounds=12, max_depth=1, patience=2)
    )
    rmse_df = model.regressor.transform(training_set.held_out_rows).selectExpr(
        "sqrt(avg(pow(label - prediction, 2)))"
    )
    assert model.regressor.treeWeights == [1, *[0.05] * 9, 0.1, 0.05]
    assert rmse_df.first()[0] == pytest.approx(curve_df.toPandas().valid_rmse.min())


def test_distributed_split_search_on_wide_levels_gives_same_predictions(
    model, training_set, rows, monkeypatch
):
    monkeypatch.setattr(binned_trees, "MAX_COLLECTED_CELLS", 48)
    monkeypatch.setattr(binned_trees, "MAX_TASK_CELLS", 150)
    assert predictions(training_set.fit(TREE_SETTINGS), rows) == predictions(
        model, rows
    )


def test_binned_split_gains_sum_to_squared_error_reduction(model, training_set, rows):
    predictions_df = model.regressor.transform(training_set.fitted_rows)
    error_reduction = predictions_df.selectExpr(
        "count(*) * var_pop(label) - sum(pow(label - prediction, 2))"
    ).first()[0]
    assert Explainer(rows.sparkSession, model).splits.agg(F.sum("removed")).first()[
        0
    ] == pytest.approx(error_reduction)


def test_bins_are_cached_once_across_boosting_rounds(training_set, monkeypatch):
    cached_records, original_persist = [], RDD.persist
    monkeypatch.setattr(
        RDD,
        "persist",
        lambda rdd, level: cached_records.append(rdd.first())
        or original_persist(rdd, level),
    )
    training_set.fit(replace(TREE_SETTINGS, max_depth=1))
    assert [hasattr(record, "bins") for record in cached_records] == [
        True,
        *[False] * TREE_SETTINGS.rounds,
    ]


def test_fit_blocks_until_cache_capacity_is_available():
    limiter = binned_boosting._FitLimiter()
    size_bytes = 3 * binned_boosting.CACHE_BYTES_PER_CORE
    acquired = threading.Event()

    def run_second_fit() -> None:
        with limiter.started(), limiter.caching(2 * size_bytes, cores=4):
            acquired.set()

    with limiter.started(), limiter.caching(size_bytes, cores=4) as num_tasks:
        threading.Thread(target=run_second_fit).start()
        assert (
            not acquired.wait(0.2)
            and size_bytes / num_tasks <= binned_boosting.MAX_TASK_BYTES
        )
    assert acquired.wait(30)


def test_fitted_trees_convert_to_mllib_without_write_job(training_set, stored_plans):
    assert training_set.fit(replace(TREE_SETTINGS, rounds=1)).rounds == 1
    assert stored_plans() == ""


def test_trees_deeper_than_comparison_routed_levels_match_mllib(rows):
    deep_settings = TreeSettings(
        rounds=2, max_depth=binned_trees.COMPARED_LEVELS + 2, min_leaf_rows=10
    )
    binned_set = TrainingSet.prepare(rows, Inputs(("x", "y")))
    binned_model, mllib_model = (
        dataset.fit(deep_settings)
        for dataset in (binned_set, replace(binned_set, is_large=False))
    )
    assert binned_model.regressor.trees[0].depth == deep_settings.max_depth
    assert predictions(binned_model, rows) == pytest.approx(
        predictions(mllib_model, rows), abs=1e-9
    )


def test_direct_binning_matches_materialized_set_and_cleans_up_files(rows):
    inputs = Inputs(("x", "y"), ("kind",))
    settings = replace(TREE_SETTINGS, rounds=2, row_fraction=0.9)
    direct_set, materialized_set = (
        TrainingSet.prepare(rows.repartition(2), inputs, once=once)
        for once in (True, False)
    )
    shared_dir = Path(urlparse(get_shared_dir(rows.sparkSession)).path)
    expected = predictions(materialized_set.fit(settings), rows)
    paths_before = set(shared_dir.iterdir())
    assert predictions(direct_set.fit(settings), rows) == expected
    assert set(shared_dir.iterdir()) <= paths_before


def test_rows_with_identical_bins_are_merged_in_cache_without_changing_predictions(
    training_set, rows, monkeypatch
):
    cached_blocks, original_persist = [], RDD.persist
    with monkeypatch.context() as patch:
        patch.setattr(
            RDD,
            "persist",
            lambda rdd, level: cached_blocks.append(rdd.collect())
            or original_persist(rdd, level),
        )
        merged_model = training_set.fit(TREE_SETTINGS)
    assert (
        sum(block.bins.shape[1] for block in cached_blocks[0])
        <= 5 * TREE_SETTINGS.max_bins**2
        < training_set.fitted_rows.count()
    )
    monkeypatch.setattr(binning, "MERGED_BITS", 0)
    assert predictions(merged_model, rows) == predictions(
        training_set.fit(TREE_SETTINGS), rows
    )
