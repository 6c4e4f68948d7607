"""Queries that train, tune and explain gradient-boosted tree models.

These queries are exploratory and use the `PREVIEW` budget by default. To override it, pass another `budget`, such as
`UNLIMITED`, or set the variables read by `Budget.from_environment`; the jobs in `lanetide.plans` impose no limit.
Queries that write files accept an `output`, which defaults to a new directory in the cluster's shared storage.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from lanetide.functions.numeric import all_finite
from lanetide.models.boosting import TrainingSet
from lanetide.models.explain import Explainer
from lanetide.models.tuning import Budget, tune
from lanetide.models.validation import CrossValidation
from lanetide.operators.panel import (
    PANEL_KEY,
    TARGET,
    get_score_rows,
    build_panel,
    get_train_rows,
)
from lanetide.operators.splits import id_fold
from lanetide.operators.temporal import with_clock_parts
from lanetide.plans import (
    deployment,
    ensemble,
    hourly,
    outlook,
    retraining,
    single_model,
)
from lanetide.plans.features import road_features
from lanetide.plans.single_model import BASIC_INPUTS, BASIC_STUDY, BASIC_TREES
from lanetide.sources.outputs import VersionedOutput
from lanetide.sources.tables import (
    MEMBER_COLUMNS,
    read_member_panel,
    read_table,
    read_tables,
    road_panel,
)

PREVIEW = Budget(rounds=30, trials=3)

_SHOWN_INPUTS = ("gh_hour_mean", "geohash_target_enc", "demand_lag_1")


def boosted_regression(
    spark: SparkSession, data_dir: str, budget: Budget | None = None
) -> DataFrame:
    """Train boosted trees on raw categorical features and validate on the last two days."""
    observations = read_table(spark, data_dir, "road_obs")
    params = _resolve_budget(budget).limit(BASIC_TREES)
    return single_model.validate_on_later_days(observations, params).predictions.drop(
        "valid_mse"
    )


def early_stopping(
    spark: SparkSession,
    data_dir: str,
    budget: Budget | None = None,
    output: VersionedOutput | None = None,
) -> DataFrame:
    """Return the learning curve, stopping after 20 rounds without improvement, and save the best iteration.

    Fewer rounds than `PREVIEW` would rarely trigger early stopping, so a lower limit requires an explicit `budget`.
    """
    rounds = _resolve_budget(None).rounds
    params = (budget or Budget(rounds and max(rounds, PREVIEW.rounds))).limit(
        replace(BASIC_TREES, patience=20)
    )
    return single_model.trace_learning(
        read_table(spark, data_dir, "road_obs"),
        params,
        output or VersionedOutput.scratch(spark),
    )


def oof_predict(
    spark: SparkSession,
    data_dir: str,
    budget: Budget | None = None,
    output: VersionedOutput | None = None,
) -> DataFrame:
    """Return out-of-fold predictions for observations and the fold models' mean prediction for requests."""
    forecast = single_model.predict_out_of_fold(
        road_panel(spark, data_dir),
        _resolve_budget(budget).limit(BASIC_TREES),
        output or VersionedOutput.scratch(spark),
    )
    return forecast.predictions.drop(TARGET)


def hyperparameter_search(
    spark: SparkSession,
    data_dir: str,
    budget: Budget | None = None,
    output: VersionedOutput | None = None,
) -> DataFrame:
    """Tune hyperparameters with cross-validation. A rerun with the same `output` runs only unfinished trials."""
    train_df = with_clock_parts(read_table(spark, data_dir, "road_obs")).withColumn(
        "fold", id_fold()
    )
    log_path = (output or VersionedOutput.scratch(spark)).folder("trials")
    result = tune(
        CrossValidation.prepare(train_df, BASIC_INPUTS),
        _resolve_budget(budget).limit_study(BASIC_STUDY),
        log_path,
    )
    return result.trials.drop("study", "min_gain", "patience", "seed")


def refit_full(
    spark: SparkSession, data_dir: str, budget: Budget | None = None
) -> DataFrame:
    """Refit on all observations, using the number of rounds from cross-validation, and score the requests."""
    return single_model.refit_and_predict(
        road_panel(spark, data_dir),
        _resolve_budget(budget).limit(replace(BASIC_TREES, patience=50)),
    ).predictions


def feature_importance(
    spark: SparkSession, data_dir: str, budget: Budget | None = None
) -> DataFrame:
    """Return the top 30 of the 111 features by gain, with their split counts."""
    features = road_features(
        road_panel(spark, data_dir), read_table(spark, data_dir, "landmark_sites")
    )
    train_df = get_train_rows(features).filter("fold != 0")
    params = _resolve_budget(budget).limit(deployment.FULL_TREES)
    model = TrainingSet.prepare(train_df, deployment.FULL_INPUTS, once=True).fit(params)
    return Explainer(spark, model).importances(ensemble.TOP_IMPORTANCES)


def feature_attribution(
    spark: SparkSession,
    data_dir: str,
    budget: Budget | None = None,
    output: VersionedOutput | None = None,
) -> DataFrame:
    """Return the additive contributions of the six features for a sample of predictions."""
    return single_model.explain_sample(
        read_table(spark, data_dir, "road_obs"),
        _resolve_budget(budget).limit(BASIC_TREES),
        output or VersionedOutput.scratch(spark),
    )


def boosted_stack(
    spark: SparkSession, data_dir: str, budget: Budget | None = None
) -> DataFrame:
    """Stack three external models with small cross-validated trees, on rows where all three predictions are finite."""
    panel = read_member_panel(spark, data_dir).filter(all_finite(MEMBER_COLUMNS))
    params = _resolve_budget(budget).limit(ensemble.STACK_TREES)
    fold_models = ensemble.fit_boosted_stack(
        get_train_rows(panel), MEMBER_COLUMNS, params
    )
    return build_panel(
        fold_models.out_of_fold(), fold_models.average(get_score_rows(panel))
    ).select(*PANEL_KEY, "fold", "prediction")


def starter_volume_model(
    spark: SparkSession, data_dir: str, budget: Budget | None = None
) -> DataFrame:
    """Predict hourly volume from calendar features and temperature, and report the validation error."""
    counts = read_table(spark, data_dir, "hourly_counts")
    return hourly.fit_starter_model(counts, _resolve_budget(budget)).predictions.drop(
        "valid_r2"
    )


def encoder_comparison(
    spark: SparkSession, data_dir: str, budget: Budget | None = None
) -> DataFrame:
    """Compare three encodings of the high-cardinality cell key on the same holdout set."""
    counts = read_table(spark, data_dir, "hourly_counts")
    return hourly.compare_cell_encodings(counts, _resolve_budget(budget)).drop(
        TARGET, "valid_mse"
    )


def delivery_forecast(
    spark: SparkSession,
    data_dir: str,
    budget: Budget | None = None,
    output: VersionedOutput | None = None,
) -> DataFrame:
    """Train and save the 111-feature model, then score the delivered request files using only the saved artifacts."""
    output = output or VersionedOutput.scratch(spark)
    params = _resolve_budget(budget).limit(deployment.FULL_TREES)
    with output.replacing("model") as model_path:
        deployment.train_and_save(
            *read_tables(spark, data_dir, "road_obs", "landmark_sites"),
            model_path,
            params,
        )
    predictions = deployment.score_deliveries(
        read_table(spark, data_dir, "obs_csv_lines"), model_path, output
    )
    feature_cols = (
        "temp_norm",
        "landmark_prox_score",
        *_SHOWN_INPUTS,
        "demand_expanding_mean",
    )
    return predictions.select("row_id", "file_name", *feature_cols, TARGET)


def later_days_validation(
    spark: SparkSession, data_dir: str, budget: Budget | None = None
) -> DataFrame:
    """Compare the 111-feature model's cross-validation score with its holdout score on the last two days."""
    params = _resolve_budget(budget).limit(deployment.FULL_TREES)
    predictions = deployment.validate_full_model(
        *read_tables(spark, data_dir, "road_obs", "landmark_sites"), params
    )
    return predictions.select(
        "row_id",
        "held_out",
        "fold",
        TARGET,
        *_SHOWN_INPUTS,
        "prediction",
        "cv_r2",
        "later_r2",
    )


def network_outlook(
    spark: SparkSession,
    data_dir: str,
    budget: Budget | None = None,
    output: VersionedOutput | None = None,
) -> DataFrame:
    """Publish the next day's forecast for each cell and 15-minute interval, ranked by highest demand."""
    observations = read_table(spark, data_dir, "road_obs")
    params = _resolve_budget(budget).limit(BASIC_TREES)
    return outlook.publish_outlook(
        observations, output or VersionedOutput.scratch(spark), params
    )


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    budget: Budget | None = None,
    output: VersionedOutput | None = None,
) -> DataFrame:
    """Merge the delivered files, retrain, and promote the new model if it performs better on the last two days."""
    params = _resolve_budget(budget).limit_patiently(retraining.RETRAINED_TREES)
    tables = read_tables(spark, data_dir, "road_obs", "obs_csv_lines", "landmark_sites")
    return retraining.retrain_and_promote(
        *tables, output or VersionedOutput.scratch(spark), params
    )


def _resolve_budget(budget: Budget | None) -> Budget:
    return budget or Budget.from_environment(PREVIEW)
