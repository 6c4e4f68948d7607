"""Main pipeline: build an audited submission from raw road observations by blending three tuned models."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lanetide.functions.numeric import all_finite, clip
from lanetide.models.boosting import TreeSettings
from lanetide.models.explain import Explainer, rank_attributions
from lanetide.models.inputs import Inputs
from lanetide.models.ridge import RidgeStack
from lanetide.models.saved_work import SavedWork, fingerprint
from lanetide.models.tuning import (
    SPLIT_GAIN_RANGE,
    UNLIMITED,
    Budget,
    Choice,
    IntUniform,
    LogUniform,
    Study,
    Uniform,
    tune,
)
from lanetide.models.validation import CrossValidation, FoldModels, for_refit
from lanetide.operators import profiling
from lanetide.operators.audits import UNIT_RANGE, audit_features, audit_predictions
from lanetide.operators.blending import (
    SIMPLEX_STEPS,
    best_weights,
    blend,
    search_blends,
)
from lanetide.operators.drift import compare_percentiles, ks_drift
from lanetide.operators.metrics import leaderboard, trial_history
from lanetide.operators.panel import (
    SCORE,
    TARGET,
    TRAIN,
    get_score_rows,
    get_train_rows,
)
from lanetide.operators.reshape import union_all, union_labelled
from lanetide.operators.splits import sample_rows
from lanetide.operators.submissions import audit_alignment
from lanetide.operators.temporal import with_clock_parts
from lanetide.plans.features import FULL, REDUCED, FeatureSet, road_features
from lanetide.plans.forecast import (
    Forecast,
    EnsembleMember,
    predict_with_members,
    prediction_columns,
)
from lanetide.plans.handin import weight_columns
from lanetide.runtime import run_in_parallel
from lanetide.sources.forecast_data import ForecastData
from lanetide.sources.outputs import VersionedOutput, Report

TOP_IMPORTANCES = 30


@dataclass(frozen=True)
class EnsembleConfig:
    """Ensemble configuration: the feature set, one tuning study per member, and the boosted stack's settings.

    If `floor` is set, negative predictions are clipped to 0 before computing any R-squared. `member_bounds` is the
    clipping range for the per-member submissions. Members in `longer_refits` may use more boosting rounds in their
    final fit than they were tuned with.
    """

    features: FeatureSet
    studies: Sequence[Study]
    stack_trees: TreeSettings
    floor: bool = False
    member_bounds: tuple[float, float] = UNIT_RANGE
    longer_refits: Sequence[str] = ("a", "b")
    attributions: bool = True


def _build_study(name: str, trials: int, **search_space) -> Study:
    return Study(name, trials, search_space, TreeSettings(patience=50))


STACK_TREES = TreeSettings(rounds=200, learning_rate=0.05, max_depth=4, max_bins=128)

# The two ensemble configurations, with each member's trial count and hyperparameter search space.
FULL_ENSEMBLE = EnsembleConfig(
    features=FULL.out_of_fold(),
    studies=(
        _build_study(
            "a",
            trials=50,
            rounds=IntUniform(300, 2000),
            learning_rate=LogUniform(0.005, 0.1),
            max_depth=IntUniform(4, 12),
            min_leaf_rows=IntUniform(10, 150),
            row_fraction=Uniform(0.5, 1.0),
            column_fraction=Uniform(0.4, 1.0),
            min_gain=SPLIT_GAIN_RANGE,
        ),
        _build_study(
            "b",
            trials=50,
            rounds=IntUniform(300, 2500),
            learning_rate=LogUniform(0.01, 0.15),
            max_depth=IntUniform(4, 10),
            min_leaf_rows=IntUniform(5, 50),
            max_bins=Choice((32, 64, 128, 254)),
        ),
        _build_study(
            "c",
            trials=40,
            rounds=IntUniform(300, 1500),
            learning_rate=LogUniform(0.01, 0.15),
            max_depth=IntUniform(3, 9),
            min_leaf_rows=IntUniform(1, 15),
            row_fraction=Uniform(0.5, 1.0),
            column_fraction=Uniform(0.4, 1.0),
            min_gain=SPLIT_GAIN_RANGE,
        ),
    ),
    stack_trees=STACK_TREES,
)
REDUCED_ENSEMBLE = EnsembleConfig(
    features=REDUCED,
    studies=(
        _build_study(
            "a",
            trials=50,
            rounds=IntUniform(500, 3000),
            learning_rate=LogUniform(0.005, 0.1),
            max_depth=IntUniform(4, 12),
            min_leaf_rows=IntUniform(5, 100),
            row_fraction=Uniform(0.5, 1.0),
            column_fraction=Uniform(0.3, 1.0),
        ),
        _build_study(
            "b",
            trials=50,
            rounds=IntUniform(500, 2000),
            learning_rate=LogUniform(0.005, 0.1),
            max_depth=IntUniform(4, 10),
            min_leaf_rows=IntUniform(1, 50),
            max_bins=IntUniform(32, 255),
        ),
        _build_study(
            "c",
            trials=40,
            rounds=IntUniform(500, 2000),
            learning_rate=LogUniform(0.005, 0.1),
            max_depth=IntUniform(3, 10),
            min_leaf_rows=IntUniform(1, 20),
            row_fraction=Uniform(0.5, 1.0),
            column_fraction=Uniform(0.3, 1.0),
        ),
    ),
    stack_trees=replace(
        STACK_TREES,
        rounds=500,
        learning_rate=0.02,
        row_fraction=0.8,
        column_fraction=0.8,
        patience=30,
    ),
    floor=True,
    member_bounds=(0.0, math.inf),
    attributions=False,
)


def ensemble_forecast(
    data: ForecastData,
    output: VersionedOutput,
    budget: Budget = UNLIMITED,
    recipe: EnsembleConfig = FULL_ENSEMBLE,
) -> Forecast:
    """Build features, tune and refit each member, blend them, and write submissions and reports.

    The blend is the final submission; the stacked models only appear on the leaderboard. Trials are logged under
    `trials`, and the features and every fitted model are checkpointed under `saved`. A rerun with the same output
    directory and the same inputs resumes from those checkpoints.
    """
    checkpoints = SavedWork(output)
    fingerprints = run_in_parallel(
        data.spark,
        [partial(fingerprint, df) for df in (data.train, data.score, data.landmarks)],
    )
    build_features = partial(
        road_features, data.panel, data.landmarks, recipe.features, data.centre
    )
    features = checkpoints.table(
        "features", (fingerprints, recipe.features, data.centre), build_features
    )
    validation = CrossValidation.prepare(
        get_train_rows(features), Inputs(recipe.features.names), stored=True
    )

    def train_member(study: Study) -> tuple[EnsembleMember, DataFrame]:
        tuned = tune(
            validation,
            budget.limit_study(study),
            output.folder("trials"),
            recipe.floor,
            at_once=2,
        )
        fold_models = validation.fit_once(tuned.settings, checkpoints, tuned.fitted)
        refit_settings = for_refit(tuned.settings, fold_models.best_rounds)
        final_model = validation.refit_once(
            refit_settings if study.name in recipe.longer_refits else tuned.settings,
            checkpoints,
        )
        return EnsembleMember(fold_models, final_model), tuned.trials

    input_reports, *training_results = run_in_parallel(
        data.spark,
        [
            partial(output.tables, _build_input_reports(data, features, recipe)),
            *(partial(train_member, study) for study in recipe.studies),
        ],
    )
    members = {
        study.name: member
        for study, (member, _) in zip(recipe.studies, training_results, strict=True)
    }
    columns = prediction_columns(members)
    predictions = _with_blended_prediction(
        predict_with_members(members, get_score_rows(features)), columns, recipe.floor
    )
    scored_df = get_score_rows(predictions).withColumn(TARGET, col("prediction"))

    reports = {
        "leaderboard": lambda: _build_leaderboard(
            get_train_rows(predictions),
            columns,
            budget.limit(recipe.stack_trees),
            recipe.floor,
            checkpoints,
        ),
        "trial_history": lambda: trial_history(
            union_all(trials for _, trials in training_results).drop("is_best")
        ),
        **_build_explanation_reports(
            next(iter(members.values())), get_train_rows(features), recipe
        ),
        **_build_prediction_reports(scored_df, columns, data),
    }
    written_reports, _ = run_in_parallel(
        data.spark,
        [
            lambda: output.tables(reports),
            lambda: _write_submissions(scored_df, columns, data.score, recipe, output),
        ],
    )
    return Forecast(
        predictions,
        {name: member.final for name, member in members.items()},
        input_reports | written_reports,
    )


def fit_boosted_stack(
    oof_df: DataFrame,
    columns: Sequence[str],
    settings: TreeSettings = STACK_TREES,
    checkpoints: SavedWork | None = None,
) -> FoldModels:
    """Cross-validate a boosted meta-model on the rows whose out-of-fold predictions are all finite."""
    validation = CrossValidation.prepare(
        oof_df.filter(all_finite(columns)), Inputs(columns)
    )
    return (
        validation.fit_once(settings, checkpoints)
        if checkpoints
        else validation.fit(settings)
    )


def _with_blended_prediction(
    predictions: DataFrame, columns: Mapping[str, str], floor: bool
) -> DataFrame:
    column_names = list(columns.values())
    weights = best_weights(
        search_blends(get_train_rows(predictions), column_names, SIMPLEX_STEPS, floor)
    )
    blended = blend(column_names, weights)
    return predictions.withColumns(
        {
            **weight_columns(columns, weights),
            "blend": blended,
            "prediction": clip(blended, *UNIT_RANGE),
        }
    )


def _write_submissions(
    scored_df: DataFrame,
    columns: Mapping[str, str],
    requests: DataFrame,
    recipe: EnsembleConfig,
    output: VersionedOutput,
) -> None:
    """Write the blended submission first, so that no per-member files are written if its validation fails."""
    output.submission(scored_df, requests)
    output.model_submissions(scored_df, columns, recipe.member_bounds)


def _build_leaderboard(
    oof_df: DataFrame,
    columns: Mapping[str, str],
    stack_settings: TreeSettings,
    floor: bool,
    checkpoints: SavedWork,
) -> DataFrame:
    column_names = list(columns.values())
    ridge = RidgeStack(column_names, output="ridge_stack").fit(oof_df)
    stack_models = fit_boosted_stack(oof_df, column_names, stack_settings, checkpoints)
    boosted_df = stack_models.out_of_fold("boosted_stack").drop("fold", TARGET)
    ensemble_columns = {
        name: name for name in ("blend", "ridge_stack", "boosted_stack")
    }
    return leaderboard(
        ridge.transform(oof_df).join(boosted_df, "row_id"),
        ensemble_columns | dict(columns),
        floor=floor,
    )


def _build_input_reports(
    data: ForecastData, features: DataFrame, recipe: EnsembleConfig
) -> dict[str, Report]:
    splits = {TRAIN: data.train, SCORE: data.score}
    time_columns = {name: col(name) for name in ("hour", "day")}
    return {
        "null_profile": lambda: union_labelled(
            "side", {split: profiling.null_profile(df) for split, df in splits.items()}
        ),
        "demand_summary": lambda: profiling.describe_numbers(data.train, [TARGET]),
        "demand_histogram": lambda: profiling.histogram(data.train, TARGET),
        "demand_profile": lambda: profiling.mean_profile(
            with_clock_parts(data.train), time_columns, TARGET
        ),
        "value_counts": lambda: profiling.count_values(
            data.train, ["weather", "road_type"]
        ),
        "feature_audit": lambda: audit_features(features, recipe.features.names),
    }


def _build_explanation_reports(
    member: EnsembleMember, train: DataFrame, recipe: EnsembleConfig
) -> dict[str, Report]:
    explainer = Explainer(train.sparkSession, member.final)
    reports = {"importances": lambda: explainer.importances(TOP_IMPORTANCES)}
    if recipe.attributions:
        reports["attributions"] = lambda: rank_attributions(
            explainer.attributions(sample_rows(train))
        )
    return reports


def _build_prediction_reports(
    scored_df: DataFrame, columns: Mapping[str, str], data: ForecastData
) -> dict[str, Report]:
    submission_df = scored_df.select(
        lit("submission").alias("file_name"),
        col("row_id").alias("line_no"),
        "row_id",
        TARGET,
    )
    return {
        "prediction_audit": lambda: audit_predictions(
            scored_df, {**columns, "blend": TARGET}
        ),
        "alignment_audit": lambda: audit_alignment(submission_df, data.score),
        "drift": lambda: ks_drift(submission_df, data.train, "file_name"),
        "percentiles": lambda: compare_percentiles(
            submission_df, data.train, "file_name"
        ),
    }
