"""Queries that evaluate and ensemble the predictions of three external models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from lanetide.functions.numeric import all_finite
from lanetide.models.ridge import RidgeStack
from lanetide.operators import metrics
from lanetide.operators.blending import (
    PAIR_STEPS,
    SIMPLEX_STEPS,
    search_blends,
    search_blends_with_clipping,
)
from lanetide.operators.panel import PANEL_KEY, get_train_rows
from lanetide.plans.handin import with_ensemble_predictions
from lanetide.sources.tables import (
    MEMBER_COLUMNS,
    MEMBERS,
    read_member_panel,
    read_table,
)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's out-of-fold error, R-squared and 0-100 score."""
    return metrics.regression_metrics(
        read_table(spark, data_dir, "member_oof"), MEMBERS
    )


def fold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's R-squared and RMSE per fold, with their mean, standard deviation and pooled values."""
    return metrics.fold_report(read_table(spark, data_dir, "member_oof"), MEMBERS)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three models, their best blend and their ridge stack by pooled out-of-fold R-squared."""
    predictions_df = with_ensemble_predictions(
        read_table(spark, data_dir, "member_oof"), MEMBER_COLUMNS
    )
    return metrics.leaderboard(
        predictions_df,
        {
            "blend": "blend",
            "ridge": "ridge",
            "b": "pred_b",
            "a": "pred_a",
            "c": "pred_c",
        },
    )


def blend_search_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute R-squared for a grid of 41 weighted blends of models a and b, and flag the best."""
    blends_df = search_blends(
        read_table(spark, data_dir, "member_oof"), MEMBER_COLUMNS[:2], PAIR_STEPS
    )
    step = col("shares")[0]
    return blends_df.select(
        step.alias("step"),
        (step / PAIR_STEPS).alias("alpha"),
        "r2",
        _is_best_if_scored("is_best"),
    )


def blend_search_simplex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute R-squared for a grid of 231 three-model blends, with and without clipping at 0, and flag the best."""
    blends_df = search_blends_with_clipping(
        read_table(spark, data_dir, "member_oof"), MEMBER_COLUMNS, SIMPLEX_STEPS
    )
    percentages = (
        (col("shares")[i] * (100 // SIMPLEX_STEPS)).alias(f"pct_{model}")
        for i, model in enumerate(MEMBERS)
    )
    return blends_df.select(
        *percentages,
        "r2",
        "r2_clipped",
        _is_best_if_scored("is_best"),
        _is_best_if_scored("is_best_clipped"),
    )


def ridge_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack the three models with cross-validated ridge regression, on rows where all predictions are finite."""
    panel = read_member_panel(spark, data_dir).filter(all_finite(MEMBER_COLUMNS))
    return (
        RidgeStack(MEMBER_COLUMNS)
        .fit(get_train_rows(panel))
        .transform(panel)
        .select(*PANEL_KEY, "prediction")
    )


def trial_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hyperparameter study's trials with the running best score, and flag the best trial."""
    trials_df = read_table(spark, data_dir, "tuning_trials")
    return metrics.trial_history(
        trials_df.select(
            "study", "trial", "score", "rounds", "learning_rate", "max_depth"
        )
    )


def _is_best_if_scored(flag_column: str) -> Column:
    """Clear the best-blend flag where R-squared is null, as happens when the target is constant."""
    return (col(flag_column) & isnotnull("r2")).alias(flag_column)
