"""Regression metrics and progress reports for hyperparameter searches.

`models` maps each model's display name to its prediction column.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    greatest,
    grouping,
    isnull,
    sqrt,
    stddev_pop,
    var_pop,
    when,
)

from lanetide.functions.numeric import (
    all_finite,
    clip,
    is_finite,
    is_missing,
    r_squared,
)
from lanetide.operators.ordering import ordered_groups, running_max
from lanetide.operators.panel import TARGET
from lanetide.operators.ranking import top_rows
from lanetide.operators.reshape import aggregate_report_rows, unpivot_columns
from lanetide.runtime import materialise


def mse(actual: Column, predicted: Column) -> Column:
    """Return the mean squared error aggregate over rows with a finite prediction."""
    error = when(is_finite(predicted), actual - predicted)
    return avg(error * error)


def r2(actual: Column, predicted: Column) -> Column:
    """Return the R^2 aggregate over rows with a finite prediction. It is null if their target is constant."""
    return r_squared(
        mse(actual, predicted), var_pop(when(is_finite(predicted), actual))
    )


def clip_negative(predicted: Column) -> Column:
    """Clip negative predictions to 0. Non-finite predictions become null."""
    return when(is_finite(predicted), clip(predicted))


def regression_metrics(
    df: DataFrame, models: Mapping[str, str], target: str = TARGET
) -> DataFrame:
    """Compute each model's MSE, RMSE, R^2, R^2 with negative predictions clipped to 0, and R^2 as a 0-100 `score`."""
    actual = col(target)
    report_rows = [
        {
            "model": model,
            "row_count": count_if(is_finite(col(column))),
            "mse": mse(actual, col(column)),
            "rmse": sqrt(mse(actual, col(column))),
            "r2": r2(actual, col(column)),
            "r2_clipped": r2(actual, clip_negative(col(column))),
        }
        for model, column in models.items()
    ]
    return aggregate_report_rows(df.groupBy(), report_rows).withColumn(
        "score", clip(col("r2") * 100)
    )


def fold_report(
    df: DataFrame, models: Mapping[str, str], target: str = TARGET
) -> DataFrame:
    """Compute R^2 and RMSE per model and `scope`: each fold, `mean` and population `std` across folds, and `pooled`."""
    predictions = {model: col(column) for model, column in models.items()}
    long_df = unpivot_columns(
        df, predictions, "model", "predicted", keep=["fold", target]
    ).filter(all_finite(["predicted"]))
    actual = col(target)
    predicted = col("predicted")
    scores_df = long_df.groupingSets(
        [["model", "fold"], ["model"]], "model", "fold"
    ).agg(
        when(grouping("fold") == 1, "pooled")
        .otherwise(col("fold").cast("string"))
        .alias("scope"),
        r2(actual, predicted).alias("r2"),
        sqrt(mse(actual, predicted)).alias("rmse"),
    )
    scores_df = materialise(scores_df)
    fold_summary_df = aggregate_report_rows(
        scores_df.filter(col("scope") != "pooled").groupBy("model"),
        [
            {"scope": scope, "r2": agg_func("r2"), "rmse": agg_func("rmse")}
            for scope, agg_func in (("mean", avg), ("std", stddev_pop))
        ],
    )
    return scores_df.drop("fold").unionByName(fold_summary_df)


def leaderboard(
    df: DataFrame,
    models: Mapping[str, str],
    target: str = TARGET,
    floor: bool = False,
    external: DataFrame | None = None,
) -> DataFrame:
    """Rank models by pooled R^2, breaking ties by input order, and report 100 * R^2 as `score`.

    If `floor` is set, negative predictions are clipped to 0. `external` is an optional table, such as
    scores from an external evaluation, that is full outer joined to the result on `model`.
    """
    predictions = {
        model: clip_negative(col(column)) if floor else col(column)
        for model, column in models.items()
    }
    report_rows = [
        {"listed": i, "model": model, "r2": r2(col(target), predictions[model])}
        for i, model in enumerate(models)
    ]
    ranked_df = top_rows(
        aggregate_report_rows(df.groupBy(), report_rows),
        [isnull("r2"), -col("r2"), col("listed")],
        len(models),
    )
    leaderboard_df = ranked_df.select(
        "place", "model", "r2", (col("r2") * 100).alias("score")
    )
    return (
        leaderboard_df
        if external is None
        else leaderboard_df.join(external, "model", "full")
    )


def trial_history(trials_df: DataFrame) -> DataFrame:
    """Add `best_so_far`, `study_best` and `is_best` to the scored trials of each `study`.

    Duplicate trial rows are removed. If several trials tie for the best score, the earliest is marked as best.
    """
    score = col("score")
    scored_df = materialise(trials_df.filter(~is_missing(score)).distinct())
    running_best_df = (
        ordered_groups(scored_df, ["study"], ["trial"])
        .accumulate({"best": running_max(score)})
        .rows
    )
    return running_best_df.select(
        *trials_df.columns,
        greatest("best_before", "score").alias("best_so_far"),
        col("best_total").alias("study_best"),
        ((score == col("best_total")) & ~score.eqNullSafe(col("best_before"))).alias(
            "is_best"
        ),
    )
