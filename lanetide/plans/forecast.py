"""Result types and holdout validation helpers shared by the forecasting jobs."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lanetide.functions.numeric import clip
from lanetide.models.boosting import Forecaster, TrainingSet, TreeSettings
from lanetide.models.inputs import Inputs
from lanetide.models.persistence import save_step
from lanetide.models.validation import FoldModels
from lanetide.operators.audits import audit_predictions, require_no_failure
from lanetide.operators.metrics import mse, r2
from lanetide.operators.panel import TARGET, build_panel, get_train_rows
from lanetide.operators.splits import id_fold
from lanetide.runtime import run_in_parallel, materialise
from lanetide.sources.outputs import VersionedOutput


@dataclass(frozen=True)
class Forecast:
    """Result of a forecasting job: its predictions, plus final models and reports keyed by name."""

    predictions: DataFrame
    models: Mapping[str, Forecaster]
    reports: Mapping[str, DataFrame] = field(default_factory=dict)


@dataclass(frozen=True)
class EnsembleMember:
    """A base model in a blend. Its fold models predict training rows and its final model predicts scoring rows."""

    fold_models: FoldModels
    final: Forecaster


def save_models(models: Mapping[str, Forecaster], output: VersionedOutput) -> None:
    """Save each model under its name in the `models` output."""
    with output.replacing("models") as path:
        run_in_parallel(
            output.spark,
            [
                partial(save_step, output.spark, models[name], f"{path}/{name}")
                for name in models
            ],
        )


def with_first_fold_held_out(df: DataFrame) -> DataFrame:
    """Add a `held_out` flag for rows in fold 0. If there is no `fold` column, folds are assigned by row id."""
    return df.withColumn(
        "held_out", (col("fold") if "fold" in df.columns else id_fold()).eqNullSafe(0)
    )


def fit_on_holdout(
    df: DataFrame,
    inputs: Inputs,
    settings: TreeSettings,
    floor: bool = False,
    stored: bool = False,
) -> Forecast:
    """Fit on the labelled rows that are not `held_out`, and predict all rows of a table or panel.

    Every output row includes the holdout metrics `valid_r2` and `valid_mse`. If `floor` is set, negative predictions
    are clipped to 0 first. Set `stored` to avoid copying input that is already materialised in columnar format.
    """
    is_panel = "side" in df.columns
    model = TrainingSet.prepare(
        get_train_rows(df) if is_panel else df, inputs, stored=stored
    ).fit(settings)
    actual = col(inputs.target)
    predicted = col("prediction")
    columns = [
        *(["side"] if is_panel else []),
        "row_id",
        "held_out",
        actual,
        (clip(predicted) if floor else predicted).alias("prediction"),
    ]
    predictions = materialise(model.transform(df).select(*columns))
    metrics_df = predictions.filter("held_out").agg(
        r2(actual, predicted).alias("valid_r2"),
        mse(actual, predicted).alias("valid_mse"),
    )
    metric_columns = {
        name: lit(value).cast("double")
        for name, value in metrics_df.first().asDict().items()
    }
    return Forecast(
        predictions.withColumns(metric_columns),
        {"model": model},
        {"validation": metrics_df},
    )


def prediction_columns(members: Mapping[str, EnsembleMember]) -> dict[str, str]:
    return {name: f"pred_{name}" for name in members}


def predict_with_members(
    members: Mapping[str, EnsembleMember], score: DataFrame
) -> DataFrame:
    """Return a materialised panel with a `pred_<name>` column per member.

    Training rows get out-of-fold predictions and `score` rows get the final model's. Members that share a
    cross-validation are scored together; the rest are joined on `row_id`. The job fails if any member lacks a
    valid prediction for any row.
    """
    columns = prediction_columns(members)
    models_by_validation = defaultdict(dict)
    for name, member in members.items():
        models_by_validation[member.fold_models.validation][
            columns[name]
        ] = member.fold_models
    oof_dfs = (
        validation.out_of_fold(models)
        for validation, models in models_by_validation.items()
    )
    train = reduce(
        lambda left, right: left.join(right.drop("fold", TARGET), "row_id", "full"),
        oof_dfs,
    )
    for name, member in members.items():
        score = member.final.predict(score, columns[name])
    panel = materialise(build_panel(train, score.select("row_id", *columns.values())))
    require_no_failure(audit_predictions(panel, columns), "the members' predictions")
    return panel
