"""Forecasts of hourly vehicle counts, from a five-feature baseline to a tuned blend of two models.

Jobs that take `ForecastData` write their submission by filling in its template.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from lanetide.functions.numeric import clip
from lanetide.models.boosting import TreeSettings
from lanetide.models.explain import Explainer
from lanetide.models.inputs import Inputs
from lanetide.models.tuning import (
    UNLIMITED,
    Budget,
    IntUniform,
    LogUniform,
    Study,
    TuningResult,
    tune,
)
from lanetide.models.validation import CrossValidation, FoldModels
from lanetide.operators.blending import PAIR_STEPS, best_weights, blend, search_blends
from lanetide.operators.encoding import (
    LabelEncoder,
    build_encoding_groupings,
    ordered_target_encoding,
)
from lanetide.operators.metrics import fold_report, leaderboard, trial_history
from lanetide.operators.panel import (
    SCORE,
    TARGET,
    TRAIN,
    is_train,
    get_score_rows,
    get_train_rows,
)
from lanetide.operators.reshape import union_labelled
from lanetide.operators.statistics import GroupStatistics
from lanetide.operators.temporal import with_calendar_features
from lanetide.plans.features import HOURLY_FEATURES, hourly_features
from lanetide.plans.forecast import (
    Forecast,
    EnsembleMember,
    fit_on_holdout,
    predict_with_members,
    with_first_fold_held_out,
)
from lanetide.runtime import run_in_parallel, materialise, materialise_columns
from lanetide.sources.forecast_data import ForecastData
from lanetide.sources.outputs import VersionedOutput

TOP_INPUTS = 20

_TIME_AND_FREQUENCY = (
    *(
        "geohash_freq",
        "hour",
        "minute",
        "dayofweek",
        "hour_sin",
        "hour_cos",
        "dow_sin",
        "dow_cos",
    ),
    *("is_weekend", "is_morning_rush", "is_evening_rush", "time_bucket"),
)
_NOT_IN_ENRICHED = (
    "minute",
    "minute_sin",
    "minute_cos",
    "time_bucket",
    "geohash_freq",
    "geohash_target_enc",
)

# Input columns for each model.
STARTER_INPUTS = Inputs(("temperature", "hour", "dayofweek", "month", "is_weekend"))
CALENDAR_INPUTS = Inputs(("geohash_encoded", "hour", "day", "dayofweek", "is_weekend"))
ENRICHED_INPUTS = Inputs(
    [name for name in HOURLY_FEATURES if name not in _NOT_IN_ENRICHED], missing=0.0
)
CATEGORY_INPUTS = Inputs(_TIME_AND_FREQUENCY, categories=("geohash",))
SCALED_INPUTS = Inputs(HOURLY_FEATURES, standardise=True)

# Hyperparameters for each model, and the search space for the categorical model.
STARTER_TREES = TreeSettings(rounds=100, learning_rate=0.3, max_depth=6)
# Adjacent label codes do not imply similar cells, so many bins are needed to separate them.
CALENDAR_TREES = TreeSettings(
    rounds=300, learning_rate=0.1, max_depth=6, max_bins=254, patience=20
)
ENRICHED_TREES = TreeSettings(rounds=500, learning_rate=0.05, max_depth=8, patience=30)
CATEGORY_TREES = TreeSettings(rounds=400, learning_rate=0.05, max_depth=7, max_bins=64)
# Patience equals the number of rounds, so training never stops early but still keeps the best round.
SCALED_TREES = TreeSettings(
    rounds=1000,
    learning_rate=0.03,
    max_depth=6,
    row_fraction=0.8,
    column_fraction=0.8,
    patience=1000,
)
CATEGORY_STUDY = Study(
    "category",
    trials=50,
    space={
        "rounds": IntUniform(300, 1000),
        "learning_rate": LogUniform(0.005, 0.15),
        "max_depth": IntUniform(4, 10),
        "min_leaf_rows": IntUniform(1, 50),
    },
    base=replace(CATEGORY_TREES, patience=40),
)


def fit_starter_model(counts: DataFrame, budget: Budget = UNLIMITED) -> Forecast:
    """Fit a baseline volume model on calendar features and temperature only, and report the error on a 20% holdout."""
    return fit_on_holdout(
        with_first_fold_held_out(with_calendar_features(counts)),
        STARTER_INPUTS,
        budget.limit(STARTER_TREES),
    )


def compare_cell_encodings(counts: DataFrame, budget: Budget = UNLIMITED) -> DataFrame:
    """Return predictions and holdout R-squared for each cell encoding `method`.

    `label` uses the cell's sorted rank, `ordered` the target mean of its preceding rows in a random permutation,
    and `native` the cell as a nominal feature alongside its out-of-fold mean. No method uses holdout targets.
    """
    df = with_first_fold_held_out(with_calendar_features(counts))
    frequency_model = GroupStatistics(
        build_encoding_groupings(["geohash"], "peak_freq")
    ).fit(counts)
    frequency_df = frequency_model.transform(df).withColumnRenamed(
        "geohash_peak_freq", "geohash_freq"
    )

    def fit_label_encoded() -> Forecast:
        encoded_df = LabelEncoder("geohash").fit(counts).transform(df)
        return fit_on_holdout(
            encoded_df,
            CALENDAR_INPUTS,
            budget.limit(replace(CALENDAR_TREES, patience=None)),
        )

    def fit_target_encoded() -> Forecast:
        panel = df.withColumn("side", when(col("held_out"), SCORE).otherwise(TRAIN))
        features_df = frequency_df.select(
            "row_id", "held_out", TARGET, *_TIME_AND_FREQUENCY
        )
        encoded_df = materialise_columns(
            features_df.join(
                ordered_target_encoding(panel, ["geohash"]).drop("side"), "row_id"
            )
        )
        inputs = Inputs(("geohash_enc", *_TIME_AND_FREQUENCY))
        return fit_on_holdout(
            encoded_df, inputs, budget.limit(CATEGORY_TREES), stored=True
        )

    def fit_native_categorical() -> Forecast:
        inputs = replace(
            CATEGORY_INPUTS, nominal=("geohash",), nominal_bins=CATEGORY_TREES.max_bins
        )
        return fit_on_holdout(
            frequency_df, inputs, budget.limit(replace(CATEGORY_TREES, max_depth=6))
        )

    methods = {
        "label": fit_label_encoded,
        "ordered": fit_target_encoded,
        "native": fit_native_categorical,
    }
    predictions = [
        forecast.predictions
        for forecast in run_in_parallel(counts.sparkSession, methods.values())
    ]
    return union_labelled("method", dict(zip(methods, predictions, strict=True)))


def calendar_forecast(
    data: ForecastData, output: VersionedOutput, budget: Budget = UNLIMITED
) -> Forecast:
    """Forecast from the label-encoded cell and calendar features, validating on a 20% holdout."""
    panel = (
        LabelEncoder("geohash")
        .fit(data.panel)
        .transform(with_calendar_features(data.panel))
    )
    forecast = fit_on_holdout(
        with_first_fold_held_out(panel),
        CALENDAR_INPUTS,
        budget.limit(CALENDAR_TREES),
        floor=True,
    )
    return _write_forecast_outputs(forecast, data, output)


def enriched_forecast(
    data: ForecastData, output: VersionedOutput, budget: Budget = UNLIMITED
) -> Forecast:
    """Forecast from 34 spatial, weather, road and history features, validating on a 20% holdout."""
    panel = with_first_fold_held_out(_materialise_features(data))
    forecast = fit_on_holdout(
        panel, ENRICHED_INPUTS, budget.limit(ENRICHED_TREES), floor=True, stored=True
    )
    importances = Explainer(data.spark, forecast.models["model"]).importances(
        TOP_INPUTS
    )
    return _write_forecast_outputs(
        replace(forecast, reports={**forecast.reports, "importances": importances}),
        data,
        output,
    )


def scaled_forecast(
    data: ForecastData, output: VersionedOutput, budget: Budget = UNLIMITED
) -> Forecast:
    """Cross-validate imputation, scaling and boosting together on all 40 features, then refit on all training rows."""
    panel = _materialise_features(data)
    member = _fit_numeric_member(get_train_rows(panel), budget)
    predictions = predict_with_members({"model": member}, get_score_rows(panel))
    predictions = predictions.withColumn(
        "prediction",
        when(is_train(), col("pred_model")).otherwise(clip(col("pred_model"))),
    )
    reports = {
        "fold_report": fold_report(
            get_train_rows(predictions), {"model": "prediction"}
        ),
        "importances": Explainer(data.spark, member.final).importances(TOP_INPUTS),
    }
    return _write_forecast_outputs(
        Forecast(predictions.drop("pred_model"), {"model": member.final}, reports),
        data,
        output,
    )


def pair_blend_forecast(
    data: ForecastData, output: VersionedOutput, budget: Budget = UNLIMITED
) -> Forecast:
    """Blend model `a`, which treats the cell as categorical, with model `b`, which uses all 40 numeric features."""
    panel = _materialise_features(data)
    train = get_train_rows(panel)

    def fit_categorical_member() -> EnsembleMember:
        validation = CrossValidation.prepare(train, CATEGORY_INPUTS)
        settings = budget.limit(CATEGORY_TREES)
        fit_tasks = [
            partial(validation.fit, settings),
            partial(validation.whole.fit, settings),
        ]
        return EnsembleMember(*run_in_parallel(data.spark, fit_tasks))

    member_a, member_b = run_in_parallel(
        data.spark,
        [fit_categorical_member, partial(_fit_numeric_member, train, budget)],
    )
    return _write_forecast_outputs(
        _blend_pair({"a": member_a, "b": member_b}, get_score_rows(panel)), data, output
    )


def tuned_pair_blend_forecast(
    data: ForecastData, output: VersionedOutput, budget: Budget = UNLIMITED
) -> Forecast:
    """Like `pair_blend_forecast`, but with model `a` tuned. The leaderboard compares tuned and untuned results."""
    panel = _materialise_features(data)
    train = get_train_rows(panel)

    def fit_categorical_models() -> tuple[TuningResult, FoldModels, EnsembleMember]:
        validation = CrossValidation.prepare(train, CATEGORY_INPUTS)
        run_search = partial(
            tune,
            validation,
            budget.limit_study(CATEGORY_STUDY),
            output.folder("trials"),
        )
        tuned, untuned = run_in_parallel(
            data.spark,
            [run_search, lambda: validation.fit(budget.limit(CATEGORY_TREES))],
        )
        return (
            tuned,
            untuned,
            EnsembleMember(tuned.fold_models, validation.whole.fit(tuned.settings)),
        )

    (tuned, untuned, member_a), member_b = run_in_parallel(
        data.spark,
        [fit_categorical_models, partial(_fit_numeric_member, train, budget)],
    )
    forecast = _blend_pair({"a": member_a, "b": member_b}, get_score_rows(panel))
    reports = {
        **forecast.reports,
        "leaderboard": _compare_with_untuned(
            get_train_rows(forecast.predictions), untuned
        ),
        "trial_history": trial_history(tuned.trials.drop("is_best")),
    }
    best_params = {
        "learning_rate": lit(tuned.settings.learning_rate),
        "max_depth": lit(tuned.settings.max_depth),
    }
    return _write_forecast_outputs(
        Forecast(
            forecast.predictions.withColumns(best_params), forecast.models, reports
        ),
        data,
        output,
    )


def _materialise_features(data: ForecastData) -> DataFrame:
    return materialise_columns(hourly_features(data.panel, data.landmarks, data.centre))


def _fit_numeric_member(train: DataFrame, budget: Budget) -> EnsembleMember:
    """Fit the scaled 40-feature model on materialised rows. The final fit uses the last fold's best round count."""
    validation = CrossValidation.prepare(train, SCALED_INPUTS, stored=True)
    settings = budget.limit(SCALED_TREES)
    fold_models = validation.fit(settings)
    return EnsembleMember(
        fold_models,
        validation.whole.fit(replace(settings, rounds=fold_models.best_rounds[-1])),
    )


def _blend_pair(members: Mapping[str, EnsembleMember], score: DataFrame) -> Forecast:
    """Blend `a` and `b` using the weight `alpha` with the best out-of-fold score."""
    columns = ["pred_a", "pred_b"]
    predictions = predict_with_members(members, score)
    blend_curve = materialise(
        search_blends(get_train_rows(predictions), columns, PAIR_STEPS)
    )
    weights = best_weights(blend_curve)
    blended = blend(columns, weights)
    predictions = predictions.withColumns(
        {"alpha": lit(weights[0]), "blend": blended, "prediction": clip(blended)}
    )
    reports = {
        "blend_curve": blend_curve.select(
            (col("shares")[0] / PAIR_STEPS).alias("alpha"), "r2", "is_best"
        ),
        "leaderboard": leaderboard(
            get_train_rows(predictions),
            {"blend": "blend", "a": "pred_a", "b": "pred_b"},
        ),
    }
    return Forecast(
        predictions, {name: member.final for name, member in members.items()}, reports
    )


def _compare_with_untuned(oof_df: DataFrame, untuned: FoldModels) -> DataFrame:
    """Build a leaderboard of both models, their blend, the untuned model `a`, and its best blend with `b`."""
    df = materialise(
        oof_df.join(untuned.out_of_fold("untuned_a").drop("fold", TARGET), "row_id")
    )
    untuned_columns = ["untuned_a", "pred_b"]
    df = df.withColumn(
        "untuned_blend",
        blend(
            untuned_columns,
            best_weights(search_blends(df, untuned_columns, PAIR_STEPS)),
        ),
    )
    tuned_columns = {"blend": "blend", "a": "pred_a", "b": "pred_b"}
    return leaderboard(
        df, tuned_columns | {name: name for name in ("untuned_blend", "untuned_a")}
    )


def _write_forecast_outputs(
    forecast: Forecast, data: ForecastData, output: VersionedOutput
) -> Forecast:
    """Write the reports and the filled submission template, falling back to the requests if there is no template."""
    template = (
        data.score.select("row_id", "geohash", "ts")
        if data.template is None
        else data.template
    )
    scored_df = get_score_rows(forecast.predictions).select(
        "row_id", col("prediction").alias(TARGET)
    )
    reports, _ = run_in_parallel(
        data.spark,
        [
            lambda: output.tables(forecast.reports),
            lambda: output.filled_template(template, scored_df),
        ],
    )
    return replace(forecast, reports=reports)
