"""Command-line interface for forecasting, standalone training and scoring, ingestion and audits."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from lanetide.models.tuning import Budget
from lanetide.operators.history import FULL_HISTORY
from lanetide.operators.panel import SCORE, TRAIN
from lanetide.operators.ranking import sort_and_number
from lanetide.operators.series_audit import audit_series
from lanetide.operators.spatial import CITY_CENTRE
from lanetide.operators.splits import with_shuffled_folds
from lanetide.operators.temporal import with_clock_parts
from lanetide.plans import deployment, ensemble, hourly, retraining, single_model
from lanetide.plans.forecast import save_models
from lanetide.plans.handin import audit_submissions
from lanetide.plans.ingestion import ingest_deliveries
from lanetide.plans.outlook import publish_outlook
from lanetide.runtime import materialise_columns
from lanetide.session import build_session
from lanetide.sources import schemas
from lanetide.sources.csv_files import read_input, read_lines
from lanetide.sources.deliveries import read_deliveries, read_submissions
from lanetide.sources.forecast_data import ForecastData
from lanetide.sources.outputs import VersionedOutput

# Maps each job name to its forecast function and the schema of its training files.
JOBS = {
    "ensemble": (ensemble.ensemble_forecast, schemas.OBSERVATIONS),
    "reduced-ensemble": (
        partial(ensemble.ensemble_forecast, recipe=ensemble.REDUCED_ENSEMBLE),
        schemas.OBSERVATIONS,
    ),
    "compact": (single_model.compact_forecast, schemas.OBSERVATIONS),
    "tuned-compact": (single_model.tuned_compact_forecast, schemas.OBSERVATIONS),
    "hourly-calendar": (hourly.calendar_forecast, schemas.HOURLY_COUNTS),
    "hourly-enriched": (hourly.enriched_forecast, schemas.HOURLY_COUNTS),
    "hourly-scaled": (hourly.scaled_forecast, schemas.HOURLY_COUNTS),
    "hourly-blend": (hourly.pair_blend_forecast, schemas.HOURLY_COUNTS),
    "hourly-tuned-blend": (hourly.tuned_pair_blend_forecast, schemas.HOURLY_COUNTS),
}
TREE_OPTIONS = {
    "rounds": int,
    "learning_rate": float,
    "max_depth": int,
    "min_leaf_rows": int,
    "min_gain": float,
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    output = VersionedOutput(
        build_session(),
        arguments.output,
        csv_parts=1 if arguments.single_file else None,
    )
    for name, report in arguments.run(output.spark, arguments, output).items():
        _print_locations(output, name)
        report.orderBy(*report.columns[:2]).show(arguments.show, truncate=60)


def _run_forecast(
    spark: SparkSession, arguments: argparse.Namespace, output: VersionedOutput
) -> Mapping[str, DataFrame]:
    job, schema = JOBS[arguments.job]
    if arguments.job == "compact":
        job = partial(
            job,
            settings=replace(single_model.BASIC_TREES, **_get_tree_options(arguments)),
        )
    elif _get_tree_options(arguments):
        raise SystemExit(f"the job {arguments.job} chooses its own tree settings")
    landmarks = (
        read_input(spark, arguments.landmarks, schemas.LANDMARKS)
        if arguments.landmarks
        else None
    )
    data = ForecastData.from_csv(
        spark,
        schema,
        arguments.train,
        arguments.score,
        landmarks,
        arguments.template,
        tuple(arguments.centre),
        arguments.multiline,
    )
    forecast = job(
        data.with_shuffled_folds() if arguments.shuffle_folds else data,
        output,
        _get_budget(arguments),
    )
    save_models(forecast.models, output)
    _print_locations(output, "submission", "models")
    return forecast.reports


def _run_starter(
    spark: SparkSession, arguments: argparse.Namespace, output: VersionedOutput
) -> Mapping[str, DataFrame]:
    counts = materialise_columns(
        read_input(spark, arguments.train, schemas.HOURLY_COUNTS, arguments.multiline)
    )
    counts = with_shuffled_folds(counts) if arguments.shuffle_folds else counts
    forecast = hourly.fit_starter_model(counts, _get_budget(arguments))
    save_models(forecast.models, output)
    return output.tables(forecast.reports)


def _run_train(
    spark: SparkSession, arguments: argparse.Namespace, output: VersionedOutput
) -> Mapping[str, DataFrame]:
    observations = _read_observations(spark, arguments)
    observations = (
        with_shuffled_folds(observations) if arguments.shuffle_folds else observations
    )
    landmarks = read_input(spark, arguments.landmarks, schemas.LANDMARKS)
    settings = _get_budget(arguments).limit(
        replace(deployment.FULL_TREES, **_get_tree_options(arguments))
    )
    with output.replacing("model") as path:
        deployment.train_and_save(
            observations, landmarks, path, settings, tuple(arguments.centre)
        )
    _print_locations(output, "model")
    return {}


def _score(
    spark: SparkSession, arguments: argparse.Namespace, output: VersionedOutput
) -> Mapping[str, DataFrame]:
    """Score requests with a saved model. For duplicate ids, keep the last line by file name and line number."""
    metadata_columns = {"side": lit(SCORE), "line_id": struct("file_name", "line_no")}
    deployment.score_deliveries(
        read_lines(spark, arguments.score).withColumns(metadata_columns),
        arguments.model,
        output,
    )
    _print_locations(output, "submission", "quarantine")
    return {}


def _run_retrain(
    spark: SparkSession, arguments: argparse.Namespace, output: VersionedOutput
) -> Mapping[str, DataFrame]:
    """Merge deliveries and retrain. For duplicate ids, keep the last line by file name and line number."""
    lines = read_lines(spark, arguments.deliveries).withColumn("side", lit(TRAIN))
    retraining.retrain_and_promote(
        _read_observations(spark, arguments),
        sort_and_number(lines, ["file_name", "line_no"], "line_id"),
        read_input(spark, arguments.landmarks, schemas.LANDMARKS),
        output,
        _get_budget(arguments).limit_patiently(
            replace(retraining.RETRAINED_TREES, **_get_tree_options(arguments))
        ),
        tuple(arguments.centre),
    )
    print(f"model: {retraining.model_in_service(output)}")
    return {
        name: spark.read.parquet(output.current(name))
        for name in ("service", "quarantine")
    }


def _run_outlook(
    spark: SparkSession, arguments: argparse.Namespace, output: VersionedOutput
) -> Mapping[str, DataFrame]:
    settings = _get_budget(arguments).limit(
        replace(single_model.BASIC_TREES, **_get_tree_options(arguments))
    )
    return {
        "outlook": publish_outlook(
            _read_observations(spark, arguments), output, settings
        )
    }


def _run_series_audit(
    spark: SparkSession, arguments: argparse.Namespace, output: VersionedOutput
) -> Mapping[str, DataFrame]:
    return output.tables(
        {
            "series": audit_series(
                with_clock_parts(_read_observations(spark, arguments)),
                FULL_HISTORY.lags,
            )
        }
    )


def _run_ingest(
    spark: SparkSession, arguments: argparse.Namespace, output: VersionedOutput
) -> Mapping[str, DataFrame]:
    return ingest_deliveries(
        read_deliveries(spark, arguments.train, arguments.score), output
    )


def _run_submission_audit(
    spark: SparkSession, arguments: argparse.Namespace, output: VersionedOutput
) -> Mapping[str, DataFrame]:
    observations = read_input(spark, arguments.train, schemas.OBSERVATIONS)
    requests = read_input(spark, arguments.score, schemas.REQUESTS)
    return audit_submissions(
        read_submissions(spark, arguments.submissions), requests, observations, output
    )


def _read_observations(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return materialise_columns(
        read_input(spark, arguments.train, schemas.OBSERVATIONS, arguments.multiline)
    )


def _get_budget(arguments: argparse.Namespace) -> Budget:
    return Budget(arguments.max_rounds, arguments.max_trials)


def _get_tree_options(arguments: argparse.Namespace) -> dict[str, float]:
    return {
        name: value
        for name in TREE_OPTIONS
        if (value := getattr(arguments, name)) is not None
    }


def _print_locations(output: VersionedOutput, *names: str) -> None:
    for name in names:
        print(f"{name}: {output.current(name)}")


def _build_parser() -> argparse.ArgumentParser:
    parent_parsers = (argparse.ArgumentParser(add_help=False) for _ in range(8))
    (
        output_opts,
        train_opts,
        score_opts,
        csv_opts,
        budget_opts,
        fold_opts,
        city_opts,
        tree_opts,
    ) = parent_parsers
    output_opts.add_argument(
        "--output", required=True, help="folder for results and reports"
    )
    output_opts.add_argument(
        "--single-file",
        action="store_true",
        help="write each CSV result as one file; for small data",
    )
    output_opts.add_argument(
        "--show",
        type=int,
        default=10,
        metavar="ROWS",
        help="rows of each report to print",
    )
    train_opts.add_argument(
        "--train", required=True, help="CSV file or folder of labelled rows"
    )
    score_opts.add_argument(
        "--score", required=True, help="CSV file or folder of the rows to forecast"
    )

    budget = Budget.from_environment()
    budget_opts.add_argument(
        "--max-rounds",
        type=int,
        default=budget.rounds,
        help="limit on boosting rounds per model",
    )
    budget_opts.add_argument(
        "--max-trials",
        type=int,
        default=budget.trials,
        help="limit on trials per parameter search",
    )
    fold_opts.add_argument(
        "--shuffle-folds",
        action="store_true",
        help="deal rows into folds at random, not by id",
    )
    csv_opts.add_argument(
        "--multiline",
        action="store_true",
        help="allow line breaks inside quoted fields",
    )
    city_opts.add_argument(
        "--centre",
        type=float,
        nargs=2,
        default=CITY_CENTRE,
        metavar=("LAT", "LON"),
        help="of the city",
    )
    for name, option_type in TREE_OPTIONS.items():
        tree_opts.add_argument(
            f"--{name.replace('_', '-')}",
            type=option_type,
            help="tree setting of a model that is not tuned",
        )

    parser = argparse.ArgumentParser(
        prog="lanetide", description="Forecast demand by place and time."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, parents: list, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[*parents, output_opts], help=help_text
        )
        subparser.set_defaults(run=handler)
        return subparser

    landmarks_help = f"CSV file with the header {schemas.LANDMARKS.header}"
    fit_opts = [train_opts, csv_opts, budget_opts]
    forecast = add_command(
        "forecast",
        _run_forecast,
        [*fit_opts, score_opts, fold_opts, city_opts, tree_opts],
        "train and write a submission",
    )
    forecast.add_argument("job", choices=JOBS)
    forecast.add_argument("--landmarks", help=landmarks_help)
    forecast.add_argument("--template", help="CSV form for an hourly job to fill")

    add_command(
        "starter",
        _run_starter,
        [*fit_opts, fold_opts],
        "learn hourly volume from the calendar and report the error",
    )

    train = add_command(
        "train",
        _run_train,
        [*fit_opts, fold_opts, city_opts, tree_opts],
        "save the 111-input model for later scoring",
    )
    train.add_argument("--landmarks", required=True, help=landmarks_help)

    score = add_command(
        "score", _score, [score_opts], "answer request files from a saved model"
    )
    score.add_argument(
        "--model", required=True, help="the folder that `train` or `retrain` printed"
    )

    retrain = add_command(
        "retrain",
        _run_retrain,
        [*fit_opts, city_opts, tree_opts],
        "merge deliveries and keep the better model",
    )
    retrain.add_argument(
        "--deliveries",
        required=True,
        help="CSV file or folder of late and corrected observations",
    )
    retrain.add_argument("--landmarks", required=True, help=landmarks_help)

    add_command(
        "outlook",
        _run_outlook,
        [*fit_opts, tree_opts],
        "forecast and rank every cell for each quarter hour of tomorrow",
    )

    add_command(
        "audit-series",
        _run_series_audit,
        [train_opts, csv_opts],
        "find gaps, late rows and stuck readings in each cell",
    )

    add_command(
        "ingest",
        _run_ingest,
        [train_opts, score_opts],
        "load deliveries into tables, setting bad lines aside",
    )

    audit = add_command(
        "audit",
        _run_submission_audit,
        [train_opts, score_opts],
        "check handed-in files against the requests",
    )
    audit.add_argument("submissions", help="folder of Index,demand files")
    return parser
