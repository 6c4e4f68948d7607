"""Jobs that build, audit and repair submissions from precomputed predictions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from lanetide.functions.numeric import all_finite, clip
from lanetide.models.ridge import RidgeStack
from lanetide.operators.audits import UNIT_RANGE
from lanetide.operators.blending import (
    SIMPLEX_STEPS,
    best_weights,
    blend,
    search_blends,
)
from lanetide.operators.drift import compare_percentiles, ks_drift
from lanetide.operators.panel import TARGET
from lanetide.operators.submissions import (
    FILE,
    audit_alignment,
    audit_ids,
    validate_submissions,
    repair_submissions,
)
from lanetide.runtime import run_in_parallel
from lanetide.sources.outputs import VersionedOutput
from lanetide.sources.schemas import SUBMISSION


def weight_columns(
    models: Mapping[str, str], weights: Sequence[float]
) -> dict[str, Column]:
    return {
        f"weight_{model}": lit(weight)
        for model, weight in zip(models, weights, strict=True)
    }


def with_ensemble_predictions(oof_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Filter to rows whose predictions are all finite, and add the best `blend` and the `ridge` stack prediction."""
    valid_df = oof_df.filter(all_finite(columns))
    weights, ridge = run_in_parallel(
        valid_df.sparkSession,
        [
            lambda: best_weights(search_blends(valid_df, columns, SIMPLEX_STEPS)),
            lambda: RidgeStack(columns, output="ridge").fit(valid_df),
        ],
    )
    return ridge.transform(valid_df).withColumn("blend", blend(columns, weights))


def submit_blend(
    oof_df: DataFrame,
    scored_df: DataFrame,
    models: Mapping[str, str],
    output: VersionedOutput,
) -> DataFrame:
    """Blend `scored_df` with the best out-of-fold weights, clip the result, and write a validated submission.

    Rows with a missing or non-finite prediction from any model are written to `quarantine` instead.
    """
    columns = list(models.values())
    valid_df = scored_df.filter(all_finite(columns))
    weights, _ = run_in_parallel(
        scored_df.sparkSession,
        [
            lambda: best_weights(search_blends(oof_df, columns, SIMPLEX_STEPS)),
            lambda: output.table("quarantine", scored_df.filter(~all_finite(columns))),
        ],
    )
    submission_df = output.submission(
        valid_df.withColumn(TARGET, clip(blend(columns, weights), *UNIT_RANGE)),
        valid_df,
    )
    return submission_df.withColumns(weight_columns(models, weights))


def audit_submissions(
    submissions_df: DataFrame,
    requests: DataFrame,
    labelled_df: DataFrame,
    output: VersionedOutput,
) -> dict[str, DataFrame]:
    """Write all audit reports for submission files: validation checks, ids, row order and drift from the target."""
    return output.tables(
        {
            "checks": lambda: validate_submissions(submissions_df, requests),
            "ids": lambda: audit_ids(submissions_df, requests.count()),
            "alignment": lambda: audit_alignment(submissions_df, requests),
            "drift": lambda: ks_drift(submissions_df, labelled_df, FILE),
            "percentiles": lambda: compare_percentiles(
                submissions_df, labelled_df, FILE
            ),
        }
    )


def resubmit_repaired(
    submissions_df: DataFrame, requests: DataFrame, output: VersionedOutput
) -> DataFrame:
    """Write repaired submission files under `repaired`, and record the errors of unrepairable files in `refused`."""
    repair_result = repair_submissions(submissions_df, requests)
    run_in_parallel(
        submissions_df.sparkSession,
        [
            lambda: output.csv(
                "repaired", repair_result.lines, SUBMISSION, split_by=[FILE]
            ),
            lambda: output.table("refused", repair_result.refused),
        ],
    )
    return repair_result.lines
