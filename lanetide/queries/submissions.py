"""Queries that write submissions and audit externally submitted files.

Queries that write files accept an `output`, which defaults to a new directory in the cluster's shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanetide.operators import audits, drift, submissions
from lanetide.plans.baselines import forecast_by_hourly_means
from lanetide.plans.handin import resubmit_repaired, submit_blend
from lanetide.sources.outputs import VersionedOutput
from lanetide.sources.tables import MEMBERS, read_table, read_tables


def blend_submission(
    spark: SparkSession, data_dir: str, output: VersionedOutput | None = None
) -> DataFrame:
    """Select weights on out-of-fold predictions, blend the three models, clip, and write one validated file."""
    return submit_blend(
        *read_tables(spark, data_dir, "member_oof", "member_scores"),
        MEMBERS,
        output or VersionedOutput.scratch(spark),
    )


def per_model_sink(
    spark: SparkSession, data_dir: str, output: VersionedOutput | None = None
) -> DataFrame:
    """Write one clipped fallback submission per model, and read them back."""
    return (output or VersionedOutput.scratch(spark)).model_submissions(
        read_table(spark, data_dir, "member_scores"), MEMBERS
    )


def submission_repair(
    spark: SparkSession, data_dir: str, output: VersionedOutput | None = None
) -> DataFrame:
    """Sort and clip the submission files, and rewrite those that then pass validation."""
    return resubmit_repaired(
        *read_tables(spark, data_dir, "submission_lines", "member_scores"),
        output or VersionedOutput.scratch(spark),
    )


def template_mean_forecast(
    spark: SparkSession, data_dir: str, output: VersionedOutput | None = None
) -> DataFrame:
    """Fill the hourly template with cell-hour means, and write it as a validated file."""
    counts, requests, template = read_tables(
        spark, data_dir, "hourly_counts", "hourly_requests", "hourly_template"
    )
    return (output or VersionedOutput.scratch(spark)).filled_template(
        template, forecast_by_hourly_means(counts, requests)
    )


def prediction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's missing, infinite and out-of-range predictions, and summarise the finite values."""
    return audits.audit_predictions(
        read_table(spark, data_dir, "member_scores"), MEMBERS
    )


def alignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag submission files that are not in ID order, which would misalign predictions with requests."""
    return submissions.audit_alignment(
        *read_tables(spark, data_dir, "submission_lines", "member_scores")
    )


def id_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing and unexpected IDs in each submission file."""
    lines, requests = read_tables(spark, data_dir, "submission_lines", "member_scores")
    return submissions.audit_ids(lines, requests.count())


def output_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each submission's row count and ID sequence, and check that its values are finite and in range."""
    return submissions.validate_submissions(
        *read_tables(spark, data_dir, "submission_lines", "member_scores")
    )


def ks_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Kolmogorov-Smirnov test for drift between each submission's values and the training demand."""
    return drift.ks_drift(
        *read_tables(spark, data_dir, "submission_lines", "member_oof"),
        submissions.FILE,
    )


def percentile_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each submission's percentiles with those of the training demand."""
    return drift.compare_percentiles(
        *read_tables(spark, data_dir, "submission_lines", "member_oof"),
        submissions.FILE,
    )
