"""Data quality checks for model inputs and predictions. Results are returned as rows with a `status`."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    isnan,
    isnull,
    lit,
    posexplode,
    stddev_pop,
    when,
)

from lanetide.errors import DataCheckError
from lanetide.functions.numeric import is_finite, is_infinite, is_missing
from lanetide.operators.cleaning import numeric_columns
from lanetide.operators.panel import SCORE, TARGET, TRAIN, is_train
from lanetide.operators.reshape import (
    aggregate_report_rows,
    without_whole_stage_codegen,
)
from lanetide.runtime import small_table

PASS, WARN, FAIL = "PASS", "WARN", "FAIL"
UNIT_RANGE = (0.0, 1.0)


def status(passed: Column, otherwise: str = FAIL) -> Column:
    return when(passed, PASS).otherwise(otherwise)


def require_no_failure(
    audit_df: DataFrame, subject: str, max_examples: int = 10
) -> None:
    """Raise `DataCheckError` if any audit row failed, listing up to `max_examples` failures."""
    if (
        failed_rows := audit_df.filter(col("status") == FAIL)
        .drop("status")
        .take(max_examples)
    ):
        raise DataCheckError(
            f"{subject} failed its checks: {[row.asDict() for row in failed_rows]}"
        )


def require_numeric_inputs(dfs: Sequence[DataFrame], features: Sequence[str]) -> None:
    """Raise `DataCheckError` if a feature column is missing or non-numeric in any of the DataFrames."""
    for df in dfs:
        if invalid_features := sorted(set(features) - set(numeric_columns(df))):
            raise DataCheckError(
                f"inputs that are absent or not numeric: {invalid_features}"
            )


def audit_features(
    panel: DataFrame,
    features: Sequence[str],
    target: str = TARGET,
    target_range: tuple[float, float] = UNIT_RANGE,
) -> DataFrame:
    """Count missing and infinite values in each training and scoring feature, and in the training target.

    A missing value in a training feature is only a warning. Infinite values, missing values in a scoring
    feature, and missing or out-of-range targets are failures.
    """
    require_numeric_inputs([panel], features)
    names = [target, *features]
    value = col("value")
    is_target = col("position") == 0
    inputs = array(*features).cast("array<double>").alias("_inputs")
    df = panel.select(
        "side",
        expr(without_whole_stage_codegen(f"double(`{target}`)")).alias("_target"),
        inputs,
    )
    # array_contains returns null if there is no match and the array contains a null.
    # For rows whose features are all finite, only the target is exploded.
    non_finite_sql = " OR ".join(
        f"array_contains(_inputs, double('{literal}'))"
        for literal in ("nan", "inf", "-inf")
    )
    inputs_to_check = expr(f"if(coalesce({non_finite_sql}, true), _inputs, array())")
    values_df = df.select(
        "side",
        posexplode(concat(array("_target"), inputs_to_check)).alias(
            "position", "value"
        ),
    )
    counts_df = values_df.groupBy("side", "position").agg(
        F.count("*").alias("row_count"),
        count_if(is_missing(value)).alias("missing_count"),
        count_if(is_infinite(value)).alias("infinite_count"),
        count_if(is_target & ~value.between(*target_range)).alias("stray_count"),
    )
    audit_keys = [
        (side, i, name) for side in (TRAIN, SCORE) for i, name in enumerate(names)
    ]
    has_missing = col("missing_count") > 0
    failed = (col("infinite_count") + col("stray_count") > 0) | (
        has_missing & (is_target | ~is_train())
    )
    return (
        small_table(
            panel.sparkSession, audit_keys, "side string, position int, feature string"
        )
        .join(counts_df, ["side", "position"], "left")
        .fillna(0)
        .withColumn("row_count", F.max("row_count").over(Window.partitionBy("side")))
        .filter(is_train() | ~is_target)
        .withColumn("status", when(failed, FAIL).otherwise(status(~has_missing, WARN)))
        .drop("position", "stray_count")
    )


def audit_predictions(df: DataFrame, models: Mapping[str, str]) -> DataFrame:
    """Count each model's missing, infinite and out-of-range predictions, and summarise the finite ones."""

    def build_metrics(model: str, prediction: Column) -> dict:
        finite = when(is_finite(prediction), prediction)
        return {
            "model": model,
            "row_count": F.count("*"),
            "missing_count": count_if(is_missing(prediction)),
            "infinite_count": count_if(is_infinite(prediction)),
            "negative_count": count_if(finite < 0),
            "above_one_count": count_if(finite > 1),
            "zero_count": count_if(finite == 0),
            "min_value": F.min(finite),
            "max_value": F.max(finite),
            "mean_value": avg(finite),
            "std_value": stddev_pop(finite),
        }

    report_df = aggregate_report_rows(
        df.groupBy(),
        [build_metrics(model, col(column)) for model, column in models.items()],
    )
    return report_df.withColumn(
        "status", status(col("missing_count") + col("infinite_count") == 0)
    )


def value_violations(
    value: Column, bounds: tuple[float, float] = UNIT_RANGE
) -> dict[str, Column]:
    """Return the conditions that make a value invalid for submission. Infinity is also out of bounds; NaN is not."""
    low, high = bounds
    return {
        "missing": is_missing(value),
        "infinite": is_infinite(value),
        "negative": value < low,
        "above_one": (value > high) & ~isnan(value),
    }


def summarise_violations(
    df: DataFrame, keys: Sequence[str], violations: Mapping[str, Column]
) -> DataFrame:
    """Return one row per group and check, given aggregates that count each check's violations."""
    checks = [
        {"check_name": name, "violations": coalesce(count, lit(0))}
        for name, count in violations.items()
    ]
    return aggregate_report_rows(df.groupBy(*keys), checks).withColumn(
        "status", status(col("violations") == 0)
    )


def audit_coverage(
    df: DataFrame,
    expected_df: DataFrame,
    keys: Sequence[str],
    violations: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Check `df` against `expected_df` for missing, duplicate and unexpected keys, and count its `violations`."""
    indicators = {"_found": lit(1)} | {
        name: condition.cast("int") for name, condition in (violations or {}).items()
    }
    key_counts_df = (
        df.select(
            *keys, *(indicator.alias(name) for name, indicator in indicators.items())
        )
        .unionByName(
            expected_df.select(*keys, lit(1).alias("_expected")),
            allowMissingColumns=True,
        )
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in (*indicators, "_expected")))
    )
    id_checks = {
        "absent_id": count_if(isnull("_found")),
        "repeated_id": count_if(col("_found") > 1),
        "unknown_id": count_if(isnull("_expected")),
    }
    return summarise_violations(
        key_counts_df, [], id_checks | {name: F.sum(name) for name in violations or {}}
    )
