"""Distribution drift checks between predictions and the training target.

Both reports accept predictions from multiple sources, identified by a `key` column such as a file
or model name. Non-finite predictions are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, sqrt, try_divide, when

from lanetide.functions.numeric import is_finite, kolmogorov_tail
from lanetide.operators.audits import WARN, status
from lanetide.operators.ordering import ordered_groups, running_sum
from lanetide.operators.panel import TARGET
from lanetide.operators.profiling import PERCENTILES
from lanetide.operators.quantiles import column_quantiles, ranked_quantile
from lanetide.operators.reshape import aggregate_report_rows
from lanetide.runtime import run_in_parallel, materialise

SIGNIFICANCE = 0.01


def ks_drift(
    predictions_df: DataFrame, labelled_df: DataFrame, key: str, value_col: str = TARGET
) -> DataFrame:
    """Compute each source's exact two-sample Kolmogorov-Smirnov statistic and its asymptotic p-value.

    A source's empirical CDF is constant between its own values, so the maximum distance occurs at or just below
    one of them. All source values are sorted together with the target values, once before and once after any equal
    target values. This gives the target CDF at both points without replicating the target for each source.
    """
    cumulative_df, target_counts_df = run_in_parallel(
        predictions_df.sparkSession,
        [
            lambda: materialise(_cumulative_counts(predictions_df, key, value_col)),
            lambda: _value_counts(labelled_df, [], value_col),
        ],
    )
    cdf_bounds_sql = (
        "stack(2, -1, rows_before, 1, rows_before + rows) AS (tie, reached)"
    )
    eval_points_df = cumulative_df.selectExpr(
        f"`{key}`", "value", "rows_total", cdf_bounds_sql, "0 AS axis"
    )
    target_df = target_counts_df.selectExpr("value", "rows", "0 AS tie", "0 AS axis")
    merged = ordered_groups(
        eval_points_df.unionByName(target_df, allowMissingColumns=True),
        ["axis"],
        ["value", "tie", key],
    )
    cdf_distance = F.abs(
        try_divide("reached", "rows_total")
        - try_divide("target_before", "target_total")
    )
    m = col("value_count").cast("double")
    n = col("target_count")
    return (
        merged.accumulate({"target": running_sum(col("rows"))})
        .rows.filter("tie != 0")
        .groupBy(key)
        .agg(
            F.max("rows_total").alias("value_count"),
            F.max("target_total").alias("target_count"),
            F.max(cdf_distance).alias("statistic"),
        )
        .withColumn("_z", col("statistic") * sqrt(try_divide(m * n, m + n)))
        .withColumn("p_value", kolmogorov_tail(col("_z")))
        .withColumn("status", status(col("p_value") >= SIGNIFICANCE, WARN))
        .drop("_z")
    )


def compare_percentiles(
    predictions_df: DataFrame,
    labelled_df: DataFrame,
    key: str,
    value_col: str = TARGET,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Return each source's exact percentiles alongside those of the target."""
    cumulative_df, target_quantiles = run_in_parallel(
        predictions_df.sparkSession,
        [
            lambda: _cumulative_counts(predictions_df, key, value_col),
            lambda: column_quantiles(
                labelled_df, [value_col], [pct / 100 for pct in percentiles]
            )[value_col],
        ],
    )
    report_rows = [
        {
            "pct": pct,
            "target_value": lit(target_value).cast("double"),
            "predicted_value": expr(
                ranked_quantile(
                    "value", "rows_before", "rows_total", pct / 100, copies="rows"
                )
            ),
        }
        for pct, target_value in zip(percentiles, target_quantiles, strict=True)
    ]
    return aggregate_report_rows(cumulative_df.groupBy(key), report_rows)


def _value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count `rows` per finite `value`. Non-finite values become null with a count of 0, so their source is retained."""
    finite = when(is_finite(col(value_col)), col(value_col).cast("double"))
    return materialise(
        df.groupBy(*keys, finite.alias("value")).agg(count(finite).alias("rows"))
    )


def _cumulative_counts(
    predictions_df: DataFrame, key: str, value_col: str
) -> DataFrame:
    counts_df = _value_counts(predictions_df, [key], value_col)
    return (
        ordered_groups(counts_df, [key], ["value"])
        .accumulate({"rows": running_sum(col("rows"))})
        .rows
    )
