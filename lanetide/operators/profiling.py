"""Data profiling: missing values, summary statistics, value counts and aggregates for common charts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    percentile_approx,
    stddev_samp,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from lanetide.functions.numeric import (
    all_finite,
    equal_width_bin,
    is_missing,
    nan_to_null,
)
from lanetide.operators.quantiles import column_quantiles
from lanetide.operators.ranking import with_group_row_number
from lanetide.operators.reshape import aggregate_report_rows, unpivot_columns
from lanetide.runtime import materialise

BINS = 60
PERCENTILES = (10, 25, 50, 75, 90)
# Distinct counts are exact up to 2**SKETCH_BITS, and accurate to about 0.8% above that.
SKETCH_BITS = 14


def null_profile(df: DataFrame, only_gaps: bool = False) -> DataFrame:
    """Return the data type, row count and null or NaN count of each column."""
    profile_df = aggregate_report_rows(
        df.groupBy(),
        [
            {
                "column_name": name,
                "data_type": dtype,
                "row_count": count("*"),
                "missing_count": count_if(
                    is_missing(col(name))
                    if dtype in ("float", "double")
                    else isnull(name)
                ),
            }
            for name, dtype in df.dtypes
        ],
    )
    return profile_df.filter(col("missing_count") > 0) if only_gaps else profile_df


def describe_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count, mean, sample standard deviation, min, max and exact quartiles, ignoring null/NaN."""
    quartiles = column_quantiles(df, columns, (0.25, 0.5, 0.75))

    def build_summary_row(name: str) -> dict:
        value = nan_to_null(col(name).cast("double"))
        return {
            "column_name": name,
            "value_count": count(value),
            "mean_value": avg(value),
            "std_value": stddev_samp(value),
            "min_value": F.min(value),
            **{
                f"p{pct}": lit(q).cast("double")
                for pct, q in zip((25, 50, 75), quartiles[name], strict=True)
            },
            "max_value": F.max(value),
        }

    return aggregate_report_rows(
        df.groupBy(), [build_summary_row(name) for name in columns]
    )


def approximate_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 5000,
) -> DataFrame:
    """Estimate percentiles in one pass, with a relative rank error of at most `1 / accuracy`."""

    def build_percentile_rows(name: str) -> list[dict]:
        value = nan_to_null(col(name).cast("double"))
        estimates = percentile_approx(
            value, [pct / 100 for pct in percentiles], accuracy
        )
        return [
            {
                "column_name": name,
                "pct": pct,
                "value_count": count(value),
                "estimate": estimates[i],
            }
            for i, pct in enumerate(percentiles)
        ]

    return aggregate_report_rows(
        df.groupBy(), [row for name in columns for row in build_percentile_rows(name)]
    )


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the `row_count` of each non-null value per column, with the value cast to string in `category`."""
    values_df = unpivot_columns(
        df,
        {name: col(name).cast("string") for name in columns},
        "column_name",
        "category",
    )
    return (
        values_df.dropna()
        .groupBy("column_name", "category")
        .agg(count("*").alias("row_count"))
    )


def rank_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `count_values` with a one-based rank in `place`: most frequent first, ties broken by code point."""
    counts_df = materialise(count_values(df, columns)).withColumn(
        "_rarity", -col("row_count")
    )
    ranked_df = with_group_row_number(
        counts_df, ["column_name"], ["_rarity", "category"]
    )
    return ranked_df.withColumn("place", col("place") + 1).drop("_rarity")


def describe_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the non-null count, distinct count and most frequent value of each column."""
    names_df = df.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(columns))).alias("column_name")
    )
    most_frequent = F.min(
        when(col("category").isNotNull(), struct(-col("row_count"), "category"))
    )
    return (
        count_values(df, columns)
        .unionByName(names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            coalesce(F.sum("row_count"), lit(0)).alias("value_count"),
            count("category").alias("distinct_count"),
            most_frequent["category"].alias("top_value"),
            F.max("row_count").alias("top_count"),
        )
    )


def mean_profile(
    df: DataFrame, dimensions: Mapping[str, Column], target_col: str
) -> DataFrame:
    """Compute the row count and mean target for every non-null bucket of each dimension, in one pass."""
    buckets_df = unpivot_columns(
        df, dimensions, "dimension", "bucket", keep=[target_col]
    ).dropna(subset="bucket")
    return buckets_df.groupBy("dimension", "bucket").agg(
        count("*").alias("row_count"), avg(target_col).alias(f"mean_{target_col}")
    )


def histogram(df: DataFrame, column: str, bins: int = BINS) -> DataFrame:
    """Count a column's finite values in equal-width bins, including empty bins."""
    values_df = df.select(col(column).cast("double").alias("value")).filter(
        all_finite(["value"])
    )
    low, high = values_df.agg(F.min("value"), F.max("value")).first()
    all_bins_df = df.sparkSession.range(0, 0 if low is None else bins, 1, 1).select(
        col("id").cast("int").alias("bin_no")
    )
    if low == high:
        low = (low or 0.0) - 0.5
        high = (high or 0.0) + 0.5
    bin_no = col("bin_no")
    return (
        values_df.withColumn("bin_no", equal_width_bin(col("value"), low, high, bins))
        .unionByName(all_bins_df, allowMissingColumns=True)
        .groupBy("bin_no")
        .agg(
            (bin_no * (high - low) / bins + low).alias("lower_edge"),
            ((bin_no + 1) * (high - low) / bins + low).alias("upper_edge"),
            count("value").alias("row_count"),
        )
    )


def pair_density(df: DataFrame, x: str, y: str, bins: int = BINS) -> DataFrame:
    """Compute a 2D histogram of the finite (x, y) pairs on a square grid."""
    points_df = df.select(
        col(x).cast("double").alias("x"), col(y).cast("double").alias("y")
    ).filter(all_finite("xy"))
    ranges = points_df.agg(
        *(array(F.min(axis), F.max(axis)).alias(axis) for axis in "xy")
    ).first()
    bin_cols = [
        equal_width_bin(col(axis), *ranges[axis], bins).alias(f"{axis}_bin")
        for axis in "xy"
    ]
    return points_df.groupBy(*bin_cols).agg(count("*").alias("row_count"))


def approximate_coverage(
    df: DataFrame, period_col: str, distinct_keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return row counts and approximate distinct counts per period, plus an overall `all` row.

    Theta sketches are built once per period, then merged for the overall figures.
    """
    sketches_df = df.groupBy(period_col).agg(
        count("*").alias("row_count"),
        *(
            theta_sketch_agg(xxhash64(*columns), SKETCH_BITS).alias(name)
            for name, columns in distinct_keys.items()
        ),
    )
    totals = [
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        *(
            theta_sketch_estimate(theta_union_agg(name, SKETCH_BITS)).alias(name)
            for name in distinct_keys
        ),
    ]
    by_period_df = sketches_df.groupBy(
        col(period_col).cast("string").alias("period")
    ).agg(*totals)
    return by_period_df.unionByName(
        sketches_df.agg(lit("all").alias("period"), *totals)
    )
