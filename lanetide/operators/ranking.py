"""Row numbering and ranking without moving a whole table or large group into a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    sort_array,
    struct,
)

from lanetide.functions.numeric import constant_array
from lanetide.operators.ordering import ordered_groups, running_sum
from lanetide.runtime import materialise

# `monotonically_increasing_id` stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def with_group_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str = "place",
) -> DataFrame:
    """Add consecutive zero-based row numbers within each group. `order_by` must be unique within a group."""
    numbered_df = (
        ordered_groups(df, keys, order_by)
        .accumulate({output_col: running_sum(lit(1))})
        .rows
    )
    return numbered_df.drop(f"{output_col}_total").withColumnRenamed(
        f"{output_col}_before", output_col
    )


def sort_and_number(
    df: DataFrame, order_by: Sequence[str], output_col: str = "place"
) -> DataFrame:
    """Sort and materialise `df`, and add consecutive zero-based row numbers. The order is preserved on write.

    Rows are counted within the range partitions of a distributed sort, and only the partition sizes are collected.
    """
    sorted_df = materialise(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_OFFSET_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    return sorted_df.withColumn(
        output_col,
        constant_array(offsets, "bigint")[partition_id]
        + col(output_col) % 2**_ROW_OFFSET_BITS,
    )


def top_rows(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the first `n` rows sorted ascending by `order_by`, with a one-based rank in `place`."""
    entry = struct(
        *(expr.alias(f"by_{i}") for i, expr in enumerate(order_by)),
        struct(*df.columns).alias("row"),
    )
    ranking_df = (
        df.orderBy(*order_by)
        .limit(n)
        .agg(sort_array(collect_list(entry)).alias("ranking"))
    )
    return ranking_df.select(posexplode("ranking")).select(
        (col("pos") + 1).alias("place"), "col.row.*"
    )
