"""Helpers for adding many columns at once and unpivoting them so they can be processed in a single pass."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import array, inline, lit, struct


def with_sql_columns(frame: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Like `withColumns`, but for SQL strings, which take one JVM call per column regardless of expression size."""
    names = dict.fromkeys([*frame.columns, *columns])
    return frame.selectExpr(
        *(
            f"{columns[name]} AS `{name}`" if name in columns else f"`{name}`"
            for name in names
        )
    )


def without_whole_stage_codegen(expr: str) -> str:
    """Wrap a SQL expression in an identity lambda to exclude its projection from whole-stage codegen.

    Spark then generates small methods. Otherwise a wide projection is fused with adjacent operators into one
    method that is too large for the JVM to compile.
    """
    return f"transform(array({expr}), same -> same)[0]"


def record(fields: Mapping[str, Any]) -> Column:
    """Build a struct with the given field names. Plain Python values become literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def unpivot_columns(
    frame: DataFrame,
    columns: Mapping[str, Column],
    key_col: str,
    value_col: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per input row and entry of `columns`, with the entry's key in `key_col`."""
    return frame.select(
        *keep,
        inline(
            array(
                *(
                    record({key_col: key, value_col: column})
                    for key, column in columns.items()
                )
            )
        ),
    )


def aggregate_report_rows(
    grouped: GroupedData, row_specs: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Compute several report rows per group in one aggregation. Each spec maps names to aggregates or constants."""
    return (
        grouped.agg(array(*map(record, row_specs)).alias("_rows"))
        .select("*", inline("_rows"))
        .drop("_rows")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same schema, adding each one's key as a new first column `label_col`."""
    return union_all(
        frame.select(lit(label).alias(label_col), "*") for label, frame in dfs.items()
    )
