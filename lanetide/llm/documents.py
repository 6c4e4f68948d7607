"""Helpers for identifying documents and joining operator results back to them."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, shiftrightunsigned, xxhash64

from lanetide.llm.expressions import text_or_empty

IDENTITY_COLUMNS = ("doc_key", "text_tag")


def identity_columns() -> dict[str, Column]:
    """Build the `IDENTITY_COLUMNS`: a 12-byte composite key that distinguishes texts even with duplicate or null IDs.

    The key sorts documents by ID. A document with a null ID gets a surrogate key above 2^62.
    """
    surrogate_key = shiftrightunsigned(xxhash64(text_or_empty()), 2) + 2**62
    return dict(
        zip(
            IDENTITY_COLUMNS,
            (
                coalesce(col("doc_id").cast("long"), surrogate_key),
                F.hash(text_or_empty()),
            ),
            strict=True,
        )
    )


def project(docs: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    return docs.select(*(column.alias(name) for name, column in columns.items()))


def annotate(
    docs: DataFrame,
    inputs: Mapping[str, Column],
    transform_fn: Callable[[DataFrame], DataFrame],
    outputs: Mapping[str, Column],
) -> DataFrame:
    """Add `outputs` to `docs`, replacing any existing columns with the same names.

    `transform_fn` receives the `inputs` and adds the intermediate columns that the outputs depend on. The columns of
    `docs` pass through under temporary aliases to avoid name collisions with those of the transformation.
    """
    aliases = [f"_carried{i}" for i in range(len(docs.columns))]
    transformed_df = transform_fn(
        docs.select("*", *inputs.values()).toDF(*aliases, *inputs)
    )
    passthrough = {
        alias: name
        for alias, name in zip(aliases, docs.columns, strict=True)
        if name.lower() not in outputs
    }
    return transformed_df.select(*passthrough, *outputs.values()).toDF(
        *passthrough.values(), *outputs
    )


def skew_join(
    skewed_df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join on a key that may be heavily skewed in `skewed_df`.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a shuffle. The
    redundant second join key forces that shuffle even if `lookup_df` was just grouped by `join_key`.
    """
    left, right = (
        df.withColumn("_rehashed", F.hash(join_key) % 2)
        for df in (skewed_df, lookup_df)
    )
    return left.join(right, [join_key, "_rehashed"], how).drop("_rehashed")
