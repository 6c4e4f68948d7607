"""Helpers for the panel: training and scoring rows in one table, distinguished by `side`.

Ids are unique only within a side, so the panel's composite key is `side` and `row_id`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from lanetide.functions.clock import MINUTES_PER_DAY
from lanetide.operators.lookup import support_aggregate
from lanetide.operators.ranking import sort_and_number
from lanetide.operators.splits import id_fold

TRAIN = "train"
SCORE = "score"
TARGET = "demand"
PANEL_KEY = ("side", "row_id")
SERIES_ORDER = ("_moment", "row_id")


def build_panel(train_df: DataFrame, score_df: DataFrame) -> DataFrame:
    """Union the training and scoring rows. Columns missing from one side are filled with null."""
    tagged_dfs = [
        df.select(lit(side).alias("side"), "*")
        for side, df in ((TRAIN, train_df), (SCORE, score_df))
    ]
    return tagged_dfs[0].unionByName(tagged_dfs[1], allowMissingColumns=True)


def is_train() -> Column:
    return col("side") == TRAIN


def get_train_rows(panel: DataFrame) -> DataFrame:
    return panel.filter(is_train()).drop("side")


def get_score_rows(panel: DataFrame) -> DataFrame:
    return panel.filter(~is_train()).drop("side")


def split_panel(
    panel: DataFrame, target_col: str = TARGET
) -> tuple[DataFrame, DataFrame]:
    """Split the panel into training and scoring rows, dropping the target from the scoring rows.

    Without a `side` column, rows with a non-null target are treated as training rows.
    """
    is_labelled = is_train() if "side" in panel.columns else col(target_col).isNotNull()
    return panel.filter(is_labelled).drop("side"), panel.filter(~is_labelled).drop(
        "side", target_col
    )


def with_id_folds(panel: DataFrame) -> DataFrame:
    """Add an id-based `fold` column, null for scoring rows, unless the panel already has one."""
    return (
        panel
        if "fold" in panel.columns
        else panel.withColumn("fold", when(is_train(), id_fold()))
    )


def count_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the rows for each distinct combination of `keys`."""
    return df.groupBy(*keys).agg(support_aggregate())


def with_series_order(panel: DataFrame) -> DataFrame:
    """Add the sort key `_moment`, which orders by day, then time of day (unparseable times last), then side.

    At equal times a training row sorts before a scoring row, so the scoring row can use its measurement.
    """
    minute = col("day").cast("long") * (MINUTES_PER_DAY + 1) + coalesce(
        "time_of_day_min", lit(MINUTES_PER_DAY)
    )
    return panel.withColumn("_moment", minute * 2 + (~is_train()).cast("int"))


def with_sequence_number(panel: DataFrame) -> DataFrame:
    """Sort by geohash cell, then series order, and add the zero-based row number `seq_no`."""
    return sort_and_number(
        with_series_order(panel), ["geohash", *SERIES_ORDER], "seq_no"
    ).drop("_moment")
