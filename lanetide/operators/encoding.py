"""Categorical encoders for columns of any cardinality."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    expr,
    isnotnull,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from lanetide.functions.numeric import sql_double
from lanetide.operators.base import FittedStep, Step
from lanetide.operators.groupings import MEASURES, SMOOTHING, Grouping
from lanetide.operators.lookup import SUPPORT, Lookup
from lanetide.operators.panel import (
    PANEL_KEY,
    SCORE,
    TARGET,
    TRAIN,
    count_by_keys,
    is_train,
)
from lanetide.operators.ranking import sort_and_number
from lanetide.operators.splits import SEED
from lanetide.runtime import get_split_count

ENCODED_KEYS = (
    "geohash",
    "geo_prefix3",
    "geo_prefix4",
    "geo_prefix5",
    "road_type",
    "weather",
    "nearest_landmark_type",
)
POOLED = -1
# Knuth's multiplier for 32-bit multiplicative hashing.
_GOLDEN_RATIO_MULTIPLIER = 2654435761
_SHUFFLE_MODULUS = 2**32


def build_encoding_groupings(columns: Sequence[str], *measures: str) -> list[Grouping]:
    """Build `GroupStatistics` groupings that encode each column by `freq`, `peak_freq` or `target_enc`.

    Target encoding is always computed out of fold. All measures of a column share one lookup.
    """
    return [
        Grouping(column, (column,), measures, out_of_fold="target_enc" in measures)
        for column in columns
    ]


@dataclass(eq=False)
class Codes(FittedStep):
    """Adds `<column>_encoded`, which is null for out-of-vocabulary values."""

    column: str
    vocabulary: Lookup

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.vocabulary.attach(df).select(*df.columns, f"{self.column}_encoded")

    def for_rows(self, batch_df: DataFrame) -> Codes:
        return replace(self, vocabulary=self.vocabulary.for_rows(batch_df))

    def restrict(self, df: DataFrame) -> DataFrame:
        """Add the encoded column and set out-of-vocabulary values in the input column to null."""
        in_vocabulary = F.col(f"{self.column}_encoded").isNotNull()
        return self.transform(df).withColumn(
            self.column, when(in_vocabulary, F.col(self.column))
        )


@dataclass(eq=False)
class LabelEncoder(Step):
    """Assigns zero-based indices, in code point order, to values that occur in at least `min_rows` rows.

    Unlike `StringIndexer`, it keeps the vocabulary distributed.
    """

    column: str
    min_rows: int = 1

    def _fit(self, train_df: DataFrame) -> Codes:
        frequent_df = (
            count_by_keys(train_df, [self.column])
            .dropna()
            .filter(F.col(SUPPORT) >= self.min_rows)
        )
        vocabulary_df = sort_and_number(
            frequent_df, [self.column], f"{self.column}_encoded"
        )
        return Codes(self.column, Lookup.of_stored(vocabulary_df, [self.column]))


@dataclass(eq=False)
class PooledLabelEncoder(LabelEncoder):
    """Label encoder that maps rare values to `POOLED` to distinguish them from unseen values."""

    def _fit(self, train_df: DataFrame) -> Codes:
        rare_df = (
            count_by_keys(train_df, [self.column])
            .dropna()
            .filter(F.col(SUPPORT) < self.min_rows)
        )
        pooled_df = rare_df.withColumn(f"{self.column}_encoded", lit(POOLED))
        vocabulary_df = super()._fit(train_df).vocabulary.table.unionByName(pooled_df)
        return Codes(self.column, Lookup.build(vocabulary_df, [self.column]))


def shuffle_position(seed: int = SEED) -> Column:
    """Return each row's seeded pseudorandom sort key in [0, 2**32), reproducible with plain integer arithmetic."""
    return pmod(
        (pmod("row_id", lit(2**31)) + seed % 2**30) * _GOLDEN_RATIO_MULTIPLIER,
        lit(_SHUFFLE_MODULUS),
    )


def ordered_target_encoding(
    panel: DataFrame,
    columns: Sequence[str],
    target: str = TARGET,
    smoothing: float = SMOOTHING,
    seed: int = SEED,
) -> DataFrame:
    """Return the panel key and `<column>_enc`, the smoothed target mean of preceding rows in the same category.

    Training rows are ordered by a seeded permutation, so no row's encoding includes its own target (Prokhorenkova
    et al., 2018). Scoring rows follow all training rows. All columns are encoded in the same ordered pass.

    Positions are uniformly distributed, so equal-width ranges split a skewed category evenly. An offset row at the
    start of each range carries the totals of earlier ranges. Categories are shuffled as fixed-width 96-bit hashes.
    """
    label = when(is_train(), F.col(target).cast("double"))
    num_ranges = get_split_count(panel.sparkSession)
    position = shuffle_position(seed) + when(is_train(), 0).otherwise(_SHUFFLE_MODULUS)
    string_cols = (F.col(name).cast("string") for name in columns)
    hashes = (
        struct(xxhash64(col).alias("high"), F.hash(col).alias("low"))
        for col in string_cols
    )
    exploded_df = panel.select(
        "row_id",
        label.alias("sum"),
        position.alias("position"),
        posexplode(array(*hashes)).alias("slot", "value"),
    ).withColumns(
        {
            "cnt": isnotnull("sum").cast("long"),
            "range": expr(f"position * {num_ranges} DIV {_SHUFFLE_MODULUS}"),
        }
    )

    def sum_preceding(
        partition_cols: Sequence[str], *order_cols: str
    ) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return {name: F.sum(name).over(window) for name in ("sum", "cnt")}

    totals_df = exploded_df.groupBy("slot", "value", "range").agg(
        F.sum("sum").alias("sum"), F.sum("cnt").alias("cnt")
    )
    offsets_df = totals_df.withColumns(
        sum_preceding(["slot", "value"], "range")
    ).filter("cnt > 0")
    combined_df = exploded_df.unionByName(offsets_df, allowMissingColumns=True)
    cumulative_df = combined_df.withColumns(
        sum_preceding(["slot", "value", "range"], "position", "row_id")
    ).dropna(subset="position")
    prior = sql_double(panel.agg(avg(label)).first()[0])
    mean_sql = MEASURES["target_enc"].format(
        sum="sum", cnt="cnt", prior=prior, smoothing=sql_double(smoothing)
    )
    side_sql = f"if(position < {_SHUFFLE_MODULUS}, '{TRAIN}', '{SCORE}')"
    encoded_df = cumulative_df.selectExpr(
        f"{side_sql} AS side", "row_id", "slot", f"{mean_sql} AS mean"
    )
    pivot_exprs = (
        expr(f"max(if(slot = {slot}, mean, NULL)) AS `{name}_enc`")
        for slot, name in enumerate(columns)
    )
    # A row's exploded entries are in different partitions, so partial aggregation before this shuffle would not help.
    return encoded_df.repartition("row_id").groupBy(*PANEL_KEY).agg(*pivot_exprs)
