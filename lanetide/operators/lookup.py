"""Many-to-one joins against fitted lookup tables of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from lanetide.functions.numeric import all_of
from lanetide.operators.buckets import BUCKET_COLUMN, Buckets
from lanetide.operators.key_filter import KeyBloomFilter
from lanetide.runtime import MAX_SPLITS, materialise, get_split_count, small_table

BROADCAST_BYTES_SETTING = "spark.lanetide.broadcastBytes"
BROADCAST_BYTES = 64 * 1024 * 1024
# A key is frequent if it covers more than 1 / COMMON_KEYS of the rows, so there are fewer than COMMON_KEYS such keys.
COMMON_KEYS = 50_000
# Lookup table column holding the number of source rows per key.
SUPPORT = "_support"
# Fraction of rows sampled to detect skewed keys.
SAMPLED_SHARE = 1 / 32
# Whole-stage codegen fuses chained broadcast joins into one method. Above this many, the JVM may never compile it.
FUSED_JOINS = 4


@dataclass(frozen=True)
class Lookup:
    """A materialised table with one row per key, plus its size and key frequency statistics.

    If `buckets` is set, the table includes the bucket column and is partitioned by it in storage.
    """

    table: DataFrame
    keys: Sequence[str]
    size_bytes: int
    total_support: int
    peak_support: int
    buckets: Buckets | None = None

    @classmethod
    def build(cls, table: DataFrame, keys: Sequence[str]) -> Lookup:
        """Materialise `table`, which holds the keys, any value columns and `SUPPORT`, and compute its statistics."""
        return cls.of_stored(materialise(table), keys)

    @classmethod
    def of_stored(
        cls, table: DataFrame, keys: Sequence[str], stats: Sequence[int] | None = None
    ) -> Lookup:
        """Wrap an already materialised table, evaluating `lookup_stats_aggregates` unless `stats` is given."""
        row_count, variable_bytes, *support_stats = (
            value or 0
            for value in stats or table.agg(*lookup_stats_aggregates(table)).first()
        )
        return cls(
            table,
            tuple(keys),
            row_count * (32 + 8 * len(table.columns)) + variable_bytes,
            *support_stats,
        )

    @property
    def values(self) -> DataFrame:
        return self.table.drop(SUPPORT, BUCKET_COLUMN)

    @property
    def fits_broadcast(self) -> bool:
        return self.size_bytes <= get_broadcast_threshold(self.table.sparkSession)

    @cached_property
    def head(self) -> Lookup | None:
        """The frequent-key subset of a large lookup if it covers most rows and can be broadcast, otherwise None."""
        if self.fits_broadcast:
            return None
        frequent_df = self.table.filter(col(SUPPORT) > self.total_support / COMMON_KEYS)
        head = Lookup.of_stored(frequent_df.drop(BUCKET_COLUMN), self.keys)
        return (
            head
            if head.fits_broadcast and 2 * head.total_support > self.total_support
            else None
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Left join the lookup's value columns onto `df`. Null or unmatched keys get null values.

        A small lookup is broadcast. A large one uses a shuffle join, after scanning `df` to detect skewed keys.
        Skewed keys are salted whether or not they exist in the lookup.
        """
        return _join_sequentially(df, [self])

    def in_buckets(self) -> Lookup:
        """Prepare the lookup for saving, bucketing it by its first key if it is large."""
        bucketer = Buckets.for_size(
            self.table.sparkSession, [f"`{self.keys[0]}`"], self.size_bytes
        )
        if bucketer.count == 1:
            return self
        return replace(
            self, table=bucketer.arrange(self.table, self.keys), buckets=bucketer
        )

    def for_rows(self, rows: DataFrame) -> Lookup:
        """Return an equivalent lookup for the materialised batch `rows`, at a cost that scales with the batch size.

        For a large lookup, only the batch's buckets are read and only its keys are shuffled. Support counts are
        recomputed from the batch, but `peak_support` keeps its value from the full lookup.
        """
        if self.fits_broadcast:
            return self
        keys = list(self.keys)
        pruned_df = (
            self.buckets.narrow(self.table, rows) if self.buckets else self.table
        )
        batch_keys_df = rows.dropna(subset=keys).groupBy(*keys).agg(support_aggregate())
        batch_lookup_df = batch_keys_df.join(
            KeyBloomFilter(rows, keys).possible(pruned_df.drop(SUPPORT)), keys, "left"
        )
        return replace(
            Lookup.build(batch_lookup_df, keys), peak_support=self.peak_support
        )


def join_lookups(df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Left join several lookups, shuffling as few rows as their sizes allow.

    A categorical lookup is often large only because of its long tail of rare values. Rows with frequent keys
    in all such lookups are resolved by broadcast joins, and only the remaining rows are shuffled.
    """
    long_tail_lookups = [lookup for lookup in lookups if lookup.head]
    if long_tail_lookups:
        joined_df = df.withColumn("_answered", lit(True))
        for lookup in long_tail_lookups:
            is_rare = isnull(SUPPORT) & all_of(map(isnotnull, lookup.keys))
            joined_df = joined_df.join(
                broadcast(lookup.head.table), list(lookup.keys), "left"
            )
            joined_df = joined_df.withColumn(
                "_answered", col("_answered") & ~is_rare
            ).drop(SUPPORT)
        rare_df = _join_sequentially(
            joined_df.filter("NOT _answered").select(*df.columns), long_tail_lookups
        )
        df = joined_df.filter("_answered").drop("_answered").unionByName(rare_df)
    return _join_sequentially(df, [lookup for lookup in lookups if not lookup.head])


def _join_sequentially(df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Join each lookup in turn, running shuffle joins first while the rows are still narrow."""
    shuffle_lookups = [lookup for lookup in lookups if not lookup.fits_broadcast]
    for lookup, salt_counts in zip(
        shuffle_lookups, _salts(df, shuffle_lookups), strict=True
    ):
        df = _salted_join(df, lookup, salt_counts)
    broadcast_lookups = [lookup for lookup in lookups if lookup.fits_broadcast]
    for batch in batched(broadcast_lookups, FUSED_JOINS):
        for lookup in batch:
            df = df.join(broadcast(lookup.values), list(lookup.keys), "left")
        if len(broadcast_lookups) > FUSED_JOINS:
            # Force a whole-stage codegen boundary without a shuffle.
            df = df.coalesce(MAX_SPLITS)
    return df


def _salts(df: DataFrame, lookups: Sequence[Lookup]) -> list[dict[int, int]]:
    """For each lookup, map the hashes of the skewed keys in `df` to their salt counts.

    All lookups share one sample. A stream cannot be sampled, so it is assumed to be distributed like their source rows.
    """
    if df.isStreaming:
        return [
            _compute_salt_counts(lookup.table, [_key_hash(lookup)], col(SUPPORT))[0]
            for lookup in lookups
        ]
    return (
        _compute_salt_counts(
            df.sample(SAMPLED_SHARE, seed=0), list(map(_key_hash, lookups)), lit(1)
        )
        if lookups
        else []
    )


def _compute_salt_counts(
    rows: DataFrame, key_hashes: Sequence[Column], weight: Column
) -> list[dict[int, int]]:
    """For each hash column, map its values to the number of equal-sized splits their rows need, if more than one.

    There are `get_split_count` splits, which bounds the data collected here, broadcast later and replicated for salting.
    """
    hashes_with_total = posexplode(array(*key_hashes, lit(0))).alias("slot", "hash")
    weights_df = (
        rows.select(hashes_with_total, weight.alias("rows"))
        .groupBy("slot", "hash")
        .agg(F.sum("rows").alias("rows"))
    )
    salt_count = ceil(
        col("rows")
        / weights_df.agg(F.max("rows")).scalar()
        * get_split_count(rows.sparkSession)
    )
    skewed_keys = (
        weights_df.select("slot", "hash", salt_count.alias("shares"))
        .filter("shares > 1")
        .collect()
    )
    return [
        {row.hash: row.shares for row in skewed_keys if row.slot == slot}
        for slot in range(len(key_hashes))
    ]


def _salted_join(
    df: DataFrame, lookup: Lookup, salt_counts: Mapping[int, int]
) -> DataFrame:
    skewed_keys_df = broadcast(
        small_table(df.sparkSession, salt_counts.items(), "_heavy bigint, _salts int")
    )
    left_df, right_df = (
        side.join(skewed_keys_df, _key_hash(lookup) == col("_heavy"), "left")
        for side in (df, lookup.values)
    )
    salt_count = coalesce("_salts", lit(1))
    row_hash = F.hash("row_id") if "row_id" in df.columns else F.hash(*df.columns)
    salted_df = left_df.withColumn("_salt", pmod(row_hash, salt_count)).drop(
        *skewed_keys_df.columns
    )
    replicated_df = right_df.withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    ).drop(*skewed_keys_df.columns)
    return salted_df.join(
        replicated_df.hint("merge"), [*lookup.keys, "_salt"], "left"
    ).drop("_salt")


def _key_hash(lookup: Lookup) -> Column:
    return xxhash64(
        *(col(key).cast(lookup.table.schema[key].dataType) for key in lookup.keys)
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(BROADCAST_BYTES)))


def support_aggregate() -> Column:
    """Return the row count aggregate for a lookup table's `SUPPORT` column."""
    return count("*").alias(SUPPORT)


def lookup_stats_aggregates(table: DataFrame) -> list[Column]:
    """Return aggregates for a lookup table's row count, string and array bytes, and total and maximum support."""
    string_sizes = [
        f"2 * octet_length(`{name}`) + 8"
        for name, dtype in table.dtypes
        if dtype == "string"
    ]
    array_sizes = [
        f"8 * array_size(`{name}`) + 16"
        for name, dtype in table.dtypes
        if dtype.startswith("array")
    ]
    variable_bytes = (
        " + ".join(f"coalesce({size}, 0L)" for size in string_sizes + array_sizes)
        or "0"
    )
    return [count("*"), expr(f"sum({variable_bytes})"), F.sum(SUPPORT), F.max(SUPPORT)]
