"""Bloom filter for pruning a large table to the keys of a smaller one before a shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    isnotnull,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

KEYS_PER_WORD = 4
MIN_WORDS, MAX_WORDS = 2**20, 2**23


@dataclass(frozen=True)
class KeyBloomFilter:
    """A Bloom filter over the `keys` of the materialised table `known`, held as a table of non-zero 64-bit words.

    Its size grows with the key count and is capped at `MAX_WORDS`, so it is safe to broadcast. The false positive
    rate is below 1% for up to 30 million keys and rises beyond that. There are no false negatives.
    """

    known: DataFrame
    keys: Sequence[str]

    def possible(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key might be in `known`."""
        return self._join(rows, "semi")

    def marked(self, rows: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean `flag_col` indicating whether each row's key might be in `known`."""
        return (
            self._join(rows, "left")
            .withColumn(flag_col, isnotnull("_word"))
            .drop("_word", "_bits")
        )

    @cached_property
    def _word_count(self) -> int:
        return min(max(self.known.count() // KEYS_PER_WORD, MIN_WORDS), MAX_WORDS)

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        key_hash = xxhash64(
            *(col(key).cast(self.known.schema[key].dataType) for key in self.keys)
        )
        word_index = pmod(key_hash, lit(self._word_count))
        bit_positions = (
            shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in (40, 46, 52, 58)
        )
        mask = reduce(
            Column.bitwiseOR,
            (
                call_function("shiftleft", lit(1).cast("long"), pos)
                for pos in bit_positions
            ),
        )
        bitset_df = self.known.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        return rows.join(
            broadcast(bitset_df),
            (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask),
            how,
        )
