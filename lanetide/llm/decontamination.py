"""Detect benchmark contamination in training texts, tolerating a few substituted words.

A spaced seed hashes the words at a mask's 1 positions and ignores those at its 0 positions. The masks are chosen so
that wherever the allowed substitutions fall in a window, at least one mask placement avoids them all. Joining on seeds
therefore has no false negatives, and verifying the words around each hit removes all false positives.

Items generated from the same template share seeds, so a hit would be compared with each of them. For these hot seeds,
windows are instead joined on keys that mask every combination of exactly the allowed number of words. A key match is
then an overlap without further verification, so each key only needs its minimum item ID.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    array_repeat,
    col,
    collect_set,
    concat,
    explode,
    inline,
    isnotnull,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from lanetide.functions.numeric import constant_array
from lanetide.llm.documents import (
    IDENTITY_COLUMNS,
    annotate,
    identity_columns,
    project,
    skew_join,
)
from lanetide.llm.expressions import (
    bind_once,
    text_or_empty,
    covered_length,
    spans_or_empty,
    span,
    total,
    merge_spans,
)
from lanetide.operators.key_filter import KeyBloomFilter
from lanetide.runtime import Materialiser, materialise_columns, workspace

TOKEN = r"[\p{L}\p{M}\p{N}]+"
# Kana and Han characters, which are written without spaces and each count as a word.
UNSPACED = "[\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]"
# Thai, Lao, Burmese and Khmer have no spaces either, but 13 of their letters are only a few words and match by chance.
# In these scripts, a token ends after each of these vowel signs and any combining marks that follow it.
VOWEL_SIGN = "[\u0e30-\u0e39\u0eb0-\u0ebb\u102b-\u1032\u17b6-\u17c5]"
# A seed is treated as a hot key if it has more contexts than this in the benchmark.
MAX_CONTEXTS = 16
# Seeds are generated in chunks of this many words, so that no row carries the whole of a long text.
STRETCH_WORDS = 512


@dataclass(frozen=True)
class SpacedSeeds:
    """Spaced seeds for finding overlaps: `window` consecutive words that differ in at most `substitutions` positions.

    An item shorter than the window but with at least `min_words` words is matched as a single window. `allowed` gives
    the number of substitutions that the masks are guaranteed to tolerate at that length.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1101111", "110010111")
    min_words: int = 7

    def __post_init__(self) -> None:
        if self.allowed(self.window) < self.substitutions:
            raise ValueError(
                f"the masks miss an overlap with {self.substitutions} substitutions"
            )
        if self.allowed(self.min_words) < 0:
            raise ValueError(
                f"the masks miss an overlap with an item of {self.min_words} words; add a shorter mask"
            )

    def allowed(self, length: int) -> int:
        """Return how many substitutions the masks always tolerate in `length` words, or -1 if no mask fits."""
        placements = [
            {shift + offset for offset, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(length - len(mask) + 1)
        ]
        for count in range(self.substitutions + 1):
            if not all(
                any(map(set(positions).isdisjoint, placements))
                for positions in combinations(range(length), count)
            ):
                return count - 1
        return self.substitutions

    @property
    def lead(self) -> int:
        """The maximum number of words by which a window can start before a seed that it contains."""
        return self.window - min(map(len, self.masks))

    def of(self, texts: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        """Return one row per word and mask, with the `seed` and its `context`, which starts at word `origin`.

        Contexts are padded with nulls beyond the ends of the text.
        """
        width = self.lead + self.window
        null_word = lit(None).cast("string")

        def split_into_chunks(padded: Column) -> Column:
            def build_chunk(start: Column) -> Column:
                words = F.slice(padded, start + 1, STRETCH_WORDS + width - 1)
                return struct((start - self.lead).alias("first"), words.alias("words"))

            return transform(
                sequence(lit(0), size(padded) - width, lit(STRETCH_WORDS)), build_chunk
            )

        padded = concat(
            array_repeat(null_word, self.lead),
            _tokenize(),
            array_repeat(null_word, self.window),
        )
        words, pos = col("words"), col("at")
        hashes = [
            xxhash64(
                lit(mask_index),
                *(
                    words[pos + self.lead + i]
                    for i, bit in enumerate(mask)
                    if bit == "1"
                ),
            )
            for mask_index, mask in enumerate(self.masks)
        ]
        last_word = words[
            pos + self.lead - 1 + lit(list(map(len, self.masks)))[col("mask")]
        ]
        origin = (col("first") + pos).alias("origin")
        context = F.slice(words, pos + 1, width).alias("context")
        return (
            texts.select(
                *passthrough_cols, inline(bind_once(padded, split_into_chunks))
            )
            .withColumn("at", explode(sequence(lit(0), size(words) - width)))
            .select("*", posexplode(array(*hashes)).alias("mask", "seed"))
            .filter(last_word.isNotNull())
            .select(*passthrough_cols, "seed", origin, context)
        )

    def aligned_windows(
        self, context: Column, other_context: Column, length: Column
    ) -> Column:
        """Return the offsets in two aligned contexts at which an overlap of `length` words starts."""
        max_substitutions = lit(list(map(self.allowed, range(self.window + 1))))[length]

        def find_starts(mismatches: Column) -> Column:
            def is_match(start: Column) -> Column:
                return (
                    total(F.slice(mismatches, start + 1, length)) <= max_substitutions
                )

            return F.filter(lit(list(range(self.lead + 1))), is_match)

        return bind_once(
            zip_with(context, other_context, lambda x, y: (x != y).cast("int")),
            find_starts,
        )

    def windows(self, seeded_df: DataFrame, context_col: str) -> DataFrame:
        """Explode each context into one row per complete `window` of `length` words, with its start offset `shift`."""
        shifted_df = seeded_df.withColumn(
            "shift", explode(lit(list(range(self.lead + 1))))
        )
        words = array_compact(F.slice(context_col, col("shift") + 1, col("length")))
        return shifted_df.filter(size(words) == col("length")).withColumn(
            "window", array_join(words, " ")
        )

    def masked(self, windows: DataFrame) -> DataFrame:
        """Explode each `window` into one join `key` per way of masking the number of words `allowed` at its length."""
        mask_positions = [
            list(combinations(range(n), max(self.allowed(n), 0)))
            for n in range(self.window + 1)
        ]

        def build_keys(words: Column) -> Column:
            def mask_words(positions: Column) -> Column:
                masked_words = transform(
                    words, lambda word, i: when(~array_contains(positions, i), word)
                )
                return array_join(masked_words, " ", "*")

            return transform(
                constant_array(mask_positions, "array<array<int>>")[size(words)],
                mask_words,
            )

        return windows.withColumn(
            "key", explode(bind_once(split("window", " "), build_keys))
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Flag documents that overlap with an item in `benchmark`, which has `item_id` and `text` columns.

    Words are runs of letters and digits, split after each `VOWEL_SIGN`, or single `UNSPACED` characters, compared in
    lower case. Adds or replaces `contaminated`, `overlaps` (the merged spans of overlapping word positions),
    `n_overlap_words` and `item_id` (the minimum matching ID).

    Null texts on either side never match, nor do the items returned by `find_skipped_items`. Long texts are searched
    in full, duplicate rows get the same result, empty input gives empty output, and an empty benchmark flags nothing.

    Seeds are generated in one pass over the corpus, and a bounded-size Bloom filter drops nearly all of them before
    the shuffle.
    """
    overlaps = _find_overlaps(docs, benchmark, seeds)
    outputs = {
        "contaminated": isnotnull("spans"),
        "overlaps": spans_or_empty("spans"),
        "n_overlap_words": covered_length(spans_or_empty("spans")),
        "item_id": col("item_id"),
    }
    return annotate(
        docs,
        identity_columns(),
        lambda df: df.join(overlaps, list(IDENTITY_COLUMNS), "left"),
        outputs,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return the rows of `docs` that `find_contamination` does not flag."""
    overlaps = _find_overlaps(docs, benchmark, seeds)
    return annotate(
        docs,
        identity_columns(),
        lambda df: df.join(overlaps, list(IDENTITY_COLUMNS), "anti"),
        {},
    )


def find_skipped_items(
    benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return items with fewer than `seeds.min_words` words, which are skipped because they can match by chance."""
    return benchmark.filter(size(_tokenize()) < seeds.min_words)


def _tokenize() -> Column:
    spaced = regexp_replace(
        lower(text_or_empty()), rf"({VOWEL_SIGN}\p{{M}}*+)|({UNSPACED})", "$1 $2 "
    )
    return regexp_extract_all(spaced, lit(TOKEN), 0)


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return the `IDENTITY_COLUMNS`, minimum `item_id` and `spans` of each contaminated document."""
    with workspace(docs.sparkSession) as materialise:
        benchmark_seeds = materialise(
            seeds.of(benchmark.select("item_id", "text"), ["item_id"])
            .withColumn(
                "length", least(size(array_compact("context")), lit(seeds.window))
            )
            .filter(col("length") >= seeds.min_words)
            .groupBy("seed", "length", col("context").alias("item_context"))
            .agg(F.min("item_id").alias("item_id"))
        )
        hot_seeds = materialise(
            benchmark_seeds.groupBy("seed", "length")
            .count()
            .filter(col("count") > MAX_CONTEXTS)
        )
        hits = KeyBloomFilter(benchmark_seeds, ["seed"]).possible(
            seeds.of(
                project(docs, identity_columns() | {"text": text_or_empty()}),
                IDENTITY_COLUMNS,
            )
        )
        if hot_seeds.isEmpty():
            matches = _compared(hits, benchmark_seeds, seeds)
        else:
            hits, join_keys = materialise(hits), ["seed", "length"]
            hot_matches = _join_on_masked_windows(
                hits.join(hot_seeds, "seed"),
                benchmark_seeds.join(hot_seeds, join_keys),
                seeds,
                materialise,
            )
            matches = _compared(
                hits, benchmark_seeds.join(hot_seeds, join_keys, "anti"), seeds
            ).unionByName(hot_matches)
        match_spans = collect_set(
            span(col("start"), col("start") + col("length"))
        ).alias("places")
        overlaps = matches.groupBy(*IDENTITY_COLUMNS).agg(
            match_spans, F.min("item_id").alias("item_id")
        )
        return materialise_columns(
            overlaps.select(
                *IDENTITY_COLUMNS, "item_id", merge_spans(col("places")).alias("spans")
            )
        )


def _compared(hits: DataFrame, known: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Compare each hit with every benchmark context of its seed; return overlap `start`, `length` and `item_id`."""
    shifts = seeds.aligned_windows(col("context"), col("item_context"), col("length"))
    matches = hits.join(known, "seed").withColumn("shift", explode(shifts))
    return matches.selectExpr(
        *IDENTITY_COLUMNS, "origin + shift AS start", "length", "item_id"
    )


def _join_on_masked_windows(
    hits: DataFrame, known: DataFrame, seeds: SpacedSeeds, materialise: Materialiser
) -> DataFrame:
    """Find overlaps like `_compared`, without pairwise comparison. Each distinct window is masked once per side."""
    min_item_id = F.min("item_id").alias("item_id")
    item_windows = (
        seeds.windows(known, "item_context").groupBy("window").agg(min_item_id)
    )
    item_keys = materialise(seeds.masked(item_windows).groupBy("key").agg(min_item_id))
    doc_windows = seeds.windows(hits, "context").selectExpr(
        *IDENTITY_COLUMNS, "origin + shift AS start", "length", "window"
    )
    doc_windows = materialise(doc_windows.distinct())
    probes = KeyBloomFilter(item_keys, ["key"]).possible(
        seeds.masked(doc_windows.select("window").distinct())
    )
    return skew_join(
        doc_windows,
        probes.join(item_keys, "key").groupBy("window").agg(min_item_id),
        "window",
    ).drop("window")
