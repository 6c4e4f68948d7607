"""Exact substring deduplication: remove every occurrence of long repeated substrings using a sparse suffix array.

A *window* is a substring of the minimum length. Its *anchor* (minimizer) is the position of its k-gram with the lowest
hash, so equal windows have equal anchors at the same offset, and only suffixes that start at anchors need to be
sorted. A *piece* is the text covered by all windows that share one anchor.

1. Count anchors by hash. Windows whose anchor occurs only once are unique and need no further comparison.
2. Group the remaining pieces by anchor hash, deduplicate them, and split oversized groups.
3. Sort each group twice: by the suffix at the anchor, and by the reversed text before it. Two windows are
   equal if and only if they fall in the same interval of both suffix arrays.

Hashes are only used to select candidates for comparison, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    first,
    greatest,
    inline,
    isnull,
    least,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from lanetide.llm.batches import Block, expand_rows, sliding_minimum, rebatch_by_key
from lanetide.llm.documents import IDENTITY_COLUMNS, annotate, identity_columns, project
from lanetide.llm.expressions import (
    bind_once,
    text_or_empty,
    complement_spans,
    covered_length,
    concat_byte_spans,
    merge,
    spans_or_empty,
    span,
)
from lanetide.llm.suffix_sort import Suffixes
from lanetide.operators.lookup import SUPPORT, Lookup, support_aggregate
from lanetide.runtime import Materialiser, materialise_columns, workspace

BLOCK_WINDOWS = 2**15
ANCHOR_BASE = 0x9E3779B97F4A7C15


def dedup_substrings(
    docs: DataFrame, min_bytes: int = 200, max_group: int = 1000
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and repeats within a document. Matches never cross document
    boundaries. Adds or replaces `kept_bytes` (which may be cut inside a multi-byte character), `removed` (maximal
    UTF-8 byte spans), `n_bytes` and `n_removed`.

    Null text is treated as empty, ids do not affect matching, and repeated rows count as duplicates of each other.
    `max_group` limits how many suffixes are sorted together and does not affect the result. Long text is searched in
    full, and empty input produces empty output.
    """
    deduper = _WindowDeduplicator(min_bytes)
    texts = project(docs, identity_columns() | {"data": text_or_empty().cast("binary")})
    with workspace(docs.sparkSession) as materialiser:
        singletons = materialiser(
            _merge_runs_by_document(deduper.with_lone_anchors(texts))
        )
        pieces = materialiser(
            deduper.cut_pieces(texts.join(singletons, list(IDENTITY_COLUMNS), "left"))
        )
        unmatched = deduper.without_match(
            deduper.split_crowds(pieces, max_group, materialiser)
        )
        unique_runs = materialise_columns(
            _merge_runs_by_document(
                unmatched.unionByName(
                    singletons.select(*IDENTITY_COLUMNS, inline("unique"))
                )
            )
        )

    length = octet_length("text")
    duplicate_spans = transform(
        deduper.outside("unique", length),
        lambda run: span(run.start, run.end + min_bytes - 1),
    )
    outputs = {
        "kept_bytes": concat_byte_spans(
            col("text"), complement_spans(col("runs"), length)
        ).cast("binary"),
        "removed": col("runs"),
        "n_bytes": length.cast("long"),
        "n_removed": covered_length("runs"),
    }

    def add_duplicate_spans(df: DataFrame) -> DataFrame:
        return df.join(unique_runs, list(IDENTITY_COLUMNS), "left").withColumn(
            "runs", merge(duplicate_spans)
        )

    return annotate(
        docs,
        identity_columns() | {"text": text_or_empty()},
        add_duplicate_spans,
        outputs,
    )


def _merge_runs_by_document(runs: DataFrame) -> DataFrame:
    """Merge runs of window start offsets into one `unique` array per document."""
    spans = sort_array(collect_list(span(col("start"), col("end"))))
    return (
        runs.repartition(*IDENTITY_COLUMNS)
        .groupBy(*IDENTITY_COLUMNS)
        .agg(merge(spans).alias("unique"))
    )


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    """Deduplicate pieces and sum `copies`. Location only matters for pieces that occur once, so any one is kept."""
    location_aggs = (first(name).alias(name) for name in (*IDENTITY_COLUMNS, "anchor"))
    return pieces.groupBy("group", "piece", "lead").agg(
        F.sum("copies").alias("copies"), *location_aggs
    )


@dataclass(frozen=True)
class _WindowDeduplicator:
    """Deduplication steps for windows of `length` bytes. A piece's `lead` is the byte offset of its anchor."""

    length: int

    @property
    def anchor_length(self) -> int:
        return math.ceil(self.length / 3)

    @property
    def offsets(self) -> int:
        """The number of possible anchor positions in a window."""
        return self.length - self.anchor_length + 1

    def outside(self, runs_col: str, n_bytes: Column) -> Column:
        """Return the runs of window start offsets in a text that are not covered by `runs_col`."""
        return complement_spans(spans_or_empty(runs_col), n_bytes - self.length + 1)

    def with_lone_anchors(self, texts: DataFrame) -> DataFrame:
        anchors = expand_rows(
            texts,
            IDENTITY_COLUMNS,
            self._anchors,
            "group long, anchor int, start int, end int",
        )
        location_cols = (*IDENTITY_COLUMNS, "start", "end")
        counts = anchors.groupBy("group").agg(
            support_aggregate(), *(first(name).alias(name) for name in location_cols)
        )
        return counts.filter(col(SUPPORT) == 1).select(*location_cols)

    def cut_pieces(self, texts: DataFrame) -> DataFrame:
        """Extract the distinct pieces covering the windows not yet known to be `unique`."""

        def extract_segments(data: Column) -> Column:
            def slice_run(run: Column) -> Column:
                segment = substring(
                    data, run.start + 1, run.end - run.start + self.length - 1
                )
                return struct(segment.alias("stretch"), run.start.alias("origin"))

            return transform(self.outside("unique", F.length(data)), slice_run)

        candidates = texts.select(
            *IDENTITY_COLUMNS, inline(bind_once(col("data"), extract_segments))
        )
        pieces = expand_rows(
            candidates,
            IDENTITY_COLUMNS,
            self._pieces,
            "group long, piece binary, lead int, anchor int",
        )
        return _deduplicate_pieces(pieces.withColumn("copies", lit(1)))

    def split_crowds(
        self, pieces: DataFrame, max_group: int, materialiser: Materialiser
    ) -> DataFrame:
        """Reduce skew by splitting groups larger than `max_group` on the anchor's offset in the window.

        Windows in a narrow band of offsets share most of their bytes, and those bytes form a more selective key.
        At a band width of 1 the key is the whole window, so no oversized group remains.
        """
        completed = []
        for band_width in (math.isqrt(self.offsets), 1):
            counts = (
                pieces.groupBy("group")
                .agg(support_aggregate())
                .filter(col(SUPPORT) > max_group)
            )
            hot_keys = Lookup.build(counts.withColumn("crowded", lit(True)), ["group"])
            if not hot_keys.total_support:
                break
            flagged = hot_keys.attach(pieces)
            completed.append(flagged.filter(isnull("crowded")).drop("crowded"))
            pieces = materialiser(
                _deduplicate_pieces(
                    self._in_bands(flagged.filter("crowded"), band_width)
                )
            )
        return reduce(DataFrame.unionByName, completed, pieces)

    def without_match(self, pieces: DataFrame) -> DataFrame:
        """Return the runs of windows that are unique within their group, excluding pieces with duplicates."""

        def find_unmatched(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for groups in rebatch_by_key(batches, "group"):
                yield from self._unmatched(groups).to_batches()

        partitioned = pieces.repartition("group").sortWithinPartitions("group")
        return partitioned.mapInArrow(
            find_unmatched, "doc_key long, text_tag int, start int, end int"
        )

    def _in_bands(self, pieces: DataFrame, width: int) -> DataFrame:
        lead, band = col("lead"), col("band")
        min_offset = self.length - F.length("piece") + lead
        low = greatest(band, min_offset)
        high = least(band + width - 1, lead)
        return pieces.withColumn(
            "band", explode(sequence(min_offset - min_offset % width, lead, lit(width)))
        ).withColumns(
            {
                "group": xxhash64(
                    "group",
                    band,
                    substring("piece", lead - band + 1, self.length - width + 1),
                ),
                "piece": substring("piece", lead - high + 1, self.length + high - low),
                "lead": high,
            }
        )

    def _anchors(self, text: bytes) -> Iterator[Block]:
        """Yield each anchor's hash and position, and the run of windows that share it."""
        data = np.frombuffer(text, np.uint8)
        block_size = BLOCK_WINDOWS + self.length - 1
        powers, inverses, positions = _anchor_tables(block_size)
        position_mask = np.uint64(2 ** block_size.bit_length() - 1)
        for origin in range(0, len(data) - self.length + 1, BLOCK_WINDOWS):
            block = data[origin : origin + block_size]
            prefix_sums = np.zeros(len(block) + 1, np.uint64)
            np.cumsum(block * powers[: len(block)], out=prefix_sums[1:])
            hashes = (
                prefix_sums[self.anchor_length :] - prefix_sums[: -self.anchor_length]
            )
            hashes *= inverses[: len(hashes)]
            minimizers = sliding_minimum(
                hashes & ~position_mask | positions[: len(hashes)], self.offsets
            )
            edges = np.concatenate(
                [
                    [0],
                    np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1,
                    [len(minimizers)],
                ]
            )
            anchors = (minimizers[edges[:-1]] & position_mask).view(np.int64)
            yield hashes[anchors].view(np.int64), origin + anchors, origin + edges[
                :-1
            ], origin + edges[1:]

    def _pieces(self, segment: bytes, origin: int) -> Iterator[Block]:
        for groups, anchors, starts, ends in self._anchors(segment):
            slices = map(slice, starts.tolist(), (ends + self.length - 1).tolist())
            yield groups, np.fromiter(
                map(segment.__getitem__, slices), object
            ), anchors - starts, origin + anchors

    def _unmatched(self, pieces: pa.Table) -> pa.Table:
        texts = pieces["piece"].to_pylist()
        data = np.frombuffer(b"".join(texts), np.uint8)
        sizes = np.fromiter(map(len, texts), np.int64)
        groups = pieces["group"].to_numpy()
        leads = pieces["lead"].to_numpy().astype(np.int64)
        anchors = np.cumsum(sizes) - sizes + leads
        positions = np.arange(len(groups)) - np.searchsorted(groups, groups)
        order_after, lcp_after = Suffixes(
            data, anchors, sizes - leads, positions
        ).sort()
        order_before, lcp_before = Suffixes(
            data[::-1].copy(), len(data) - 1 - anchors, leads + 1, positions
        ).sort()
        rank_after = np.argsort(order_after)
        rank_before = np.argsort(order_before)

        is_unique = np.zeros((self.offsets, len(groups)), bool)
        for offset in range(self.offsets):
            piece_indices = np.flatnonzero(
                (leads >= offset) & (sizes - leads >= self.length - offset)
            )
            interval_after = np.cumsum(lcp_after < self.length - offset)[
                rank_after[piece_indices]
            ]
            interval_before = np.cumsum(lcp_before <= offset)[
                rank_before[piece_indices]
            ]
            window_keys = interval_after * len(groups) + interval_before
            _, key_indices, counts = np.unique(
                window_keys, return_inverse=True, return_counts=True
            )
            is_unique[offset, piece_indices] = counts[key_indices] == 1
        is_unique &= pieces["copies"].to_numpy() == 1

        rows, edges = np.nonzero(np.diff(is_unique.T, prepend=False, append=False))
        locations = pieces.select([*IDENTITY_COLUMNS, "anchor"]).take(rows[0::2])
        start, end = (
            (locations["anchor"].to_numpy() + 1 - edge).astype(np.int32)
            for edge in (edges[1::2], edges[0::2])
        )
        return pa.table(
            {name: locations[name] for name in IDENTITY_COLUMNS}
            | {"start": start, "end": end}
        )


@lru_cache(maxsize=1)
def _anchor_tables(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Precompute base^(i + 1) and base^(-i) modulo 2^64, along with the positions i = 0, ..., size - 1."""
    powers = np.cumprod(np.full(size, ANCHOR_BASE, np.uint64))
    inverses = np.cumprod(
        np.full(size, pow(ANCHOR_BASE, -1, 2**64), np.uint64)
    ) * np.uint64(ANCHOR_BASE)
    return powers, inverses, np.arange(size, dtype=np.uint64)
