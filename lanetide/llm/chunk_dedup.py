"""Passage-level deduplication using content-defined chunking.

Text is split at local minima of a gear rolling hash. Each boundary depends only on nearby bytes, so a passage is
chunked the same way regardless of its offset or any insertions before it. Chunks are then grouped by digest, and
the first occurrence of each is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    least,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)
from xxhash import xxh3_128_digest

from lanetide.llm.batches import (
    OUTPUT_BATCH_ROWS,
    Block,
    expand_rows,
    splitmix64,
    sliding_minimum,
)
from lanetide.llm.documents import IDENTITY_COLUMNS, annotate, identity_columns, project
from lanetide.llm.expressions import (
    text_or_empty,
    complement_spans,
    covered_length,
    concat_byte_spans,
    merge,
    spans_or_empty,
    span,
)
from lanetide.runtime import frugally, materialise_columns

# A random 32-bit value per byte value. The hash shifts two bits per byte, giving a 16-byte window.
GEAR = splitmix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
GEAR_SHIFT = 2
GEAR_WINDOW = 16
BLOCK_BYTES = 2**18
MIN_RUN_BYTES = 128
_NO_CUT = np.uint32(2**32 - 1)


@dataclass(frozen=True)
class Chunker:
    """Split text where the hash is the minimum within `radius` bytes, giving chunks of about `2 * radius` bytes.

    Boundaries align with the start of a word if one is nearby, and never split a UTF-8 character. Repetitive text
    with no local hash minimum is split about every `max_bytes` bytes.
    """

    radius: int = 18
    max_bytes: int = 256

    def cuts(self, text: bytes) -> np.ndarray:
        """Return the start offset of each chunk, followed by the length of the text."""
        data = np.frombuffer(text, np.uint8)
        overlap = self.radius + GEAR_WINDOW
        block_boundaries = [np.array([0])]
        for start in range(0, len(data), BLOCK_BYTES):
            offset = max(start - overlap, 0)
            minima = offset + self._local_minima(
                data[offset : start + BLOCK_BYTES + overlap]
            )
            block_boundaries.append(
                minima[(minima >= start) & (minima < start + BLOCK_BYTES)]
            )
        boundaries = np.concatenate([*block_boundaries, [len(data)]])
        forced_boundaries = [
            self._forced(data, *boundaries[i : i + 2])
            for i in np.flatnonzero(np.diff(boundaries) > self.max_bytes)
        ]
        return np.unique(np.concatenate([boundaries, *forced_boundaries]))

    def chunks(self, text: bytes) -> Iterator[Block]:
        """Yield blocks with each chunk's start and end offsets and the two halves of its 128-bit digest."""
        all_boundaries = self.cuts(text)
        for batch_start in range(0, len(all_boundaries) - 1, OUTPUT_BATCH_ROWS):
            boundaries = all_boundaries[
                batch_start : batch_start + OUTPUT_BATCH_ROWS + 1
            ]
            chunk_bytes = map(
                text.__getitem__,
                map(slice, boundaries[:-1].tolist(), boundaries[1:].tolist()),
            )
            digests = np.frombuffer(
                b"".join(map(xxh3_128_digest, chunk_bytes)), np.int64
            )
            yield boundaries[:-1], boundaries[1:], digests[0::2], digests[1::2]

    def _local_minima(self, data: np.ndarray) -> np.ndarray:
        if len(data) <= 2 * self.radius:
            return np.array([], int)
        scores = gear_hashes(data) >> 1
        scores[1:] |= (data[:-1] > ord(" ")).astype(np.uint32) << 31
        scores[_is_utf8_continuation(data)] = _NO_CUT
        window_min = sliding_minimum(scores, self.radius)
        candidates = scores[self.radius : -self.radius]
        return self.radius + np.flatnonzero(
            (candidates < window_min[: len(candidates)])
            & (candidates < window_min[self.radius + 1 :])
        )

    def _forced(self, data: np.ndarray, start: int, end: int) -> np.ndarray:
        """Return evenly spaced boundaries for an oversized chunk, each moved back to a UTF-8 character start."""
        boundaries = np.arange(start + self.max_bytes, end, self.max_bytes)
        for _ in range(3):
            boundaries -= _is_utf8_continuation(data[boundaries])
        return boundaries


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute `hash = (hash << GEAR_SHIFT) + GEAR[byte]` at every offset, vectorised by doubling the window."""
    hashes, window_size = GEAR.take(data), 1
    while window_size < GEAR_WINDOW:
        hashes[window_size:] += hashes[:-window_size] << (GEAR_SHIFT * window_size)
        window_size *= 2
    return hashes


def dedup_chunks(
    docs: DataFrame, chunker: Chunker = Chunker(), min_run_bytes: int = MIN_RUN_BYTES
) -> DataFrame:
    """Remove runs of previously seen chunks that span at least `min_run_bytes` or an entire text.

    Occurrences are ordered by `doc_id` (nulls last), then by offset within the text. Shorter runs are kept so that
    common phrases do not leave gaps. Adds or replaces `kept_text`, `removed` (UTF-8 byte spans), `n_bytes`,
    `n_removed` and `n_repeated`, which also counts the bytes in the first occurrence of each duplicate run.

    Null text is treated as empty. Rows with the same id and text get the same result; a hash breaks ties between
    different texts with the same id. Common chunks are partially aggregated before the shuffle, and only first
    occurrences are joined back, so there is no hot key. Long texts are not truncated, and empty input produces
    empty output.
    """
    texts = project(docs, identity_columns() | {"data": text_or_empty().cast("binary")})
    chunks = expand_rows(
        texts,
        IDENTITY_COLUMNS,
        chunker.chunks,
        "start int, end int, digest_high long, digest_low long",
    )
    first_occurrences = chunks.groupBy("digest_high", "digest_low").agg(
        F.min(struct(*IDENTITY_COLUMNS, "start", "end")).alias("first"),
        (count("*") == 1).alias("is_unique"),
    )
    chunk_span = span(col("start"), col("end"))
    span_exprs = {"firsts": chunk_span, "uniques": when(col("is_unique"), chunk_span)}
    span_aggs = (
        merge(sort_array(collect_list(expr))).alias(name)
        for name, expr in span_exprs.items()
    )
    with frugally(docs.sparkSession):
        spans_by_doc = materialise_columns(
            first_occurrences.select("first.*", "is_unique")
            .repartition(*IDENTITY_COLUMNS)
            .groupBy(*IDENTITY_COLUMNS)
            .agg(*span_aggs)
        )
    byte_length = octet_length("text")
    min_length = least(byte_length, lit(min_run_bytes))

    def find_long_gaps(spans_col: str) -> Column:
        return F.filter(
            complement_spans(spans_or_empty(spans_col), byte_length),
            lambda gap: gap.end - gap.start >= min_length,
        )

    def add_duplicate_runs(df: DataFrame) -> DataFrame:
        return df.join(spans_by_doc, list(IDENTITY_COLUMNS), "left").withColumn(
            "runs", find_long_gaps("firsts")
        )

    output_columns = {
        "kept_text": concat_byte_spans(
            col("text"), complement_spans(col("runs"), byte_length)
        ),
        "removed": col("runs"),
        "n_bytes": byte_length.cast("long"),
        "n_removed": covered_length("runs"),
        "n_repeated": covered_length(find_long_gaps("uniques")),
    }
    return annotate(
        docs,
        identity_columns() | {"text": text_or_empty()},
        add_duplicate_runs,
        output_columns,
    )


def _is_utf8_continuation(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) == 0x80
