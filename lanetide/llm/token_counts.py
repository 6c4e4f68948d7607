"""Count byte-pair encoding (BPE) tokens without materialising them."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from lanetide.llm.expressions import text_or_empty
from lanetide.runtime import ship_package

# Per-worker cache capacities and the maximum length of a cached string. Full caches use about 150 MB.
WORD_CACHE_SIZE = 1_300_000
PIECE_CACHE_SIZE = 170_000
MAX_CACHED_LENGTH = 40
UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace `n_tokens`, the token count of the full text with no extra tokens inserted.

    `tokenizer_file` is a byte-level BPE definition in the `tokenizers` format and only needs to exist on the driver.
    A special token in the text counts as one token. Null and empty texts have 0 tokens. Rows are processed
    independently without a shuffle, and empty input produces empty output.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    _get_token_counter(definition)
    ship_package(docs.sparkSession)

    @arrow_udf("long")
    def token_count(texts: pa.Array) -> pa.Array:
        counter = _get_token_counter(definition)
        return pa.array([counter.count(text.as_py()) for text in texts], pa.int64())

    return docs.withColumn("n_tokens", token_count(text_or_empty().cast("binary")))


def count_merges(symbols: list[str], ranks: Mapping[tuple[str, str], int]) -> int:
    """Count BPE merges, always merging the lowest-ranked adjacent pair (leftmost on ties). Mutates `symbols`.

    Symbols are stored in a doubly linked list and candidate pairs in a heap. Stale heap entries are deleted lazily:
    they are skipped when popped because their rank no longer matches.
    """
    heap = [
        (ranks[pair], left)
        for left, pair in enumerate(pairwise(symbols))
        if pair in ranks
    ]
    heapify(heap)
    # The empty string never forms a pair. It is the sentinel for both list ends and the tombstone for merged symbols.
    symbols.append("")
    prev_links = list(range(-1, len(symbols)))
    next_links = list(range(1, len(symbols)))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_links[left]
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        prev_idx = prev_links[left]
        next_idx = next_links[right]
        next_links[left], prev_links[next_idx] = next_idx, left
        n_merges += 1
        if (rank := ranks.get((symbols[prev_idx], merged))) is not None:
            heappush(heap, (rank, prev_idx))
        if (rank := ranks.get((merged, symbols[next_idx]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


class TokenCounter:
    """Counts tokens with `count_merges`. `tokenizers` only normalises and splits text, so its Unicode tables apply."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        model = config["model"]
        added_tokens = config["added_tokens"]
        if model["type"] != "BPE" or any(map(model.get, UNSUPPORTED_OPTIONS)):
            raise ValueError(
                f"only BPE tokenizers without any of {UNSUPPORTED_OPTIONS} are supported"
            )
        tokenizer = Tokenizer.from_str(definition)
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self._word_end = model["end_of_word_suffix"] or ""
        longest_first = sorted(
            (token["content"].encode() for token in added_tokens), key=len, reverse=True
        )
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._drops_spaces = not self._split(self._normalise(" \t\n\v\f\r"))
        self._of_word = _BoundedCache(self._count_stretch, WORD_CACHE_SIZE)
        self._of_piece = _BoundedCache(self._count_piece, PIECE_CACHE_SIZE)

    def count(self, text: bytes) -> int:
        segments = self._special.split(text)
        if self._drops_spaces:
            counts = (
                sum(map(self._of_word.__getitem__, segment.split()))
                for segment in segments
            )
        else:
            counts = map(self._count_stretch, segments)
        return sum(counts) + len(segments) - 1

    def _count_stretch(self, segment: bytes) -> int:
        pieces = self._split(self._normalise(segment.decode(errors="replace")))
        return sum([self._of_piece[piece] for piece, _ in pieces])

    def _count_piece(self, piece: str) -> int:
        return len(piece) - count_merges(
            [*piece[:-1], piece[-1] + self._word_end], self._ranks
        )


class _BoundedCache(dict):
    """A memoisation cache with plain dict lookup speed that evicts all entries when it is full."""

    def __init__(self, compute: Callable[..., int], capacity: int) -> None:
        self._compute, self._capacity = compute, capacity

    def __missing__(self, key: str | bytes) -> int:
        if len(key) > MAX_CACHED_LENGTH:
            return self._compute(key)
        if len(self) >= self._capacity:
            self.clear()
        self[key] = value = self._compute(key)
        return value


@lru_cache(maxsize=1)
def _get_token_counter(definition: str) -> TokenCounter:
    """Return the per-process counter, so its caches are reused across a worker's tasks."""
    return TokenCounter(definition)
