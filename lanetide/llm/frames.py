"""Seekable compressed text: a column of independent Zstandard frames indexed by code point offsets.

A framed text is an ordered, contiguous array of (`start`, `end`, `data`) structs. Empty text has no frames. Spark
locates, filters and reorders frames using only their offsets; Python only runs the codec, one frame at a time.
Concatenating a text's `data` fields gives a standard Zstandard stream of its UTF-8 bytes.

Call `runtime.ship_package` before using these expressions if this library is not installed on the executors.
"""

from __future__ import annotations

import hashlib
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import accumulate, pairwise
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    concat,
    greatest,
    lit,
    make_valid_utf8,
    sort_array,
    transform,
    try_element_at,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lanetide.llm.expressions import text_or_empty, span

FRAMES = "array<struct<start: long, end: long, data: binary>>"
FRAME_CHARS = 8192


class FrameRange(NamedTuple):
    """A range of a framed text that starts and ends on frame boundaries."""

    frames: Column
    start: Column
    end: Column


class _Codec(threading.local):
    """Per-thread codec. Compressors are not thread-safe, and creating one costs more than compressing a short frame."""

    def __init__(self) -> None:
        self.compress = zstandard.ZstdCompressor(write_checksum=True).compress
        self.decompress = zstandard.ZstdDecompressor().decompress


_codec = _Codec()


def pack(text: Column | str, frame_chars: int = FRAME_CHARS) -> Column:
    """Compress text into frames of `frame_chars` code points. Null counts as empty; invalid UTF-8 becomes U+FFFD."""
    return _apply_per_row(
        partial(_pack, frame_chars), FRAMES, make_valid_utf8(text_or_empty(text))
    )


def constant(text: str) -> FrameRange:
    """Compress a short, non-empty string into a single-frame literal."""
    start, end = lit(0), lit(len(text))
    return FrameRange(
        array(span(start, end, data=lit(_codec.compress(text.encode())))).cast(FRAMES),
        start,
        end,
    )


def length(frames: Column) -> Column:
    return coalesce(try_element_at(frames, lit(-1)).end, lit(0))


def cut(frames: Column, places: Sequence[Column]) -> Column:
    """Split frames at each non-null offset in `places`. Only the frames being split are decompressed."""

    def needs_split(frame: Column) -> Column:
        return greatest(
            lit(False),
            *((frame.start < offset) & (offset < frame.end) for offset in places),
        )

    split_frames = _apply_per_row(
        _split, FRAMES, F.filter(frames, needs_split), array(*places)
    )
    return sort_array(
        concat(F.filter(frames, lambda frame: ~needs_split(frame)), split_frames)
    )


def join(ranges: Sequence[FrameRange]) -> Column:
    """Concatenate frame ranges in order, updating their offsets without recompressing."""

    def shift_offsets(frame_range: FrameRange, offset: Column) -> Column:
        frames, start, end = frame_range
        selected = F.filter(
            frames, lambda frame: (start <= frame.start) & (frame.end <= end)
        )
        return transform(
            selected,
            lambda f: span(
                f.start - start + offset, f.end - start + offset, data=f.data
            ),
        )

    offsets = accumulate(
        (frame_range.end - frame_range.start for frame_range in ranges), initial=lit(0)
    )
    return concat(*map(shift_offsets, ranges, offsets))


def find(frames: Column, wanted: Sequence[str]) -> Column:
    """Return the first offset of each string in `wanted`, or null if absent. Matches may cross frame boundaries."""
    return _apply_per_row(partial(_find_in_frames, wanted), "array<long>", frames)


def sha256(frames: Column | str) -> Column:
    """Return the hex digest of the text's UTF-8 bytes, streaming frames to avoid holding the full text in memory."""
    return _apply_per_row(_sha256, "string", frames)


def unpack(frames: Column | str) -> Column:
    """Decompress frames into a string."""
    return _apply_per_row(_decompress_text, "string", frames)


def _apply_per_row(fn: Callable, return_ddl: str, *args: Column | str) -> Column:
    """Apply `fn` to each row's `args` in an Arrow UDF. Spark does not allow nested lambdas in `args`."""
    return_type = DataType.fromDDL(return_ddl)

    @arrow_udf(return_type)
    def run_codec(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(fn, *(column.to_pylist() for column in columns))),
            to_arrow_type(return_type),
        )

    # Mark the UDF as nondeterministic so Spark does not duplicate the call in every expression that uses its result.
    return run_codec.asNondeterministic()(*args)


def _compress_frames(
    text: str, boundaries: Sequence[int]
) -> list[tuple[int, int, bytes]]:
    """Compress one frame per pair of consecutive `boundaries`. The first boundary is the start offset of `text`."""
    base = boundaries[0]
    return [
        (start, end, _codec.compress(text[start - base : end - base].encode()))
        for start, end in pairwise(boundaries)
    ]


def _iter_decompressed(frames: Iterable[Mapping] | None) -> Iterator[bytes]:
    return (_codec.decompress(frame["data"]) for frame in frames or ())


def _pack(frame_chars: int, text: str) -> list[tuple]:
    return _compress_frames(text, [*range(0, len(text), frame_chars), len(text)])


def _split(
    frames: Sequence[Mapping] | None, places: Sequence[int | None]
) -> list[tuple]:
    split_frames = []
    for frame, data in zip(frames or (), _iter_decompressed(frames), strict=True):
        split_points = {
            offset
            for offset in filter(None, places)
            if frame["start"] < offset < frame["end"]
        }
        split_frames += _compress_frames(
            data.decode(), [frame["start"], *sorted(split_points), frame["end"]]
        )
    return split_frames


def _find_in_frames(
    wanted: Sequence[str], frames: Sequence[Mapping] | None
) -> list[int | None]:
    offsets, window, end, overlap = {}, "", 0, max(map(len, wanted))
    for text in map(bytes.decode, _iter_decompressed(frames)):
        window, end = window[-overlap:] + text, end + len(text)
        offsets = {
            target: end - len(window) + window.index(target)
            for target in wanted
            if target in window
        } | offsets
        if len(offsets) == len(wanted):
            break
    return [offsets.get(target) for target in wanted]


def _sha256(frames: Sequence[Mapping] | None) -> str:
    digest = hashlib.sha256()
    for data in _iter_decompressed(frames):
        digest.update(data)
    return digest.hexdigest()


def _decompress_text(frames: Sequence[Mapping] | None) -> str:
    return b"".join(_iter_decompressed(frames)).decode()
