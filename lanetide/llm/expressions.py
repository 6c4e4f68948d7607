"""Column expressions over texts, arrays and spans.

A span is a struct with a zero-based `start` and an exclusive `end`. No expression here is quadratic in the
length of a text or an array.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    log2,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def words(text: Column | str = "text") -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text_or_empty(text), lit(WORD_PATTERN), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged. Pure ASCII text takes a fast path."""
    is_ascii = octet_length(text) == F.length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def bind_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return `fn(value)`, evaluating `value` once. Inside an array function, Spark would evaluate it per element."""
    return transform(F.array(value), lambda bound: fn(bound))[0]


def running(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute cumulative sums (or maxima, with `F.greatest`) of non-negative numbers using a doubling prefix scan."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc, lambda value, i: combine(value, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(array) + 1).cast("int")), array, scan_step
        )

    return bind_once(values, scan)


def total(values: Column, data_type: str = "long") -> Column:
    """Sum an array, returning null if any element is null."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def span(start: Column, end: Column, **fields: Column) -> Column:
    return struct(
        start.alias("start"),
        end.alias("end"),
        *(value.alias(name) for name, value in fields.items()),
    )


def spans_or_empty(spans: Column | str) -> Column:
    return coalesce(spans, F.array().cast("array<struct<start: int, end: int>>"))


def covered_length(spans: Column | str) -> Column:
    """Return the total length of disjoint spans."""
    return total(transform(spans, lambda s: s.end - s.start))


def between(spans: Column, length: Column) -> Column:
    """Return the gaps before, between and after `spans`, whose starts and ends must both be ascending.

    Where two spans touch or overlap, the gap has `end <= start`.
    """

    def build_gaps(sorted_spans: Column) -> Column:
        starts = concat(F.array(lit(0)), sorted_spans.end)
        ends = concat(sorted_spans.start, F.array(length))
        return zip_with(starts, ends, lambda start, end: span(start, end))

    return bind_once(spans, build_gaps)


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the maximal spans within `length` not covered by `spans`, whose starts and ends must both be ascending."""
    return F.filter(between(spans, length), lambda gap: gap.end > gap.start)


def merge(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Their starts and ends must both be ascending."""
    max_int = lit(2**31 - 1)
    return complement_spans(complement_spans(spans, max_int), max_int)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans, which may be nested or unsorted."""

    def with_ascending_ends(sorted_spans: Column) -> Column:
        return zip_with(
            sorted_spans.start,
            running(sorted_spans.end, greatest),
            lambda start, end: span(start, end),
        )

    return merge(bind_once(sort_array(spans), with_ascending_ends))


def concat_byte_spans(text: Column, spans: Column, separator: str = "") -> Column:
    """Concatenate the given byte spans of a text. The result is valid UTF-8 only if no span splits a character."""

    def extract_substrings(data: Column) -> Column:
        return transform(
            spans,
            lambda s: substring(data, s.start + 1, s.end - s.start).cast("string"),
        )

    return array_join(bind_once(text.cast("binary"), extract_substrings), separator)


def find_match_spans(
    text: Column, pattern: str, length_fn: Callable[[Column], Column] = F.length
) -> Column:
    """Return the leftmost non-overlapping regex matches as spans with their `text`.

    Offsets are measured with `length_fn`, which counts code points by default.
    """

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = running(
            zip_with(
                gaps, matches, lambda gap, match: length_fn(gap) + length_fn(match)
            )
        )
        match_spans = zip_with(
            matches,
            ends,
            lambda match, end: span(end - length_fn(match), end, text=match),
        )
        return when(size(matches) > 0, match_spans).otherwise(F.array())

    return bind_once(regexp_extract_all(text, lit(pattern), 0), locate_matches)
