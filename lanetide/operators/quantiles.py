"""Exact, linearly interpolated quantiles, computed without moving a whole column or group into one task.

Spark's `percentile` keeps every distinct value of a group in one hash map, and its `Imputer` and
`summary` are only approximate.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnan, ln, rint, signum, when

from lanetide.functions.numeric import constant_array, sql_double
from lanetide.runtime import run_in_parallel

BINS_PER_DOUBLING = 64
BINS_PER_SPAN = 16_384
# Every positive double is greater than 2**-_LOWEST_EXPONENT.
_LOWEST_EXPONENT = 1075
# A row's subset membership is encoded as a bitmask in a single long.
_SUBSETS_PER_PASS = 63


class ValueRange(NamedTuple):
    """The range `low` to `high`, starting at rank `first`, in a column with `total` values."""

    low: float
    high: float
    first: int
    total: int


@dataclass(frozen=True)
class _RankSpan:
    """The `count` values of a column from `low` to `high`, starting at rank `first`."""

    column: str
    low: float
    high: float
    first: int
    count: int

    def value_at(self, rank: int) -> float | None:
        """Return the value at `rank` if the span's bounds determine it, otherwise None."""
        if rank == self.first or self.low == self.high:
            return self.low
        return self.high if rank == self.first + self.count - 1 else None


@dataclass(frozen=True)
class _Histogram:
    """Ascending bins (`low`, `high`, `rows`) of a column's values, starting at rank `first`."""

    column: str
    first: int
    bins: pd.DataFrame

    @property
    def count(self) -> int:
        return int(self.bins["rows"].sum())

    def span_of(self, rank: int) -> _RankSpan:
        end_ranks = self.first + self.bins["rows"].to_numpy().cumsum()
        bin_index = end_ranks.searchsorted(rank, side="right")
        low, high, row_count = (
            self.bins[name].iloc[bin_index].item() for name in ("low", "high", "rows")
        )
        return _RankSpan(
            self.column, low, high, int(end_ranks[bin_index]) - row_count, row_count
        )


def column_quantiles(
    frame: DataFrame, columns: Sequence[str], fractions: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute each column's quantiles, ignoring null and NaN. They are None for a column with no values.

    Each pass builds histograms for all columns at once and refines the bins that contain a target
    rank. Only bin counts are shuffled. Millions of rows take two passes, trillions four.
    """
    return _quantiles_from_histograms(
        frame, _coarse_histograms(frame, columns), fractions
    )


def subset_quantiles(
    frame: DataFrame,
    columns: Sequence[str],
    fractions: Sequence[float],
    predicates: Sequence[str],
) -> list[dict[str, list[float | None]]]:
    """Compute `column_quantiles` for the subset of rows matching each SQL predicate. Subsets may overlap.

    The subsets share the first pass, which is the only one that counts every value.
    """
    passes = (
        _coarse_subset_histograms(frame, columns, batch)
        for batch in batched(predicates, _SUBSETS_PER_PASS)
    )
    coarse = zip(
        predicates,
        (histograms for pass_result in passes for histograms in pass_result),
        strict=True,
    )
    refine_jobs = [
        partial(
            _quantiles_from_histograms, frame.where(predicate), histograms, fractions
        )
        for predicate, histograms in coarse
    ]
    return run_in_parallel(frame.sparkSession, refine_jobs)


def _quantiles_from_histograms(
    frame: DataFrame, coarse: Sequence[_Histogram], fractions: Sequence[float]
) -> dict[str, list[float | None]]:
    histograms = {histogram.column: histogram for histogram in coarse}
    positions = {
        column: [(histogram.count - 1) * fraction for fraction in fractions]
        for column, histogram in histograms.items()
        if histogram.count
    }
    rank_spans = {
        (column, rank): histograms[column].span_of(rank)
        for column in positions
        for position in positions[column]
        for rank in (math.floor(position), math.ceil(position))
    }
    _refine_spans(frame, rank_spans, lambda span, rank: span.value_at(rank) is None)

    def interpolate(column: str, position: float) -> float:
        lower, upper = (
            rank_spans[column, rank].value_at(rank)
            for rank in (math.floor(position), math.ceil(position))
        )
        return lower if lower == upper else lower + (upper - lower) * (position % 1)

    return {
        column: (
            [interpolate(column, position) for position in positions[column]]
            if column in positions
            else [None] * len(fractions)
        )
        for column in histograms
    }


def find_value_ranges(
    frame: DataFrame,
    columns: Sequence[str],
    get_rank_bounds: Callable[[int, int], tuple[int, int]],
) -> list[ValueRange]:
    """Find a value range per column that covers both ranks from `get_rank_bounds(column_index, value_count)`.

    Each range includes at most `BINS_PER_SPAN` extra distinct values at either end.
    """
    histograms = _coarse_histograms(frame, columns)
    target_ranks = [
        (
            [
                min(max(int(rank), 0), hist.count - 1)
                for rank in get_rank_bounds(slot, hist.count)
            ]
            if hist.count
            else []
        )
        for slot, hist in enumerate(histograms)
    ]
    pairs = list(zip(histograms, target_ranks, strict=True))
    rank_spans = {
        (hist.column, rank): hist.span_of(rank)
        for hist, bounds in pairs
        for rank in bounds
    }
    _refine_spans(
        frame,
        rank_spans,
        lambda span, _: span.count > BINS_PER_SPAN and span.low < span.high,
    )

    def build_range(histogram: _Histogram, bounds: Sequence[int]) -> ValueRange:
        lower, upper = (rank_spans[histogram.column, rank] for rank in bounds)
        return ValueRange(lower.low, upper.high, lower.first, histogram.count)

    return [
        build_range(hist, bounds) if bounds else ValueRange(0.0, 0.0, 0, 0)
        for hist, bounds in pairs
    ]


def _refine_spans(
    frame: DataFrame,
    rank_spans: dict[tuple[str, int], _RankSpan],
    needs_refinement: Callable[[_RankSpan, int], bool],
) -> None:
    """Narrow the span for each (column, rank) in `rank_spans`, in place, until none needs refinement."""
    while pending := {
        (column, rank): span
        for (column, rank), span in rank_spans.items()
        if needs_refinement(span, rank)
    }:
        spans = list(dict.fromkeys(pending.values()))
        histograms = dict(zip(spans, _fine_histograms(frame, spans), strict=True))
        rank_spans.update(
            {
                (column, rank): histograms[span].span_of(rank)
                for (column, rank), span in pending.items()
            }
        )


def _coarse_histograms(frame: DataFrame, columns: Sequence[str]) -> list[_Histogram]:
    values_df = _unpivot_values(frame, columns).where(~isnan("value"))
    return _build_histograms(
        values_df, _coarse_bin(), [(column, 0) for column in columns]
    )


def _coarse_subset_histograms(
    frame: DataFrame, columns: Sequence[str], predicates: Sequence[str]
) -> list[list[_Histogram]]:
    """Build coarse histograms per subset by counting rows per membership bitmask and summing the matching counts."""
    bitmask_sql = " + ".join(
        f"if({predicate}, {1 << bit}L, 0L)" for bit, predicate in enumerate(predicates)
    )
    values_df = _unpivot_values(
        frame.withColumn("_subsets", expr(bitmask_sql)), columns, "_subsets"
    ).where(~isnan("value"))
    bins = _collect_bin_counts(values_df, _coarse_bin(), "_subsets")

    def build_subset_histograms(bit: int) -> list[_Histogram]:
        subset_bins = bins[(bins["_subsets"] & 1 << bit) > 0].groupby(
            ["slot", "bin"], dropna=False, as_index=False
        )
        return _split_histograms_by_slot(
            subset_bins.agg({"low": "min", "high": "max", "rows": "sum"}),
            [(column, 0) for column in columns],
        )

    return [build_subset_histograms(bit) for bit in range(len(predicates))]


def _coarse_bin() -> Column:
    """Assign values to log-scale bins, which need no prior pass to find the value range."""
    value = col("value")
    # Avoid Spark's `log2`, which recomputes ln(2) for every value.
    return signum(value) * rint(
        (ln(F.abs(value)) / math.log(2) + _LOWEST_EXPONENT) * BINS_PER_DOUBLING
    )


def _fine_histograms(frame: DataFrame, spans: Sequence[_RankSpan]) -> list[_Histogram]:
    """Build an equal-width histogram for each span, or use one bin per value if the span is small enough."""
    value = col("value")
    low, high, count = (
        constant_array(getattr(span, field) for span in spans)[col("slot")]
        for field in ("low", "high", "count")
    )
    bin_no = when(count <= BINS_PER_SPAN, value).otherwise(
        rint((value - low) / (high - low) * BINS_PER_SPAN)
    )
    # Filter before unpivoting, since few rows have a value in any span.
    predicates = (
        f"double(`{span.column}`) BETWEEN {sql_double(span.low)} AND {sql_double(span.high)}"
        for span in spans
    )
    in_range_df = _unpivot_values(
        frame.where(" OR ".join(predicates)), [span.column for span in spans]
    ).where(value.between(low, high))
    return _build_histograms(
        in_range_df, bin_no, [(span.column, span.first) for span in spans]
    )


def _unpivot_values(
    frame: DataFrame, columns: Sequence[str], *id_cols: str
) -> DataFrame:
    values_sql = ", ".join(f"double(`{name}`)" for name in columns)
    return frame.selectExpr(
        *id_cols, f"posexplode(array({values_sql})) AS (slot, value)"
    ).where("value IS NOT NULL")


def _build_histograms(
    values_df: DataFrame, bin_no: Column, slots: Sequence[tuple[str, int]]
) -> list[_Histogram]:
    """Build one histogram per (column, first rank) slot. The number of bins does not depend on the row count."""
    return _split_histograms_by_slot(_collect_bin_counts(values_df, bin_no), slots)


def _collect_bin_counts(
    values_df: DataFrame, bin_no: Column, *keys: str
) -> pd.DataFrame:
    counts_df = values_df.groupBy(*keys, "slot", bin_no.alias("bin")).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("rows"),
    )
    return counts_df.toArrow().to_pandas()


def _split_histograms_by_slot(
    bins: pd.DataFrame, slots: Sequence[tuple[str, int]]
) -> list[_Histogram]:
    bins = bins.sort_values("low")
    return [
        _Histogram(column, first_rank, bins[bins["slot"] == slot])
        for slot, (column, first_rank) in enumerate(slots)
    ]


def ranked_quantile(
    value: str, rank: str, count: str, fraction: float, copies: str = "1"
) -> str:
    """Build a SQL aggregate for a group's quantile from each row's `rank` and the group's value `count`.

    `ordered_groups` supplies both for groups of any size. A row may represent several `copies` of its
    value, starting at that rank. The result is linearly interpolated between the two values adjacent
    to the quantile position; all others are ignored.
    """
    position = f"({count} - 1) * {sql_double(fraction)}"
    weight = f"least({position} - {rank} + 1, {rank} + {copies} - {position}, 1)"
    return f"sum(if({weight} > 0, {value} * {weight}, NULL))"
