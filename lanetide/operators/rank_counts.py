"""Incremental exact medians of a stored table, at a cost that scales with the number of changed values.

Adding or removing d values shifts the median by at most d ranks, so only values within d ranks of it matter.
Those within `_retained_rank_margin` are stored once with their ranks. Larger changes rescan the source table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length, when

from lanetide.functions.numeric import constant_array
from lanetide.operators.buckets import BUCKET_COLUMN
from lanetide.operators.ordering import ordered_groups, running_sum
from lanetide.operators.quantiles import find_value_ranges
from lanetide.runtime import materialise, materialise_with_metrics

# The fraction and minimum number of ranks retained on each side of the median.
KEPT_SHARE = 1 / 128
MIN_KEPT_RANKS = 8192

_IS_NUMBER = "value IS NOT NULL AND NOT isnan(value)"


@dataclass(frozen=True)
class RankCounts:
    """Counts and ranks of the values near the median of each `source` column.

    `table` holds the column index (`slot`), the `value`, its count (`rows`) and its starting rank (`first`).
    `BUCKET_COLUMN` is the number of hexadecimal digits in the value's distance from the median rank. When the table
    is partitioned by it, reading the values within any distance scans at most 16 times as many others.
    """

    table: DataFrame
    columns: Sequence[str]
    totals: Sequence[int]
    source: DataFrame

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> RankCounts:
        """Count and rank the values near the medians of a stored table's `columns`, ignoring null and NaN."""

        def get_retained_bounds(_: int, total: int) -> tuple[int, int]:
            return total // 2 - _retained_rank_margin(
                total
            ), total // 2 + _retained_rank_margin(total)

        ranked_df, totals = _ranked_values(df, columns, get_retained_bounds)
        distance = "greatest(first - _middle, _middle - (first + rows - 1), 0)"
        ranked_df = ranked_df.withColumn(
            "_middle", _lookup_by_slot(totals // 2)
        ).withColumn(BUCKET_COLUMN, length(F.hex(expr(distance))))
        return cls(ranked_df.drop("_middle"), list(columns), totals.tolist(), df)

    def middle_ranges(self) -> dict[str, tuple[float, float]]:
        """Return the minimum and maximum retained value of each non-empty column."""
        bounds = (
            self.table.groupBy("slot").agg(F.min("value"), F.max("value")).collect()
        )
        return {self.columns[slot]: (low, high) for slot, low, high in bounds}

    def medians(
        self, changes_df: DataFrame, old_columns: Sequence[str]
    ) -> dict[str, float | None]:
        """Return the interpolated medians after applying `changes_df`, whose `columns` replace its `old_columns`."""
        column_pairs = enumerate(zip(old_columns, self.columns, strict=True))
        structs_sql = ", ".join(
            f"struct({slot}, double(`{old}`), double(`{new}`))"
            for slot, (old, new) in column_pairs
        )
        updates_df = changes_df.selectExpr(
            f"inline(array({structs_sql})) AS (slot, old, new)"
        ).filter("NOT old <=> new")
        deltas_df = updates_df.selectExpr(
            "slot", "stack(2, old, -1L, new, 1L) AS (value, rows)"
        ).filter(_IS_NUMBER)
        metric_exprs = {"gained": "greatest(rows, 0)", "lost": "greatest(-rows, 0)"}
        net_deltas_df, metrics = materialise_with_metrics(
            _summed(deltas_df).filter("rows != 0"),
            {
                name: _sum_per_slot(metric_exprs[name], len(self.columns))
                for name in metric_exprs
            },
        )

        totals, added, removed = (
            np.array(counts, np.int64)
            for counts in (self.totals, metrics["gained"], metrics["lost"])
        )
        new_totals = totals + added - removed
        median_ranks = (new_totals - 1) // 2, new_totals // 2
        candidates_df = self._between(
            median_ranks[0] - added, median_ranks[1] + removed
        )
        ranked_df = _with_cumulative_counts(
            materialise(_summed(candidates_df.unionByName(net_deltas_df))),
            2 * int((added + removed + 1).sum()),
        )
        cumulative_count = col("rows_before") + col("rows")
        bound_exprs = (
            F.min(when(cumulative_count > _lookup_by_slot(ranks), col("value")))
            for ranks in median_ranks
        )
        bounds = {
            slot: pair
            for slot, *pair in ranked_df.groupBy("slot").agg(*bound_exprs).collect()
        }
        return {
            name: _midpoint(*bounds[slot]) if new_totals[slot] else None
            for slot, name in enumerate(self.columns)
        }

    def _between(self, min_ranks: np.ndarray, max_ranks: np.ndarray) -> DataFrame:
        """Return the value counts in each slot's rank range. The lowest value's count includes all values below it."""
        median_ranks = np.array(self.totals, np.int64) // 2
        required_margins = np.maximum(
            median_ranks - min_ranks, max_ranks - median_ranks
        )
        if (required_margins <= list(map(_retained_rank_margin, self.totals))).all():
            candidates_df = self.table.filter(
                col(BUCKET_COLUMN) <= len(f"{required_margins.max():x}")
            )
        else:
            candidates_df, _ = _ranked_values(
                self.source,
                self.columns,
                lambda slot, _: (min_ranks[slot], max_ranks[slot]),
            )
        first_rank = col("first")
        end_rank = col("first") + col("rows")
        in_range_df = candidates_df.filter(
            (end_rank > _lookup_by_slot(min_ranks))
            & (first_rank <= _lookup_by_slot(max_ranks))
        )
        row_count = when(
            first_rank > _lookup_by_slot(min_ranks), col("rows")
        ).otherwise(end_rank)
        return in_range_df.select("slot", "value", row_count.alias("rows"))


def _retained_rank_margin(total: int) -> int:
    return max(int(total * KEPT_SHARE), MIN_KEPT_RANKS)


def _ranked_values(
    df: DataFrame, columns: Sequence[str], ranks: Callable[[int, int], tuple[int, int]]
) -> tuple[DataFrame, np.ndarray]:
    """Return the distinct values between each slot's two `ranks`, and each slot's total value count.

    Only the values in range are shuffled.
    """
    lows, highs, rank_offsets, totals = zip(
        *find_value_ranges(df, columns, ranks), strict=True
    )
    values_sql = ", ".join(f"double(`{name}`)" for name in columns)
    values_df = df.selectExpr(
        f"posexplode(array({values_sql})) AS (slot, value)", "1L AS rows"
    )
    in_range_df = values_df.filter(
        col("value").between(
            *(constant_array(bounds)[col("slot")] for bounds in (lows, highs))
        )
    )
    counts_df, metrics = materialise_with_metrics(
        _summed(in_range_df), {"distinct": count("*")}
    )
    first_rank = col("rows_before") + _lookup_by_slot(np.array(rank_offsets))
    return _with_cumulative_counts(counts_df, metrics["distinct"]).select(
        "slot", "value", "rows", first_rank.alias("first")
    ), np.array(totals)


def _summed(values_df: DataFrame) -> DataFrame:
    return values_df.groupBy("slot", "value").agg(F.sum("rows").alias("rows"))


def _with_cumulative_counts(counts_df: DataFrame, size: int) -> DataFrame:
    return (
        ordered_groups(counts_df, ["slot"], ["value"], size)
        .accumulate({"rows": running_sum(col("rows"))})
        .rows
    )


def _sum_per_slot(value: str, num_slots: int) -> Column:
    return expr(
        f"array({', '.join(f'coalesce(sum(if(slot = {slot}, {value}, 0)), 0)' for slot in range(num_slots))})"
    )


def _lookup_by_slot(slot_values: np.ndarray) -> Column:
    return constant_array(slot_values.tolist(), "bigint")[col("slot")]


def _midpoint(lower: float, upper: float) -> float:
    return lower if lower == upper else lower + (upper - lower) / 2
