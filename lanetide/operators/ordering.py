"""Skew-tolerant ordered window computations over groups of any size.

A plain window sends a whole group to one task, which fails when one cell or file holds a third of
the table. `ordered_groups` samples the table and splits only its heavy (skewed) groups into slices
of consecutive rows. Windows run per slice, and the state a slice needs from preceding slices (their
totals and their last few rows) is propagated separately. Results are exact, and the table is
shuffled once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    from_json,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from lanetide.operators.lookup import Lookup
from lanetide.runtime import MAX_SPLITS, get_split_count

MIN_SLICE_ROWS_SETTING = "spark.lanetide.minSliceRows"
MIN_SLICE_ROWS = 1024
MAX_SLICE_ROWS = 1_000_000
# Minimum number of sampled rows between two boundaries, and therefore also a lower bound on the rows between them.
SAMPLES_PER_SLICE = 32
SMALL_SAMPLE_ROWS_SETTING = "spark.lanetide.smallSampleRows"
SMALL_SAMPLE_ROWS = 8192

_SLICE, _GROUP = "_slice", "_group"
_WINDOW_FRAME_ENDS = {"before": -1, "total": Window.unboundedFollowing}
_MICROSECOND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_LOSSLESS_JSON_OPTIONS = {
    "timestampNTZFormat": _MICROSECOND_FORMAT,
    "timestampFormat": f"{_MICROSECOND_FORMAT}XXX",
}


@dataclass(frozen=True)
class RunningAggregate:
    """An input expression, its aggregate function, and a SQL template that merges two partial aggregates."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: str


def running_sum(value: Column) -> RunningAggregate:
    """Define a running sum of the non-null values, which is 0 if there are none."""
    return RunningAggregate(value, F.sum, "coalesce({}, 0) + coalesce({}, 0)")


def running_count(value: Column) -> RunningAggregate:
    """Define a running count of the non-null values."""
    return running_sum(value.isNotNull().cast("long"))


def running_max(value: Column) -> RunningAggregate:
    """Define a running maximum, which is null if there are no values."""
    return RunningAggregate(value, F.max, "greatest({}, {})")


@dataclass(frozen=True)
class OrderedGroups:
    """A DataFrame split into ordered slices. Chained methods share one shuffle; `rows` returns the result.

    `is_heavy` matches the rows of groups that were split, and `heavy_rows` is the input filtered to those rows.
    Expressions to lag or accumulate must reference only input columns.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: _SliceBoundaries
    heavy_rows: DataFrame
    sliced: DataFrame
    layout: tuple[int | str, ...] = ()

    @property
    def is_heavy(self) -> Column:
        return self.cuts.is_heavy

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE)

    @property
    def window(self) -> WindowSpec:
        """The ordered window over a single slice."""
        return Window.partitionBy(*self._piece).orderBy(*self.order)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        """Apply a transformation that adds, replaces or drops columns other than the group and sort keys."""
        return replace(self, sliced=func(self.sliced))

    def in_tasks(
        self, num_partitions: int, keys: Sequence[str] | None = None
    ) -> OrderedGroups:
        """Set the shuffle partition count for `lag`, co-locating unsplit groups that match on the subset `keys`."""
        partition_cols = (
            name for name in self._piece if keys is None or name in (*keys, _SLICE)
        )
        return replace(self, layout=(num_partitions, *partition_cols))

    def accumulate(self, measures: Mapping[str, RunningAggregate]) -> OrderedGroups:
        """Add `<name>_before`, aggregated over the group's preceding rows, and `<name>_total`, over the whole group."""
        partial_df = self.sliced.withColumns(
            _running_aggregate_columns(measures, self.window)
        )
        return replace(self, sliced=self._add_other_slices(partial_df, measures))

    def lag(
        self,
        value: Column,
        names_by_offset: Mapping[int, str],
        measures: Mapping[str, RunningAggregate] | None = None,
    ) -> OrderedGroups:
        """Add one lag column of `value` per entry in `names_by_offset`.

        `measures` are accumulated into `<name>_before` in the same pass.
        """
        measures, is_original_row = measures or {}, isnull("_lead_in")
        padded_df = self.sliced.unionByName(
            self._lead_ins(value, max(names_by_offset, default=1), measures),
            allowMissingColumns=True,
        )
        padded_df = padded_df.repartition(*self.layout) if self.layout else padded_df
        window = self.window
        lag_input = when(is_original_row, value).otherwise(col("_lagged"))
        window_cols = {
            name: F.lag("_lagged", offset).over(window)
            for offset, name in names_by_offset.items()
        }
        for name, measure in measures.items():
            agg_input = when(is_original_row, measure.value).otherwise(
                col(f"{name}_before")
            )
            preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
            window_cols[f"{name}_before"] = measure.aggregate(agg_input).over(
                preceding_window
            )
        lagged_df = (
            padded_df.withColumn("_lagged", lag_input)
            .withColumns(window_cols)
            .filter(is_original_row)
        )
        output_cols = (
            f"`{name}`" for name in (*self.sliced.columns, *names_by_offset.values())
        )
        combine_templates = {
            f"{name}_before": measure.combine for name, measure in measures.items()
        }
        total_exprs = (
            f"{template.format('NULL', name)} AS {name}"
            for name, template in combine_templates.items()
        )
        return replace(self, sliced=lagged_df.selectExpr(*output_cols, *total_exprs))

    def per_slice(
        self, aggregates: Mapping[str, Column]
    ) -> tuple[DataFrame, WindowSpec]:
        """Return the keys and `aggregates` of each slice, and a window over the group's preceding slices."""
        agg_df = self.sliced.groupBy(*self.keys, _SLICE).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        return agg_df, Window.partitionBy(*self.keys).orderBy(_SLICE).rowsBetween(
            Window.unboundedPreceding, -1
        )

    def within(
        self,
        subkeys: Sequence[str],
        build_cols: Callable[[WindowSpec], Mapping[str, Column]],
    ) -> OrderedGroups:
        """Add window columns partitioned by slice and `subkeys`. The window is complete only for unsplit groups."""
        window = Window.partitionBy(*self._piece, *subkeys)
        partitioned_df = self.sliced.repartition(*(self.layout or self._piece))
        return replace(
            self, sliced=partitioned_df.withColumns(dict(build_cols(window)))
        )

    def attach(self, lookup: Lookup) -> OrderedGroups:
        """Join a lookup on the group keys. A large lookup is replicated per slice to avoid reshuffling the rows."""
        if lookup.fits_broadcast:
            return self.transform(lookup.attach)
        lookup_df = lookup.values
        if _SLICE in self._piece:
            lookup_df = self.cuts.count_passed(lookup_df, [], "_first", compare="<")
            lookup_df = self.cuts.count_passed(lookup_df, [], "_last")
            lookup_df = lookup_df.withColumn(
                _SLICE, F.expr("explode(sequence(_first, _last))")
            ).drop("_first", "_last")
        return replace(
            self,
            sliced=self.sliced.join(lookup_df.hint("merge"), list(self._piece), "left"),
        )

    @property
    def _piece(self) -> tuple[str, ...]:
        """The partition keys. Without boundaries the slice id is constant and would only hinder shuffle reuse."""
        return (*self.keys, _SLICE) if self.cuts.points else self.keys

    def _lead_ins(
        self, value: Column, max_lag: int, measures: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        """Build the overlap rows to prepend to each slice from the trailing values of preceding slices.

        The last overlap row also carries those slices' totals. Both come from one scan of the heavy rows, as a
        branch of the consuming query plan, so nothing is materialised.
        """
        input_cols = {"_lagged": value} | {
            f"{name}_before": measure.value for name, measure in measures.items()
        }
        totals = {
            f"{name}_before": measure.aggregate(col(f"{name}_before"))
            for name, measure in measures.items()
        }
        projected_df = self.heavy_rows.withColumns(input_cols).select(
            *self.keys, _SLICE, *self.order, *input_cols
        )
        desc_window = Window.partitionBy(*self._piece).orderBy(*map(desc, self.order))
        full_window = desc_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        slice_totals = {name: total.over(full_window) for name, total in totals.items()}
        tail_df = projected_df.withColumns(
            slice_totals | {"_lead_in": row_number().over(desc_window)}
        ).filter(f"_lead_in <= {max_lag}")

        # Only the last row of each slice shares a window partition with those of the group's other slices.
        running_window = Window.partitionBy(
            *self.keys, F.expr(f"if(_lead_in = 1, NULL, {_SLICE})")
        ).orderBy(_SLICE)
        cumulative_df = tail_df.withColumns(
            {name: total.over(running_window) for name, total in totals.items()}
        )
        replicated_df = cumulative_df.withColumn(
            "_ahead",
            F.expr(f"explode(sequence(1, {math.ceil(max_lag / SAMPLES_PER_SLICE)}))"),
        )
        masked_totals = {
            name: when(F.expr("_lead_in = 1 AND _ahead = 1"), col(name))
            for name in totals
        }
        return replicated_df.withColumns(
            masked_totals | {_SLICE: col(_SLICE) + col("_ahead")}
        ).drop("_ahead")

    def _add_other_slices(
        self, partial_df: DataFrame, measures: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        """Merge each slice's partial aggregates with the totals of the group's other slices."""
        # Join on hashes because the keys may be long. The second hash guards against collisions.
        join_keys = {
            _GROUP: _group_hash(self.keys),
            "_check": _group_hash(self.keys, "hash"),
            _SLICE: _SLICE,
        }
        totals_df = self.heavy_rows.groupBy(
            *(F.expr(expr).alias(name) for name, expr in join_keys.items())
        ).agg(
            *(
                measure.aggregate(measure.value).alias(name)
                for name, measure in measures.items()
            )
        )
        slice_measures = {
            name: replace(measure, value=col(name))
            for name, measure in measures.items()
        }
        cross_slice_cols = _running_aggregate_columns(
            slice_measures, Window.partitionBy(_GROUP, "_check").orderBy(_SLICE)
        )
        # Safe to broadcast: at most two narrow rows per boundary, and `MAX_SPLITS` limits the number of boundaries.
        cross_slice_df = totals_df.withColumns(cross_slice_cols).selectExpr(
            *(
                f"`{name}` AS `_other_{name}`"
                for name in (*join_keys, *cross_slice_cols)
            )
        )

        merged_cols = {}
        for name, measure in measures.items():
            merged_cols[f"{name}_before"] = F.expr(
                measure.combine.format(f"_other_{name}_before", f"{name}_before")
            )
            merged_cols[f"{name}_total"] = F.expr(
                f"coalesce(_other_{name}_total, {name}_total)"
            )
        join_condition = F.expr(
            " AND ".join(
                f"{expr} = `_other_{name}`" for name, expr in join_keys.items()
            )
        )
        return (
            partial_df.join(broadcast(cross_slice_df), join_condition, "left")
            .withColumns(merged_cols)
            .drop(*cross_slice_df.columns)
        )


def ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    row_count: int | None = None,
) -> OrderedGroups:
    """Group `df` by one or more `keys` and split the heavy groups into ordered slices.

    `order_by` sorts ascending with nulls first and must be unique within a group. `df` is scanned up to three
    times, so materialise it first if it is expensive. It is also counted, unless an approximate `row_count` is given.
    """
    boundaries = _SliceBoundaries.choose(
        df, keys, order_by, df.count() if row_count is None else row_count
    )
    sliced_df = boundaries.count_passed(df, order_by, _SLICE)
    return OrderedGroups(
        tuple(keys),
        tuple(order_by),
        boundaries,
        sliced_df.filter(boundaries.is_heavy),
        sliced_df,
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group.

    Spark also applies a rank limit of up to 1000 before the shuffle, so a heavy group shuffles only
    `n` rows per input partition.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(f"_rank <= {n}").drop("_rank")


def _group_hash(keys: Sequence[str], hash_function: str = "xxhash64") -> str:
    """Build SQL that hashes the keys. Spark's hashes skip nulls, so each key's null flag is hashed as well."""
    return f"{hash_function}({', '.join(f'`{key}`, `{key}` IS NULL' for key in keys)})"


def _running_aggregate_columns(
    measures: Mapping[str, RunningAggregate], window: WindowSpec
) -> dict[str, Column]:
    frames = {
        scope: window.rowsBetween(Window.unboundedPreceding, end)
        for scope, end in _WINDOW_FRAME_ENDS.items()
    }
    aggregates = {
        name: measure.aggregate(measure.value) for name, measure in measures.items()
    }
    return {
        f"{name}_{scope}": aggregate.over(frame)
        for name, aggregate in aggregates.items()
        for scope, frame in frames.items()
    }


@dataclass(frozen=True)
class _SliceBoundaries:
    """The sorted slice start points, serialised as JSON, and a predicate matching the groups they split.

    Boundaries are literals, so slice assignment is deterministic across task retries. Groups are identified by hash.
    """

    group: str
    schema: StructType
    points: list[str]
    is_heavy: Column

    @classmethod
    def choose(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str], row_count: int
    ) -> _SliceBoundaries:
        """Choose roughly evenly spaced boundaries from each group's sample. Groups with too few samples stay unsplit.

        Hash-based sampling, on the row id where available, lets Spark discard the other rows at the scan.
        """
        spark = df.sparkSession
        hash_sql = _group_hash(keys)
        min_slice_rows = int(
            spark.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS))
        )
        slice_rows = max(
            min(row_count / get_split_count(spark), MAX_SLICE_ROWS),
            row_count / MAX_SPLITS,
            min_slice_rows,
        )
        sample_hash = xxhash64(
            *keys, *(["row_id"] if "row_id" in order_by else order_by)
        )
        sample_interval = math.ceil(slice_rows / SAMPLES_PER_SLICE)
        sample_df = df.filter(sample_hash % sample_interval == 0).select(
            F.expr(hash_sql).alias(_GROUP), *order_by
        )

        boundaries = (
            list(
                _select_boundaries(
                    _collect_boundary_candidates(sample_df, row_count / sample_interval)
                )
            )
            if row_count > slice_rows
            else []
        )
        heavy_hashes = ", ".join(
            dict.fromkeys(str(boundary.hashed) for boundary in boundaries)
        )
        is_heavy = F.expr(f"{hash_sql} IN ({heavy_hashes})" if boundaries else "false")
        return cls(
            hash_sql,
            sample_df.schema,
            [boundary.point for boundary in boundaries],
            is_heavy,
        )

    def count_passed(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        output_col: str,
        compare: str = "<=",
    ) -> DataFrame:
        """Add `output_col`, the number of boundaries at or before each row by group and `order_by`; 0 if unsplit.

        The binary search uses one projection per bit so that it stays in generated code. Each step
        embeds only the boundaries it could compare against.
        """
        point_schema = StructType(
            [self.schema[column] for column in (_GROUP, *order_by)]
        )
        point = struct(F.expr(self.group).alias(_GROUP), *order_by)
        result_df = df.withColumns(
            {"_point": when(self.is_heavy, point), output_col: lit(0)}
        )
        for bit in reversed(range(len(self.points).bit_length())):
            midpoints = f"[{','.join(self.points[2**bit - 1 :: 2 ** (bit + 1)])}]"
            result_df = result_df.withColumn(
                "_midpoints",
                from_json(
                    lit(midpoints), ArrayType(point_schema), _LOSSLESS_JSON_OPTIONS
                ),
            )
            result_df = result_df.withColumn(
                output_col,
                F.expr(
                    f"2 * {output_col} + if(get(_midpoints, {output_col}) {compare} _point, 1, 0)"
                ),
            )
        return result_df.drop("_point", "_midpoints")


def _collect_boundary_candidates(
    sample_df: DataFrame, expected_rows: float
) -> list[Row]:
    """Collect candidate boundaries from the sorted sample, each with the number of `rows` up to the next.

    In a small sample every row is a candidate, which takes one stage and no shuffle. The limit caps what is collected
    even if the sample is far larger than expected; it is then downsampled like any large sample.
    """
    limit = int(
        sample_df.sparkSession.conf.get(
            SMALL_SAMPLE_ROWS_SETTING, str(SMALL_SAMPLE_ROWS)
        )
    )
    if expected_rows < limit:
        point = to_json(struct(*sample_df.columns), _LOSSLESS_JSON_OPTIONS).alias(
            "point"
        )
        head_df = sample_df.orderBy(*sample_df.columns).limit(limit)
        candidates = head_df.select(
            col(_GROUP).alias("hashed"), point, lit(1).alias("rows")
        ).collect()
        if len(candidates) < limit:
            return list(dict.fromkeys(candidates))
    return _downsample_boundary_candidates(sample_df)


def _downsample_boundary_candidates(sample_df: DataFrame) -> list[Row]:
    """Reduce a sample of any size to one candidate per slice and one per range partition.

    The sort is range-partitioned, so a heavy group's sample is spread across tasks like any other rows.
    """
    # A global sort reads its input twice. After `distinct`, Spark rereads shuffle output instead of the whole input.
    sorted_df = (
        sample_df.distinct()
        .orderBy(*sample_df.columns)
        .withColumn("_place", monotonically_increasing_id())
    )
    min_point = F.min(struct(*sample_df.columns))
    candidates_df = sorted_df.groupBy(F.expr(f"_place DIV {SAMPLES_PER_SLICE}")).agg(
        min_point[_GROUP].alias("hashed"),
        to_json(min_point, _LOSSLESS_JSON_OPTIONS).alias("point"),
        count("*").alias("rows"),
    )
    return sorted(candidates_df.collect())


def _select_boundaries(candidates: Iterable[Row]) -> Iterator[Row]:
    """Yield candidates at least `SAMPLES_PER_SLICE` samples past their group's first candidate or previous boundary."""
    for _, group_candidates in groupby(candidates, lambda candidate: candidate.hashed):
        samples_in_slice = 0
        for candidate in group_candidates:
            if samples_in_slice >= SAMPLES_PER_SLICE:
                yield candidate
                samples_in_slice = 0
            samples_in_slice += candidate.rows
