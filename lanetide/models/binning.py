"""Convert rows into blocks of bit-packed bins, for any number of training sets in one pass.

Python workers import this module, so it avoids importing MLlib, which takes seconds to load on each worker.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from lanetide.errors import DataCheckError
from lanetide.models.packed_bins import PackedLayout
from lanetide.operators.reshape import without_whole_stage_codegen
from lanetide.runtime import materialise

# Thresholds come from a sample of about this many rows, or the bin count squared if larger. Training uses all rows.
THRESHOLD_ROWS = 10_000
# Up to this many thresholds, comparing a value with each of them is faster than a binary search.
COMPARED_THRESHOLDS = 255
BLOCK_ROWS = 60_000
# Rows with identical bins reach the same leaf of every tree. They are merged if all their bins fit in this many bits.
MERGED_BITS = 22

_BLOCKS = "fit bigint, number bigint, bins binary, residuals binary, hashes binary"
# A low-discrepancy sequence that spreads blocks evenly over [0, 1), even when each partition has only a few.
_SPREAD = "(origin * 0.7548776662466927D + number * 0.6180339887498949D) % 1"


@dataclass(frozen=True)
class TrainingView:
    """A training set defined in SQL over a table: `slots` has one expression per feature and `fitted` filters rows."""

    slots: Sequence[str]
    fitted: str = "true"


@dataclass(frozen=True)
class BinSpec:
    """A view's row count and per-feature bin `thresholds`. Labels are quantised to integer multiples of `unit`."""

    view: TrainingView
    rows: int
    unit: float
    thresholds: Sequence[np.ndarray]


@dataclass(frozen=True)
class Binning:
    """One independently fitted `BinSpec` per training set. `categories` holds each nominal feature's cardinality."""

    scales: Sequence[BinSpec]
    categories: np.ndarray
    draws_rows: bool

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        labels: DataFrame,
        views: Sequence[TrainingView],
        max_bins: int,
        seed: int,
        subsample: bool,
    ) -> Binning:
        """Compute a bin spec for each view. `labels` must have the same rows as `rows`, but may omit the features."""
        aggs = (
            "count_if({})",
            "count(if({}, label, NULL))",
            "sum(if({}, label * label, NULL))",
        )
        stats = list(
            batched(
                labels.selectExpr(
                    *(agg.format(v.fitted) for v in views for agg in aggs)
                ).first(),
                3,
            )
        )
        if not all(
            0 < count == label_count and math.isfinite(sum_sq)
            for count, label_count, sum_sq in stats
        ):
            raise DataCheckError(
                "a model needs rows to fit on, each with a finite target"
            )
        cutoffs = [
            math.ceil(min(max(max_bins**2, THRESHOLD_ROWS) / count, 1) * 2**52)
            for count, *_ in stats
        ]
        hash_expr = f"pmod(xxhash64(row_id, 'thresholds:{seed}'), {2**52})"
        slots = _distinct_slots(views)
        flags = (
            f"({view.fitted}) AND {hash_expr} < {cutoffs[i]} AS drawn_{i}"
            for i, view in enumerate(views)
        )
        sample = (
            rows.filter(f"{hash_expr} < {max(cutoffs)}")
            .selectExpr(*_cast_to_doubles(slots), *flags)
            .toArrow()
        )
        specs = []
        for i, (view, (count, _, sum_sq)) in enumerate(zip(views, stats, strict=True)):
            subset = sample.filter(sample[f"drawn_{i}"])
            subset = (
                subset
                or rows.filter(view.fitted)
                .selectExpr(*_cast_to_doubles(slots))
                .limit(THRESHOLD_ROWS)
                .toArrow()
            )
            # The square root bounds any sum of residuals, so sums stay within a double's 53 bits of precision.
            unit = math.ldexp(1, math.frexp(math.sqrt(count * sum_sq))[1] - 52)
            thresholds = [
                _compute_thresholds(subset[slots.index(slot)].to_numpy(), max_bins)
                for slot in view.slots
            ]
            specs.append(BinSpec(view, count, unit, thresholds))
        cardinalities = np.zeros(len(views[0].slots), int)
        for slot in (
            rows.schema["features"]
            .metadata.get("ml_attr", {})
            .get("attrs", {})
            .get("nominal", [])
        ):
            cardinalities[slot["idx"]] = slot["num_vals"]
        return cls(specs, cardinalities, subsample)

    @cached_property
    def packing(self) -> PackedLayout:
        threshold_counts = np.max(
            [list(map(len, spec.thresholds)) for spec in self.scales], axis=0
        )
        return PackedLayout.of(
            np.where(self.categories, self.categories, threshold_counts + 1).tolist()
        )

    @property
    def merges_rows(self) -> bool:
        """Whether rows with identical bins are pre-aggregated. Each residual is then a (count, sum) histogram cell."""
        return not self.draws_rows and sum(self.packing.bits) <= MERGED_BITS

    @property
    def size_bytes(self) -> int:
        """Size of the bins and two rounds of residuals across all training sets. An upper bound if rows are merged."""
        if self.merges_rows:
            return sum(
                min(spec.rows, math.prod(self.packing.sizes)) for spec in self.scales
            ) * (4 + 32)
        return sum(spec.rows for spec in self.scales) * (4 * self.packing.width + 16)

    def blocks(self, rows: DataFrame, num_partitions: int, stored: bool) -> RDD:
        """Return an RDD with the `_BLOCKS` schema, with each training set in as few partitions as its share allows.

        The order is deterministic, so a recomputed block still aligns with its residuals. If `rows` is not
        materialised (`stored` is false), its order may change on recomputation, so the blocks are materialised instead.
        """
        views = [spec.view for spec in self.scales]
        train_df = rows.filter(" OR ".join(f"({view.fitted})" for view in views))
        flags = (f"{view.fitted} AS fitted_{i}" for i, view in enumerate(views))
        input_df = train_df.selectExpr(
            *_cast_to_doubles(_distinct_slots(views)),
            *flags,
            "label",
            "hash(row_id, 'rows') AS hash",
        )
        packed = (
            self._merged(input_df)
            if self.merges_rows
            else input_df.mapInArrow(self._pack, _BLOCKS)
        )
        packed = packed.withColumn("origin", spark_partition_id())
        packed = packed if stored else materialise(packed)
        partition_id = expr(f"int((fit + {_SPREAD}) * {num_partitions} / {len(views)})")
        return (
            packed.repartitionById(num_partitions, partition_id)
            .sortWithinPartitions("fit", "origin", "number")
            .rdd
        )

    def _merged(self, columns: DataFrame) -> DataFrame:
        encoded = columns.mapInArrow(
            self._code, "fit bigint, bins int, residual double"
        )
        merged = encoded.groupBy("fit", "bins").agg(
            F.count("*").alias("rows"), F.sum("residual").alias("residual")
        )
        return merged.sortWithinPartitions("fit", "bins").mapInArrow(
            _pack_merged, _BLOCKS
        )

    def _code(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fit, (bins,), residuals, _ in self._parts(batches):
            yield pa.record_batch(
                {
                    "fit": np.full(len(bins), fit),
                    "bins": bins.view(np.int32),
                    "residual": residuals,
                }
            )

    def _pack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_into_blocks(self._parts(batches))

    def _parts(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (training set index, packed bins, residuals, row hashes) for each batch and training set."""
        uses_by_slot = {
            slot: [] for slot in _distinct_slots([spec.view for spec in self.scales])
        }
        for fit, spec in enumerate(self.scales):
            for feature, slot in enumerate(spec.view.slots):
                uses_by_slot[slot].append((fit, feature))
        binners = [
            _ColumnBinner([self.scales[fit].thresholds[i] for fit, i in uses])
            for uses in uses_by_slot.values()
        ]
        for batch in filter(len, batches):
            bins = {}
            for column, (uses, binner) in enumerate(
                zip(uses_by_slot.values(), binners, strict=True)
            ):
                values = batch[column].to_numpy()
                binned = (
                    [values] * len(uses)
                    if self.categories[uses[0][1]]
                    else binner.bins(values)
                )
                bins.update(zip(uses, binned, strict=True))
            labels = batch["label"].to_numpy(zero_copy_only=False)
            hashes = batch["hash"].to_numpy()
            for fit, spec in enumerate(self.scales):
                row_idx = np.flatnonzero(
                    batch[f"fitted_{fit}"].to_numpy(zero_copy_only=False)
                )
                packed = self.packing.pack(
                    [bins[fit, feature] for feature in range(len(self.categories))]
                )
                hash_idx = row_idx if self.draws_rows else row_idx[:0]
                yield fit, packed.take(row_idx, axis=1, mode="wrap"), np.rint(
                    labels[row_idx] / spec.unit
                ), hashes[hash_idx]


class _ColumnBinner:
    """Bins one column by several threshold lists. Lists are deduplicated, and long ones share one binary search."""

    def __init__(self, thresholds: Sequence[np.ndarray]) -> None:
        self.keys = [edges.tobytes() for edges in thresholds]
        self.distinct = dict(zip(self.keys, thresholds, strict=True))
        self.union = np.unique(np.concatenate(thresholds))
        self.ranks = {
            key: np.r_[0, edges.searchsorted(self.union, "right")]
            for key, edges in self.distinct.items()
        }

    def bins(self, values: np.ndarray) -> list[np.ndarray]:
        if sum(map(len, self.distinct.values())) > COMPARED_THRESHOLDS:
            union_bins = self.union.searchsorted(values)
            bins_by_key = {
                key: ranks.astype(np.uint32).take(union_bins)
                for key, ranks in self.ranks.items()
            }
        else:
            comparisons = (
                (key, values > edges[:, None]) for key, edges in self.distinct.items()
            )
            bins_by_key = {
                key: is_above.view(np.uint8).sum(axis=0, dtype=np.uint8)
                for key, is_above in comparisons
            }
        return [bins_by_key[key] for key in self.keys]


def _pack_merged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def split_by_training_set() -> (
        Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]
    ):
        for batch in batches:
            fits, bins, counts, sums = (column.to_numpy() for column in batch.columns)
            for fit in np.unique(fits).tolist():
                mask = fits == fit
                yield fit, bins[None, mask].astype(np.uint32), counts[mask] + 1j * sums[
                    mask
                ], np.empty(0, np.uint32)

    return _merge_into_blocks(split_by_training_set())


def _merge_into_blocks(
    parts: Iterable[tuple[int, np.ndarray, np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Concatenate each training set's parts into rows with the `_BLOCKS` schema."""
    buffers = defaultdict(list)
    block_ids = defaultdict(int)

    def flush_block(fit: int) -> pa.RecordBatch:
        block_ids[fit] += 1
        arrays = [
            [np.concatenate(chunks, axis=-1).tobytes()]
            for chunks in zip(*buffers.pop(fit), strict=True)
        ]
        return pa.record_batch(
            [[fit], [block_ids[fit]], *arrays],
            names=["fit", "number", "bins", "residuals", "hashes"],
        )

    for fit, bins, residuals, hashes in parts:
        if len(residuals):
            buffers[fit].append((bins, residuals, hashes))
            if sum(len(chunk) for _, chunk, _ in buffers[fit]) >= BLOCK_ROWS:
                yield flush_block(fit)
    yield from map(flush_block, list(buffers))


def _distinct_slots(views: Sequence[TrainingView]) -> list[str]:
    return list(dict.fromkeys(slot for view in views for slot in view.slots))


def _cast_to_doubles(slots: Sequence[str]) -> list[str]:
    return [
        f"double({slot if i else without_whole_stage_codegen(slot)}) AS _{i}"
        for i, slot in enumerate(slots)
    ]


def _compute_thresholds(sample: np.ndarray, max_bins: int) -> np.ndarray:
    """Return bin thresholds at the midpoints between adjacent distinct values.

    With more than `max_bins` distinct values, keep the midpoints that best approximate equal-frequency bins.
    """
    values, counts = np.unique(sample, return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= max_bins:
        return midpoints
    cuts = np.arange(1, max_bins)
    nearest_indices = (counts.cumsum() - counts / 2)[1:].searchsorted(
        cuts * len(sample) / max_bins, side="right"
    )
    distinct_indices = np.maximum.accumulate(nearest_indices - cuts) + cuts
    return midpoints[distinct_indices[distinct_indices < len(midpoints)]]
