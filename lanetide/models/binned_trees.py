"""Regression trees on binned rows, one per training set, built with one Spark histogram aggregation per level.

Histogram sums are exact, so the trees do not depend on how the rows are partitioned.
"""

from __future__ import annotations

import gc
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce
from itertools import groupby, starmap
from operator import add

import numpy as np
from pyspark import RDD
from pyspark.sql import Row

from lanetide.models.packed_bins import PackedLayout

# Maximum number of histogram cells (16 bytes each) that a task fills in one pass.
MAX_TASK_CELLS = 2**22
# Histograms with more cells than this are searched for splits on executors and never collected to the driver.
MAX_COLLECTED_CELLS = 2**19
# Split search processes the nodes of a level in batches of about this many cells.
SEARCHED_CELLS = 2**15
# Up to this depth, evaluating every split on all rows is faster than looking up the split for each row.
COMPARED_LEVELS = 6

# Indices are always in range here, and "wrap" is the fastest mode.
_take = partial(np.take, mode="wrap")


@dataclass(frozen=True)
class Block:
    """A block of rows from training set `fit`: their packed `bins` and, when subsampling, their row ID hashes."""

    fit: int
    bins: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, width: int, row: Row) -> Block:
        """Decode a block from its binary columns. Each packed row is `width` 32-bit words wide."""
        bins = np.frombuffer(row.bins, np.uint32).reshape(width, -1)
        return cls(row.fit, bins, np.frombuffer(row.hashes, np.uint32))


# (block, residuals) pairs, ordered by training set.
Rows = Iterable[tuple[Block, np.ndarray]]


@dataclass(frozen=True)
class Split:
    """A split on one feature. `left` is a histogram cell with the left child's row count and residual sum.

    For an ordered feature, bins up to and including `cut` go left. For a nominal feature, those in `categories` do.
    """

    feature: int
    gain: float
    cut: int
    categories: list[int] | None
    left: complex


@dataclass
class Node:
    """A tree node, stored in a level-order list. A split node's children are at `left_child` and `left_child + 1`."""

    total: complex = 0j
    split: Split | None = None
    left_child: int = -1

    @property
    def mean(self) -> float:
        return self.total.imag / max(self.total.real, 1)


@dataclass(frozen=True)
class FlatTree:
    """An array-based tree that routes all rows of a block to their leaves. A leaf points to itself.

    `lines` maps each node to its split feature's index in `features`. The first `compared` levels have no nominal
    splits.
    """

    packing: PackedLayout
    depth: int
    compared: int
    features: list[int]
    lines: np.ndarray
    cuts: list[int]
    left_children: np.ndarray
    goes_right: np.ndarray

    @classmethod
    def of(cls, nodes: list[Node], layout: PackedLayout) -> FlatTree:
        n_bins = max(layout.sizes)
        features = {}
        nominal_ids = []
        depths = [0] * len(nodes)
        feature_indices = [0] * len(nodes)
        cuts = [n_bins] * len(nodes)
        children = [*range(len(nodes))]
        for node_id, node in enumerate(nodes):
            if split := node.split:
                feature_indices[node_id] = features.setdefault(
                    split.feature, len(features)
                )
                cuts[node_id], children[node_id] = split.cut, node.left_child
                depths[node.left_child] = depths[node.left_child + 1] = (
                    depths[node_id] + 1
                )
                if split.categories:
                    nominal_ids.append(node_id)
        goes_right = np.arange(n_bins) > np.array(cuts)[:, None]
        for node_id in nominal_ids:
            goes_right[node_id] = True
            goes_right[node_id, nodes[node_id].split.categories] = False
        compared_levels = min(
            COMPARED_LEVELS, depths[-1], *(depths[node_id] for node_id in nominal_ids)
        )
        split_arrays = (
            np.array(feature_indices),
            cuts,
            np.array(children),
            np.packbits(goes_right, axis=1),
        )
        return cls(layout, depths[-1], compared_levels, list(features), *split_arrays)

    def look_up(
        self, values: np.ndarray, rows: Rows
    ) -> Iterator[tuple[Block, np.ndarray, np.ndarray]]:
        """Yield each block, its residuals and each row's leaf value. `values` is indexed by node ID."""
        goes_right = np.unpackbits(self.goes_right, axis=1)
        all_ids = np.arange(2 << self.compared, dtype=np.uint8)
        is_direct = self.compared == self.depth and values.dtype == np.uint8
        for block, residuals in rows:
            bins = self.packing.unpack(block.bins, self.features)
            current = np.broadcast_to(
                self._compare(bins, values if is_direct else all_ids, 0, self.compared),
                len(residuals),
            )
            if self.depth > self.compared:
                current, offsets, row_indices = (
                    current.astype(np.intp),
                    self.lines * len(current),
                    np.arange(len(current)),
                )
                for _ in range(self.compared, self.depth):
                    bin_offsets = _take(offsets, current)
                    branch_offsets = current * goes_right.shape[1]
                    bin_offsets += row_indices
                    branch_offsets += _take(bins, bin_offsets)
                    current = _take(self.left_children, current)
                    current += _take(goes_right, branch_offsets)
            yield block, residuals, current if is_direct else _take(values, current)

    def _compare(
        self, bins: np.ndarray, values: np.ndarray, node_id: int, levels: int
    ) -> np.ndarray:
        """Return the byte in `values` for the node each row reaches after descending `levels` levels from `node_id`."""
        child = self.left_children[node_id]
        if not levels or child == node_id:
            return values[node_id]
        left, right = (
            self._compare(bins, values, child_id, levels - 1)
            for child_id in (child, child + 1)
        )
        result = (bins[self.lines[node_id]] > self.cuts[node_id]).view(np.uint8)
        result *= np.subtract(right, left)
        result += left
        return result


@dataclass(frozen=True)
class SplitConstraints:
    """Constraints that a split must satisfy. Gain is the variance reduction per row of the node being split."""

    packing: PackedLayout
    is_nominal: np.ndarray
    min_leaf_rows: int
    min_gain: float

    def best_splits(
        self, histograms: np.ndarray, feature_mask: np.ndarray
    ) -> list[Split | None]:
        """Return each node's best split among the features in `feature_mask`, taking the first in a tie.

        Categories are ordered by mean residual.
        """
        batch_size = max(SEARCHED_CELLS // self.packing.cells, 1)
        batches = (
            slice(start, start + batch_size)
            for start in range(0, len(histograms), batch_size)
        )
        return [
            split
            for batch in batches
            for split in self._search(histograms[batch].copy(), feature_mask[batch])
        ]

    def _search(self, cells: np.ndarray, mask: np.ndarray) -> Iterator[Split | None]:
        layout, orders = self.packing, {}
        for feature in np.flatnonzero(self.is_nominal):
            hist = cells[:, layout.span(feature)]
            orders[feature] = np.where(
                hist.real > 0, hist.imag / np.maximum(hist.real, 1), np.inf
            ).argsort(kind="stable")
            hist[:] = np.take_along_axis(hist, orders[feature], axis=1)
        total = cells[:, layout.span(0)].sum(axis=1, keepdims=True)
        # Each feature's cells sum to the total, so subtracting it resets the cumulative sum at feature boundaries.
        cells[:, layout.starts[1:]] -= total
        left = cells.cumsum(axis=1)
        right = total - left
        features = np.repeat(np.arange(len(layout.sizes)), layout.sizes)
        with np.errstate(divide="ignore", invalid="ignore"):
            gains = (
                left.real
                * right.real
                * ((left.imag / left.real - right.imag / right.real) / total.real) ** 2
            )
        gains = np.where(
            mask[:, features]
            & (np.minimum(left.real, right.real) >= self.min_leaf_rows),
            gains,
            0,
        )
        for node, best in enumerate(gains.argmax(axis=1).tolist()):
            gain = gains.item(node, best)
            feature = features.item(best)
            cut = best - layout.starts[feature]
            categories = (
                sorted(orders[feature][node, : cut + 1].tolist())
                if feature in orders
                else None
            )
            meets_min_gain = gain > 0 and gain >= self.min_gain
            yield (
                Split(feature, gain, cut, categories, left.item(node, best))
                if meets_min_gain
                else None
            )


@dataclass
class TreeBuilder:
    """Builds a tree level by level. `level` holds the node IDs of the current (deepest) level.

    Samples `row_fraction` of the rows per tree and `column_fraction` of the features per node.
    """

    rules: SplitConstraints
    row_fraction: float
    column_fraction: float
    source: np.random.Generator

    def __post_init__(self) -> None:
        self.scrambler = np.uint32(self.source.integers(2**32) | 1)
        self.nodes, self.level, self.parents = [Node()], [0], None

    @property
    def smaller(self) -> np.ndarray:
        """Indices into `level` of each parent's smaller child."""
        row_counts = np.reshape(
            [self.nodes[node_id].total.real for node_id in self.level], (-1, 2)
        )
        return 2 * np.arange(len(row_counts)) + row_counts.argmin(axis=1)

    @property
    def divisible(self) -> list[int]:
        """Indices into `level` of the nodes with enough rows to split into two leaves."""
        return [
            i
            for i, node_id in enumerate(self.level)
            if self.nodes[node_id].total.real >= 2 * self.rules.min_leaf_rows
        ]

    def counter(self, selected: Sequence[int]) -> Callable[[Rows], np.ndarray]:
        """Return a function that computes a partition's histograms for the `selected` nodes of the current level."""
        flat_tree = FlatTree.of(self.nodes, self.rules.packing)
        node_ids = [self.level[i] for i in selected]
        return partial(
            _compute_histograms, flat_tree, node_ids, self.row_fraction, self.scrambler
        )

    def draw_features(self) -> np.ndarray:
        masks = np.zeros((len(self.level), len(self.rules.is_nominal)), bool)
        for mask in masks:
            mask[
                self.source.permutation(len(mask))[
                    : math.ceil(self.column_fraction * len(mask))
                ]
            ] = True
        return masks

    def divide_counted(self, collected: np.ndarray) -> None:
        """Split the current level using the `collected` histograms of the root or the `smaller` children.

        Each larger sibling's histogram is derived by subtraction from its parent's.
        """
        histograms = collected
        if self.parents is not None:
            histograms = np.empty((len(self.level), collected.shape[1]), complex)
            smaller = self.smaller
            histograms[smaller], histograms[smaller ^ 1] = (
                collected,
                self.parents - collected,
            )
        splits = self.rules.best_splits(histograms, self.draw_features())
        self.divide(splits)
        if 0 < len(self.level) // 2 * collected.shape[1] <= MAX_COLLECTED_CELLS:
            self.parents = histograms[[split is not None for split in splits]]

    def divide(self, splits: Sequence[Split | None]) -> None:
        first_child_id = len(self.nodes)
        for node_id, split in zip(self.level, splits, strict=True):
            if split:
                node = self.nodes[node_id]
                node.split, node.left_child = split, len(self.nodes)
                self.nodes += [Node(split.left), Node(node.total - split.left)]
        self.level, self.parents = list(range(first_child_id, len(self.nodes))), None


@dataclass
class MultiTreeBuilder:
    """Fits one tree to the residuals of each training set in `rows`. Trees grow in lockstep to share Spark jobs."""

    rows: RDD
    trees: Sequence[TreeBuilder]

    def __post_init__(self) -> None:
        layout = self.trees[0].rules.packing
        num_sets = len(self.trees)
        num_partitions = self.rows.getNumPartitions()
        self.cells, self.tasks_per_tree = (
            layout.cells,
            math.ceil((num_partitions - 1) / num_sets) + 1,
        )
        self.roots = self._collect(dict.fromkeys(range(num_sets), [0]))
        for fit, root in self.roots.items():
            self.trees[fit].nodes[0].total = complex(root[0, layout.span(0)].sum())

    def grow(self, max_depth: int) -> list[list[Node]]:
        for level in range(max_depth):
            smaller_children = {
                fit: tree.smaller
                for fit, tree in enumerate(self.trees)
                if tree.parents is not None
            }
            histograms = self._collect(smaller_children) if level else self.roots
            self._divide_in_tasks(
                [
                    fit
                    for fit, tree in enumerate(self.trees)
                    if tree.level and fit not in histograms
                ]
            )
            for fit in list(histograms):
                self.trees[fit].divide_counted(histograms.pop(fit))
        return [tree.nodes for tree in self.trees]

    def _collect(self, selected: Mapping[int, Sequence[int]]) -> dict[int, np.ndarray]:
        """Collect the histograms of the `selected` nodes in each tree's current level to the driver."""
        totals = {
            fit: np.zeros((len(nodes), self.cells), complex)
            for fit, nodes in selected.items()
        }
        if (
            self.tasks_per_tree * sum(total.size for total in totals.values())
            > MAX_TASK_CELLS
        ):
            for (fit, batch), histograms in self._summed(
                selected, lambda histograms, *_: histograms
            ):
                totals[fit][batch] = histograms
        elif selected:
            for fit, histograms in self._per_task(selected).collect():
                totals[fit] += histograms
        return totals

    def _divide_in_tasks(self, fits: Sequence[int]) -> None:
        rules = [tree.rules for tree in self.trees]
        feature_masks = {fit: self.trees[fit].draw_features() for fit in fits}
        splits = {fit: [None] * len(feature_masks[fit]) for fit in fits}

        def find_splits(selected: Mapping[int, list[int]]) -> None:
            masks = {fit: feature_masks[fit][nodes] for fit, nodes in selected.items()}
            results = self._summed(
                selected,
                lambda cells, fit, batch: rules[fit].best_splits(
                    cells, masks[fit][batch]
                ),
            )
            for (fit, batch), best_splits in results:
                for i, split in zip(selected[fit][batch], best_splits, strict=True):
                    splits[fit][i] = split

        pending = {fit: self.trees[fit].divisible for fit in fits}
        max_nodes = max(MAX_TASK_CELLS // self.cells, 1)
        for start in range(0, max(map(len, pending.values()), default=0), max_nodes):
            find_splits(
                {
                    fit: nodes[start : start + max_nodes]
                    for fit, nodes in pending.items()
                    if start < len(nodes)
                }
            )
        for fit in fits:
            self.trees[fit].divide(splits[fit])

    def _summed(
        self,
        selected: Mapping[int, Sequence[int]],
        func: Callable[[np.ndarray, int, slice], object],
    ) -> list:
        """Sum the histograms for each batch of nodes on an executor and apply `func` to them.

        Return `((tree index, node slice), result)` pairs.
        """
        sizes = {
            fit: math.ceil(len(nodes) / math.ceil(self.tasks_per_tree / 2))
            for fit, nodes in selected.items()
        }
        batches = [
            (fit, slice(i, i + size))
            for fit, size in sizes.items()
            for i in range(0, len(selected[fit]), size)
        ]

        def slice_histograms(
            pair: tuple[int, np.ndarray],
        ) -> Iterator[tuple[int, np.ndarray]]:
            return (
                (i, pair[1][batch])
                for i, (fit, batch) in enumerate(batches)
                if fit == pair[0]
            )

        partitioned = (
            self._per_task(selected)
            .flatMap(slice_histograms)
            .partitionBy(len(batches), int)
            .values()
        )
        results = partitioned.mapPartitionsWithIndex(
            lambda i, partials: [func(reduce(add, partials), *batches[i])]
        )
        try:
            return list(zip(batches, results.collect(), strict=True))
        finally:
            results.cleanShuffleDependencies()

    def _per_task(self, selected: Mapping[int, Sequence[int]]) -> RDD:
        counters = {
            fit: self.trees[fit].counter(nodes) for fit, nodes in selected.items()
        }
        return self.rows.mapPartitions(partial(_compute_histograms_by_set, counters))


def subtract_steps(
    routers: Sequence[FlatTree], steps: Sequence[np.ndarray], rows: Rows
) -> Iterator[np.ndarray]:
    """Yield each block's residuals minus the boosting step of each row's leaf in its training set's tree.

    For merged rows, the step is multiplied by the row count.
    """
    for fit, group in _group_by_training_set(rows):
        for _, residuals, leaf_steps in routers[fit].look_up(steps[fit], group):
            yield residuals - (
                1j * (residuals.real * leaf_steps)
                if np.iscomplexobj(residuals)
                else leaf_steps
            )


def _compute_histograms_by_set(
    counters: Mapping[int, Callable[[Rows], np.ndarray]], rows: Rows
) -> Iterator[tuple[int, np.ndarray]]:
    return (
        (fit, counters[fit](group))
        for fit, group in _group_by_training_set(rows)
        if fit in counters
    )


def _group_by_training_set(rows: Rows) -> Iterator[tuple[int, Rows]]:
    _configure_worker()
    return groupby(rows, lambda pair: pair[0].fit)


@cache
def _configure_worker() -> None:
    """Reduce a worker's GC and allocation overhead, each of which would take about as long as building a tree level."""
    # The worker runs garbage collection after each task and does not need to scan its imported modules.
    gc.freeze()
    # After a large array is freed, the allocator reuses memory for smaller ones instead of mapping new pages.
    np.empty(30 * 1024 * 1024, np.uint8)


def _compute_histograms(
    router: FlatTree, places: list[int], share: float, scrambler: int, rows: Rows
) -> np.ndarray:
    """Compute one partition's histograms for the node IDs in `places`.

    Samples the fraction `share` of rows whose hashes are lowest after multiplying by `scrambler` modulo 2**32.
    """
    node_to_hist = np.full(
        len(router.cuts), len(places), np.min_scalar_type(len(places))
    )
    node_to_hist[places] = np.arange(len(places))

    def filter_rows(
        block: Block, residuals: np.ndarray, hist_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mask = hist_ids < len(places)
        if share < 1:
            mask &= block.hashes * scrambler < int(share * 2**32)
        if mask.all():
            return block.bins, hist_ids, residuals
        row_indices = np.flatnonzero(mask)
        return tuple(
            _take(array, row_indices, axis=-1)
            for array in (block.bins, hist_ids, residuals)
        )

    return router.packing.histograms(
        len(places), starmap(filter_rows, router.look_up(node_to_hist, rows))
    )
