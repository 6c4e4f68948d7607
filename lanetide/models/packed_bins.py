"""Bit-packed bin indices, and histograms that accumulate several bit fields with one addition.

A histogram has one cell per bin of each feature, ordered by feature. Each cell is a complex number, so one addition
updates both the row count (real part) and the residual sum (imaginary part). Residuals are integers, so the sums are
exact in any order. A pre-aggregated row carries the complex cell of the rows it represents as its residual.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

WORD_BITS = 32
# Adjacent bit fields share a joint histogram as long as it has at most this many cells across all nodes.
JOINT_CELLS = 2**14


@dataclass(frozen=True)
class PackedLayout:
    """Each feature's bin count and histogram offset, and the word index, shift and width of its bit field."""

    sizes: Sequence[int]
    starts: Sequence[int]
    words: Sequence[int]
    shifts: Sequence[int]
    bits: Sequence[int]

    @classmethod
    def of(cls, sizes: Sequence[int]) -> PackedLayout:
        """Assign features to words using first-fit decreasing on bit width."""
        bits = [max((size - 1).bit_length(), 1) for size in sizes]
        words, shifts, used_bits = ([0] * len(sizes) for _ in range(3))
        for feature in sorted(range(len(sizes)), key=lambda feature: -bits[feature]):
            word = next(
                word
                for word, used in enumerate(used_bits)
                if used + bits[feature] <= WORD_BITS
            )
            words[feature], shifts[feature] = word, used_bits[word]
            used_bits[word] += bits[feature]
        return cls(sizes, [0, *accumulate(sizes[:-1])], words, shifts, bits)

    @property
    def width(self) -> int:
        """The number of words per row."""
        return max(self.words) + 1

    @property
    def cells(self) -> int:
        return self.starts[-1] + self.sizes[-1]

    def span(self, feature: int) -> slice:
        return slice(self.starts[feature], self.starts[feature] + self.sizes[feature])

    def pack(self, bins: Sequence[np.ndarray]) -> np.ndarray:
        """Pack per-feature bin indices into an array of shape (words, rows)."""
        packed = np.zeros((self.width, len(bins[0])), np.uint32)
        for feature_bins, word, shift in zip(
            bins, self.words, self.shifts, strict=True
        ):
            packed[word] |= feature_bins.astype(np.uint32) << shift
        return packed

    def unpack(self, packed: np.ndarray, features: Sequence[int]) -> np.ndarray:
        """Unpack the bin indices of `features` into an array of shape (features, rows)."""
        bins = np.empty(
            (len(features), packed.shape[1]), np.min_scalar_type(max(self.sizes) - 1)
        )
        for feature_bins, feature in zip(bins, features, strict=True):
            feature_bins[:] = packed[self.words[feature]] >> self.shifts[feature]
            feature_bins &= 2 ** self.bits[feature] - 1
        return bins

    def histograms(
        self,
        num_nodes: int,
        batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
    ) -> np.ndarray:
        """Build one histogram per node from `batches` of (packed rows, node indices, residuals)."""
        groups = self._runs((JOINT_CELLS // num_nodes).bit_length() - 1)
        widths = [sum(self.bits[feature] for feature in group) for group in groups]
        joint_hists = [np.zeros(num_nodes << bits, complex) for bits in widths]
        for packed, node_indices, residuals in batches:
            increments = residuals
            cell_indices = np.empty(len(residuals), np.uint32)
            if not np.iscomplexobj(residuals):
                increments = np.ones(len(residuals), complex)
                increments.imag = residuals
            offsets = {
                bits: node_indices.astype(np.uint32) << bits for bits in set(widths)
            }
            for (first_feature, *_), bits, joint_hist in zip(
                groups, widths, joint_hists, strict=True
            ):
                np.right_shift(
                    packed[self.words[first_feature]],
                    self.shifts[first_feature],
                    out=cell_indices,
                )
                cell_indices &= 2**bits - 1
                cell_indices |= offsets[bits]
                np.add.at(joint_hist, cell_indices.astype(np.intp), increments)
        node_hists = np.empty((num_nodes, self.cells), complex)
        for group in reversed(groups):
            joint_hist = joint_hists.pop()
            for feature in reversed(group[1:]):
                joint_hist = joint_hist.reshape(num_nodes, 2 ** self.bits[feature], -1)[
                    :, : self.sizes[feature]
                ]
                node_hists[:, self.span(feature)], joint_hist = joint_hist.sum(
                    axis=2
                ), joint_hist.sum(axis=1)
            node_hists[:, self.span(group[0])] = joint_hist.reshape(num_nodes, -1)[
                :, : self.sizes[group[0]]
            ]
        return node_hists

    def _runs(self, max_bits: int) -> list[list[int]]:
        """Group a word's adjacent fields, lowest bits first, up to `max_bits` per group. A wider field gets its own."""
        groups, word, start_bit = [], -1, 0
        for feature in sorted(
            range(len(self.sizes)),
            key=lambda feature: (self.words[feature], self.shifts[feature]),
        ):
            if (
                self.words[feature] != word
                or self.shifts[feature] + self.bits[feature] > start_bit + max_bits
            ):
                groups.append([])
                word = self.words[feature]
                start_bit = self.shifts[feature]
            groups[-1].append(feature)
        return groups
