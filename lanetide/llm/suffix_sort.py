"""Sort groups of suffixes within a single task by comparing polynomial hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from random import Random

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

MODULUS = 2**31 - 1


@dataclass(frozen=True)
class Suffixes:
    """Non-empty substrings of `data`, listed contiguously by group. `places` holds each one's index in its group."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    places: np.ndarray

    def sort(self, bases: Iterable[int] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-group suffix array and longest common prefix (LCP) array, with LCP -1 at each group's start.

        Adjacent entries are verified byte by byte. If a hash collision broke the order, retry with another base.
        """
        non_first = np.flatnonzero(self.places > 0)
        for base in bases or _random_bases():
            order = self._mergesort(PrefixHashes(self.data, base))
            first = order[non_first - 1]
            second = order[non_first]
            lcp = self._compare_bytes(first, second)
            if self._in_order(first, second, lcp).all():
                lcp_array = np.full(len(order), -1)
                lcp_array[non_first] = lcp
                return order, lcp_array
        raise ArithmeticError("every hash base gave a collision")

    def _mergesort(self, hashes: PrefixHashes) -> np.ndarray:
        """Merge sort bottom-up, vectorised per level: binary search each left run for its right run's suffixes."""
        order, run_length = np.arange(len(self.starts)), 1
        while len(right_indices := np.flatnonzero(self.places & run_length)):
            left_start = right_indices - self.places[right_indices] % (2 * run_length)
            low = left_start.copy()
            high = left_start + run_length
            while len(active := np.flatnonzero(low < high)):
                middle = (low[active] + high[active]) // 2
                first = order[middle]
                second = order[right_indices[active]]
                lcp = hashes.common_extension(
                    self.starts[first],
                    self.starts[second],
                    self._shorter(first, second),
                )
                in_order = self._in_order(first, second, lcp)
                low[active[in_order]], high[active[~in_order]] = (
                    middle[in_order] + 1,
                    middle[~in_order],
                )
            targets = low + right_indices - (left_start + run_length)
            merged = np.full_like(order, -1)
            merged[targets] = order[right_indices]
            merged[merged < 0] = np.delete(order, right_indices)
            order, run_length = merged, 2 * run_length
        return order

    def _shorter(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return np.minimum(self.lengths[first], self.lengths[second])

    def _in_order(
        self, first: np.ndarray, second: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        first_byte, second_byte = (
            self.data.take(self.starts[idx] + lcp, mode="clip")
            for idx in (first, second)
        )
        return np.where(
            lcp < self._shorter(first, second),
            first_byte < second_byte,
            self.lengths[first] <= self.lengths[second],
        )

    def _compare_bytes(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        width = self.lengths.max(initial=0) + 1
        windows = sliding_window_view(np.pad(self.data, (0, width)), width)
        mismatches = windows[self.starts[first]] != windows[self.starts[second]]
        mismatches[:, -1] = True
        return np.minimum(mismatches.argmax(axis=1), self._shorter(first, second))


class PrefixHashes:
    """Polynomial prefix hashes of a byte array, giving the hash of any substring in constant time."""

    def __init__(self, data: np.ndarray, base: int) -> None:
        self._powers = _powers(base, len(data).bit_length())
        self._sums = np.zeros(len(data) + 1, np.int64)
        # The prefix sums may overflow, but the difference between two nearby sums is still exact.
        np.cumsum(data * self._powers[: len(data)], out=self._sums[1:])

    def common_extension(
        self, first: np.ndarray, second: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Binary search for the common prefix length in bytes at each pair of offsets, capped at `limits`."""
        lcp = np.zeros_like(limits)
        first_sums = self._sums[first]
        second_sums = self._sums[second]
        first_scales = self._powers[second]
        second_scales = self._powers[first]
        for bit in reversed(range(int(limits.max()).bit_length())):
            candidate_lcp = np.minimum(lcp + 2**bit, limits)
            first_hash = (
                (self._sums[first + candidate_lcp] - first_sums)
                % MODULUS
                * first_scales
            )
            second_hash = (
                (self._sums[second + candidate_lcp] - second_sums)
                % MODULUS
                * second_scales
            )
            lcp = np.where(
                (first_hash - second_hash) % MODULUS == 0, candidate_lcp, lcp
            )
        return lcp


@lru_cache(maxsize=2)
def _powers(base: int, doublings: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    for _ in range(doublings):
        powers = np.concatenate(
            [powers, powers * pow(base, len(powers), MODULUS) % MODULUS]
        )
    return powers


def _random_bases() -> Iterator[int]:
    rng = Random(0)
    while True:
        yield rng.randrange(256, MODULUS)
