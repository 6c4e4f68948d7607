"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights are multiplied along a path and summed across paths.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple


class Arc(NamedTuple):
    output: str
    target: Hashable
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """A weighted transducer. `arcs` maps a state and symbol to transitions; `final` returns a state's final weight."""

    start: Hashable
    arcs: Callable[[Hashable, str], Iterable[Arc]]
    final: Callable[[Hashable], float] = lambda state: 1.0

    def compose(self, other: Transducer) -> Transducer:
        """Return a transducer that feeds this one's output into `other`. Its states are built lazily."""

        def compose_arcs(state: tuple, symbol: str) -> Iterator[Arc]:
            for first in self.arcs(state[0], symbol):
                for second in other.arcs(state[1], first.output):
                    yield Arc(
                        second.output,
                        (first.target, second.target),
                        first.weight * second.weight,
                    )

        return Transducer(
            (self.start, other.start),
            cache(lambda state, symbol: tuple(compose_arcs(state, symbol))),
            lambda state: self.final(state[0]) * other.final(state[1]),
        )

    def weigh(self, lattice: Iterable[Mapping[str, float]]) -> float:
        """Return the total weight of all paths through `lattice`, which maps symbols to weights at each position."""
        state_weights = {self.start: 1.0}
        for symbol_weights in lattice:
            next_weights = defaultdict(float)
            for state, state_weight in state_weights.items():
                for symbol, symbol_weight in symbol_weights.items():
                    for arc in self.arcs(state, symbol):
                        next_weights[arc.target] += (
                            state_weight * symbol_weight * arc.weight
                        )
            state_weights = next_weights
        return sum(
            state_weight * self.final(state)
            for state, state_weight in state_weights.items()
        )
