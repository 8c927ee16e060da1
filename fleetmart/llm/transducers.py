"""Deterministic weighted finite-state transducers over small integer symbols.

Each arc has one input symbol and one output symbol. A path's weight is the sum of its arc weights.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

Arc = tuple[Hashable, int, float]


@dataclass(frozen=True)
class Transducer:
    """Next-state, output-symbol and weight tables, indexed by state and input symbol.

    State 0 is the start state.
    """

    following: np.ndarray
    written: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls, transition: Callable[..., Arc], start: Hashable, symbols: int
    ) -> Transducer:
        """Build tables for states reachable from ``start`` via ``transition(state, symbol)``."""
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            for symbol in range(symbols):
                next_state, output_symbol, weight = transition(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                arcs.append((state_ids[next_state], output_symbol, float(weight)))
        return cls(
            *(np.reshape(column, (len(states), symbols)) for column in zip(*arcs))
        )

    def then(self, other: Transducer) -> Transducer:
        """Return the composition that applies ``other`` to this transducer's output in one pass."""

        def transition(state: tuple[int, int], symbol: int) -> Arc:
            self_idx = state[0], symbol
            other_idx = state[1], self.written[self_idx]
            next_state = self.following[self_idx], other.following[other_idx]
            return (
                next_state,
                other.written[other_idx],
                self.weights[self_idx] + other.weights[other_idx],
            )

        return Transducer.of(transition, (0, 0), self.following.shape[1])

    def run(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Consume ``symbols`` and return the output symbol and weight of each arc traversed."""
        path = accumulate(symbols.tolist(), self.following.item, initial=0)
        states = np.fromiter(path, np.int64, len(symbols))
        return self.written[states, symbols], self.weights[states, symbols]
