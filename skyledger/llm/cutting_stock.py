"""Sequence packing as a cutting-stock problem over a histogram of piece lengths.

Uses column generation (Gilmore and Gomory, 1961). A linear program chooses how often to use each
known pattern, its dual values give a price for each length, and a knapsack subproblem finds the
patterns whose value exceeds their cost of one sequence. The problem size depends on the sequence
capacity, not on the number of pieces.
"""

import logging
from collections import Counter

import numpy as np

log = logging.getLogger(__name__)

# The piece lengths packed into one sequence, in descending order.
Pattern = tuple[int, ...]

MAX_PRICING_ITERATIONS = 200

_EPSILON = 1e-9
_PIVOT_TOLERANCE = 1e-7


def plan_patterns(demand: np.ndarray, tolerance: float = 1e-3) -> Counter[Pattern]:
    """Return pattern counts that pack exactly ``demand[n]`` pieces of each length n.

    The sequence capacity is ``len(demand) - 1``, and ``demand[0]`` is ignored. The solution of the
    LP relaxation is rounded down. This leaves less than one sequence of pieces per pattern, and
    the remainder is packed greedily, longest first.
    """
    remaining = np.array(demand, dtype=np.int64)
    remaining[0] = 0
    plan: Counter[Pattern] = Counter()

    def apply_pattern(pattern: Pattern, max_uses: float) -> None:
        lengths, counts = np.unique(pattern, return_counts=True)
        uses = int(min(max_uses, (remaining[lengths] // counts).min()))
        remaining[lengths] -= uses * counts
        plan[pattern] += uses

    for pattern, uses in solve_relaxation(remaining, tolerance):
        apply_pattern(pattern, uses)
    while remaining.any():
        apply_pattern(_build_greedy_pattern(remaining), np.inf)
    return +plan


def _build_greedy_pattern(demand: np.ndarray) -> Pattern:
    """Fill one sequence with the longest pieces that fit. Demand in (0, 1) counts as one piece."""
    pattern, free_space = [], len(demand) - 1
    for length in np.flatnonzero(demand)[::-1].tolist():
        copies = min(max(int(demand[length]), 1), free_space // length)
        pattern += [length] * copies
        free_space -= length * copies
    return tuple(pattern)


def solve_relaxation(
    demand: np.ndarray, tolerance: float
) -> list[tuple[Pattern, float]]:
    """Solve the LP relaxation and return each pattern with its fractional usage count.

    The target optimality gap is two sequences plus the relative ``tolerance``. Every iteration
    yields a feasible plan. If ``MAX_PRICING_ITERATIONS`` iterations do not close the gap, the best
    plan so far is returned with a warning. It may need more padding but never drops a piece.
    """
    capacity = len(demand) - 1
    lengths = np.flatnonzero(demand[1:]) + 1
    if not len(lengths):
        return []
    # A small deterministic perturbation keeps the simplex method from stalling on degeneracy.
    perturbed_demand = demand[lengths] + np.random.default_rng(0).uniform(
        1e-6, 1e-5, len(lengths)
    )
    basis = _Basis(lengths, perturbed_demand, capacity)
    lower_bound = perturbed_demand @ lengths / capacity
    for _ in range(MAX_PRICING_ITERATIONS):
        prices = np.maximum(basis.prices, 0)
        max_value, patterns = solve_knapsack(lengths, prices, capacity)
        # Prices scaled so that no pattern's value exceeds 1 are dual feasible: a valid lower bound.
        lower_bound = max(lower_bound, perturbed_demand @ prices / max_value)
        gap = basis.uses.sum() - lower_bound
        if gap <= 2 + tolerance * lower_bound or not sum(map(basis.enter, patterns)):
            break
    else:
        log.warning("the plan may take up to %.0f sequences more than the best", gap)
    return [
        (p, uses)
        for p, uses in zip(basis.patterns, basis.uses.tolist())
        if uses > _EPSILON
    ]


def solve_knapsack(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[float, list[Pattern]]:
    """Solve the unbounded knapsack problem. ``lengths`` must be in ascending order.

    Returns the maximum pattern value and, for each length, the best pattern containing it if its
    value exceeds 1. Patterns are deduplicated and sorted by descending value.
    """
    best_values = np.zeros(capacity + 1)
    last_piece = [0] * (capacity + 1)
    num_fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for space in range(lengths[0], capacity + 1):
        values = (
            prices[: num_fitting[space]]
            + best_values[space - lengths[: num_fitting[space]]]
        )
        best_index = values.argmax()
        best_values[space], last_piece[space] = values[best_index], int(
            lengths[best_index]
        )

    def reconstruct_pattern(length: int) -> Pattern:
        pieces, space = [length], capacity - length
        while last_piece[space]:
            pieces.append(last_piece[space])
            space -= last_piece[space]
        return tuple(sorted(pieces, reverse=True))

    values = prices + best_values[capacity - lengths]
    order = np.argsort(-values, kind="stable")
    improving_lengths = lengths[order[values[order] > 1 + _EPSILON]].tolist()
    return best_values[capacity], list(
        dict.fromkeys(map(reconstruct_pattern, improving_lengths))
    )


class _Basis:
    """Revised simplex state: one basic pattern per length, and the inverse of the basis matrix."""

    def __init__(self, lengths: np.ndarray, demand: np.ndarray, capacity: int):
        """Initialize from a greedy plan, assigning each pattern the row of a length it exhausts."""
        self.row_of = {length: row for row, length in enumerate(lengths.tolist())}
        self.patterns: list[Pattern] = [(length,) for length in self.row_of]
        self.inverse = np.eye(len(lengths))
        self.uses = np.zeros(len(lengths))
        remaining = np.zeros(capacity + 1)
        remaining[lengths] = demand
        while remaining.any():
            pattern = _build_greedy_pattern(remaining)
            used_lengths, counts = np.unique(pattern, return_counts=True)
            uses, limiting_length = min(
                zip(remaining[used_lengths] / counts, used_lengths)
            )
            remaining[used_lengths] = np.maximum(
                remaining[used_lengths] - uses * counts, _EPSILON
            )
            remaining[limiting_length] = 0
            self._exchange(self.row_of[limiting_length], pattern, uses)
        self.prices = self.inverse.sum(axis=0)

    def enter(self, pattern: Pattern) -> bool:
        """Pivot ``pattern`` into the basis if it saves sequences, and return whether it entered."""
        saving = self.prices[self._rows(pattern)].sum() - 1
        if saving <= _EPSILON:
            return False
        direction = self._direction(pattern)
        eligible = np.flatnonzero(direction > _PIVOT_TOLERANCE)
        leaving_row = eligible[
            ((self.uses[eligible] + _EPSILON) / direction[eligible]).argmin()
        ]
        step = self.uses[leaving_row] / direction[leaving_row]
        self.uses = np.maximum(self.uses - step * direction, 0)
        self._exchange(leaving_row, pattern, step)
        self.prices = self.prices - saving * self.inverse[leaving_row]
        return True

    def _rows(self, pattern: Pattern) -> list[int]:
        return [self.row_of[length] for length in pattern]

    def _direction(self, pattern: Pattern) -> np.ndarray:
        """Return the simplex direction: the basic pattern uses replaced by one ``pattern``."""
        return self.inverse[:, self._rows(pattern)].sum(axis=1)

    def _exchange(self, row: int, pattern: Pattern, uses: float) -> None:
        direction = self._direction(pattern)
        pivot_row = self.inverse[row] / direction[row]
        self.inverse -= np.outer(direction, pivot_row)
        self.inverse[row], self.patterns[row], self.uses[row] = pivot_row, pattern, uses
