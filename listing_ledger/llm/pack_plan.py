"""Plan sequence packing using only the histogram of chunk lengths.

See Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The cost of planning depends on
the context window size, not on the corpus size.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# The solver handles up to this many of the most frequent lengths. With a larger window, the rest are packed greedily.
MAX_SOLVER_LENGTHS = 1024
_TOLERANCE = 1e-9


class Pattern(NamedTuple):
    """A packing pattern: ``repeats`` sequences that each contain chunks of the given ``lengths``."""

    lengths: tuple[int, ...]
    repeats: int


def plan_patterns(histogram: Mapping[int, int], window: int) -> list[Pattern]:
    """Return packing patterns that fit the window and together cover every chunk in the histogram exactly once.

    Non-negative least squares gives a repeat count for each combination that fills the window exactly. The counts
    are rounded and capped by the available chunks, and the remaining chunks are packed longest first.
    """
    remaining = Counter(
        {length: histogram[length] for length in sorted(histogram) if histogram[length]}
    )
    lengths = np.array(
        sorted(length for length, _ in remaining.most_common(MAX_SOLVER_LENGTHS)),
        np.int64,
    )
    combinations = find_exact_fit_combinations(lengths, window)
    repeats = nonnegative_least_squares(
        combinations, np.array([remaining[length] for length in lengths], float)
    )
    patterns = []
    for index in sorted(np.flatnonzero(repeats), key=lambda index: -repeats[index]):
        pattern_lengths = tuple(
            int(lengths[length_idx])
            for length_idx in combinations[index]
            if length_idx < len(lengths)
        )
        patterns.append(
            _allocate_pattern(remaining, pattern_lengths, round(repeats[index]))
        )
    return [pattern for pattern in patterns if pattern.repeats] + list(
        _pack_longest_first(+remaining, window)
    )


def find_exact_fit_combinations(lengths: np.ndarray, window: int) -> np.ndarray:
    """Return all combinations of up to three of the sorted ``lengths`` that sum to ``window``.

    Each row holds indices into ``lengths``, longest first. The sentinel index ``len(lengths)`` marks an empty slot.
    """
    length_to_idx = np.full(window + 1, -1)
    length_to_idx[np.append(lengths, 0)] = np.arange(len(lengths) + 1)
    first, second = np.meshgrid(lengths, np.append(lengths, 0), indexing="ij")
    third = window - first - second
    is_ordered = (first >= second) & (second >= third) & (third >= 0)
    combinations = length_to_idx[
        np.stack((first[is_ordered], second[is_ordered], third[is_ordered]), axis=1)
    ]
    return combinations[combinations[:, 2] >= 0]


def nonnegative_least_squares(columns: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Find the ``x >= 0`` that minimizes ``||A @ x - target||`` using the Lawson-Hanson active-set method.

    ``columns`` is a sparse encoding of ``A``: each entry ``i`` of ``columns[j]`` adds 1 to ``A[i, j]``. The sentinel
    index ``len(target)`` is padding.
    """
    solver = _IncrementalLeastSquares(columns, target)
    row_indices = np.ascontiguousarray(columns.T)
    gradient_tolerance = _TOLERANCE * max(target.max(initial=0), 1)
    # Convergence takes a few iterations per row of A; the limit only guards against cycling due to rounding errors.
    for _ in range(10 * len(target) if len(columns) else 0):
        residual = solver.residual()
        gradient = sum(residual[row_idx] for row_idx in row_indices)
        best_column = int(gradient.argmax())
        feasible = np.append(solver.solution, 0)
        if gradient[best_column] <= gradient_tolerance or not solver.add(
            best_column, gradient[best_column]
        ):
            break
        while len(negative_idx := np.flatnonzero(solver.solution < 0)):
            step_sizes = feasible[negative_idx] / (
                feasible[negative_idx] - solver.solution[negative_idx]
            )
            blocking_idx = int(negative_idx[step_sizes.argmin()])
            feasible = _remove_at(
                np.maximum(
                    feasible + step_sizes.min() * (solver.solution - feasible), 0
                ),
                blocking_idx,
            )
            solver.remove(blocking_idx)
    solution = np.zeros(len(columns))
    solution[solver.chosen] = solver.solution
    return solution


class _IncrementalLeastSquares:
    """Unconstrained least squares on the ``chosen`` columns, with quadratic-time column insertion and removal.

    ``root @ root.T`` is the inverse of the selected columns' Gram matrix.
    """

    def __init__(self, columns: np.ndarray, target: np.ndarray):
        self.columns, self.target = columns, target
        self.chosen = np.zeros(0, np.int64)
        self.solution = np.zeros(0)
        self._root = np.zeros((len(target) + 1, len(target) + 1))

    def residual(self) -> np.ndarray:
        """Return the target minus the fitted values, with a trailing zero for the sentinel index."""
        weights = np.repeat(self.solution, self.columns.shape[1])
        fitted = np.bincount(
            self.columns[self.chosen].ravel(), weights, len(self.target) + 1
        )
        return np.append(self.target - fitted[:-1], 0)

    def add(self, column: int, gradient: float) -> bool:
        """Add a column to the fit, or return False if it is linearly dependent on the selected columns."""
        n_selected = len(self.chosen)
        root = self._root[:n_selected, :n_selected]
        dense_column = np.bincount(self.columns[column], minlength=len(self.target) + 1)
        dense_column[-1] = 0
        dot_products = dense_column[self.columns[self.chosen]].sum(axis=1)
        nonzero_idx = np.flatnonzero(dot_products)
        projection = dot_products[nonzero_idx] @ root[nonzero_idx]
        squared_distance = dense_column @ dense_column - projection @ projection
        if n_selected == len(self.target) or squared_distance < _TOLERANCE:
            return False
        direction = np.append(-(root @ projection), 1)
        self._root[n_selected, :n_selected] = 0
        self._root[: n_selected + 1, n_selected] = direction / np.sqrt(squared_distance)
        self.solution = (
            np.append(self.solution, 0) + direction * gradient / squared_distance
        )
        self.chosen = np.append(self.chosen, column)
        return True

    def remove(self, index: int) -> None:
        """Remove column ``chosen[index]`` from the fit, moving the last selected column into its position."""
        root = self._root[: len(self.chosen), : len(self.chosen)]
        row = root[index].copy()
        self.solution = _remove_at(
            self.solution - root @ row * (self.solution[index] / (row @ row)), index
        )
        self.chosen = _remove_at(self.chosen, index)
        # A Householder reflection zeroes this row of the root except in the last column; both are then dropped.
        row[-1] += np.copysign(np.linalg.norm(row), row[-1])
        root -= np.outer(root @ row, row * (2 / (row @ row)))
        root[index] = root[-1]


def _remove_at(values: np.ndarray, index: int) -> np.ndarray:
    values[index] = values[-1]
    return values[:-1]


def _pack_longest_first(remaining: Counter, window: int) -> Iterator[Pattern]:
    """Greedily fill each sequence with the longest chunks that fit, repeating a pattern while enough chunks remain."""
    while lengths := sorted(+remaining):
        pattern_lengths = []
        capacity = window
        upper_bound = len(lengths)
        while upper_bound := bisect_right(lengths, capacity, hi=upper_bound):
            upper_bound -= 1
            length = lengths[upper_bound]
            count = min(remaining[length], capacity // length)
            pattern_lengths += [length] * count
            capacity -= length * count
        yield _allocate_pattern(
            remaining, tuple(pattern_lengths), remaining[pattern_lengths[0]]
        )


def _allocate_pattern(
    remaining: Counter, lengths: tuple[int, ...], max_repeats: int
) -> Pattern:
    required = Counter(lengths)
    repeats = min(
        max_repeats, *(remaining[length] // count for length, count in required.items())
    )
    remaining.subtract({length: count * repeats for length, count in required.items()})
    return Pattern(lengths, repeats)
