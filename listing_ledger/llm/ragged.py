"""Vectorised NumPy operations on ragged arrays, so tasks avoid Python loops over bytes or words.

Segments are stored contiguously in one flat array, and segment ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

import numpy as np

_CACHE_BLOCK_ITEMS = 1 << 15


def lengths_to_bounds(lengths) -> np.ndarray:
    """Convert segment lengths to bounds (a prefix sum starting at 0)."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=bounds[1:])
    return bounds


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment id of every element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_ids_at(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the segment ids of the elements at ``positions``."""
    return np.searchsorted(bounds, positions, side="right") - 1


def concat_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    positions = np.repeat(starts - bounds[:-1], lengths)
    positions += np.arange(bounds[-1])
    return positions


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each segment. Empty segments sum to zero."""
    totals = np.zeros(len(bounds) - 1, values.dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    totals[non_empty] = np.add.reduceat(values, bounds[non_empty])
    return totals


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions covered by at least one range."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def winnow(
    ranks: np.ndarray, bounds: np.ndarray, window_size: int, num_candidates: int
) -> tuple[np.ndarray, ...]:
    """Select a minimiser for each sliding window of ``window_size`` elements within a segment.

    The minimiser is the element with the smallest rank among the window's first ``num_candidates``. The leftmost
    wins ties, so identical windows select the same element regardless of position, and adjacent windows usually
    share a minimiser. Returns the minimiser positions and, for each, the start of the first window that selected it
    and the number of windows that did. Ranks must fit in 32 bits.
    """
    minimisers = np.full(len(ranks), -1, np.int32)
    for start in range(0, len(ranks) - num_candidates + 1, _CACHE_BLOCK_ITEMS):
        chunk = ranks[start : start + _CACHE_BLOCK_ITEMS + num_candidates - 1]
        minima = chunk.astype(np.uint64) << 32 | np.arange(
            start, start + len(chunk), dtype=np.uint64
        )
        width = 1
        while step := min(width, num_candidates - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width += step
        minimisers[start : start + len(minima)] = minima.astype(np.uint32)
    tail_lengths = np.minimum(np.diff(bounds), window_size - 1)
    minimisers[concat_ranges(bounds[1:] - tail_lengths, tail_lengths)] = -1
    runs = run_bounds(minimisers)
    is_valid = minimisers[runs[:-1]] >= 0
    run_starts = runs[:-1][is_valid]
    return minimisers[run_starts].astype(np.int64), run_starts, np.diff(runs)[is_valid]
