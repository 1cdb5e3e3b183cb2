"""Word sequence alignment using banded edit distance and longest common subsequence (LCS)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import product

import numpy as np

_UNREACHED = np.full(2, -(2**40))
_COMPARISONS_PER_STEP = 1 << 20

# Number of words the greedy alignment may skip in each sequence after a mismatch, cheapest first.
_RESYNC_OFFSETS = sorted(product(range(5), repeat=2), key=max)[1:]


def is_within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_edits: int
) -> bool:
    """Check whether the Levenshtein distance between two sequences is at most ``max_edits``.

    Try a greedy narrow-band alignment first. If it exceeds the limit, track the furthest position
    reached per edit count on every diagonal that can still reach the end. Elements must be
    non-negative. See Ukkonen, "Algorithms for Approximate String Matching" (1985).
    """
    shorter, longer = sorted((left, right), key=len)
    length_diff = len(longer) - len(shorter)
    if (
        _edit_distance_upper_bound(shorter.tolist(), longer.tolist(), max_edits)
        <= max_edits
    ):
        return True
    if (
        length_diff > max_edits
        or np.count_nonzero(np.isin(longer, shorter, invert=True)) > max_edits
    ):
        return False
    # Distinct sentinels guarantee that every diagonal extension terminates.
    rows = np.append(shorter.astype(np.int64), -1)
    columns = np.append(longer.astype(np.int64), -2)
    diagonals = np.zeros(1, np.int64)
    frontier = np.zeros(1, np.int64)
    for remaining_edits in range(max_edits, -1, -1):
        _extend_diagonals(rows, columns, diagonals, frontier)
        if (
            np.maximum(len(shorter), len(longer) - diagonals) - frontier
            <= remaining_edits
        ).any():
            return True
        padded = np.concatenate([_UNREACHED, frontier, _UNREACHED])
        frontier = np.maximum(np.maximum(padded[1:-1], padded[2:]) + 1, padded[:-2])
        diagonals = np.arange(diagonals[0] - 1, diagonals[-1] + 2)
        frontier = np.minimum(
            frontier, np.minimum(len(shorter), len(longer) - diagonals)
        )
        in_band = (
            (np.abs(diagonals - length_diff) < remaining_edits)
            & (frontier >= 0)
            & (frontier + diagonals >= 0)
        )
        diagonals = diagonals[in_band]
        frontier = frontier[in_band]
    return False


def _edit_distance_upper_bound(
    left: list[int], right: list[int], max_edits: int
) -> int:
    """Count the edits in a greedy alignment that resumes at the nearest matching bigram after a mismatch."""
    row = column = edits = 0
    num_rows, num_columns = len(left), len(right)
    while edits <= max_edits and row < num_rows and column < num_columns:
        if left[row] == right[column]:
            row, column = row + 1, column + 1
            continue
        matches = (
            (a, b)
            for a, b in _RESYNC_OFFSETS
            if left[row + a : row + a + 2] == right[column + b : column + b + 2]
        )
        row_skip, column_skip = next(matches, _RESYNC_OFFSETS[-1])
        row, column, edits = (
            row + row_skip,
            column + column_skip,
            edits + max(row_skip, column_skip),
        )
    return edits + max(num_rows - row, num_columns - column, 0)


def _extend_diagonals(
    rows: np.ndarray, columns: np.ndarray, diagonals: np.ndarray, frontier: np.ndarray
) -> None:
    """Advance ``frontier`` in place to the next mismatch on each diagonal, using increasing strides."""
    active, stride = np.arange(len(frontier)), 4
    while len(active):
        positions = frontier[active, None] + np.arange(stride)
        mismatches = rows.take(positions, mode="clip") != columns.take(
            positions + diagonals[active, None], mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        frontier[active] += np.where(has_mismatch, mismatches.argmax(axis=1), stride)
        active = active[~has_mismatch]
        stride = min(16 * stride, 4 + _COMPARISONS_PER_STEP // (1 + len(active)))


class SubsequenceMatcher:
    """Bit-parallel LCS matcher for a fixed pattern, computing one dynamic programming column per step.

    See Hyyrö, "Bit-Parallel LCS-length Computation Revisited" (2004).
    """

    def __init__(self, pattern: Sequence[int]) -> None:
        self._length = len(pattern)
        self._places: dict[int, int] = {}
        for position, word in enumerate(pattern):
            self._places[word] = self._places.get(word, 0) | 1 << position

    def common_length(self, words: Iterable[int]) -> int:
        """Return the length of the longest common subsequence of the pattern and ``words``."""
        unmatched = full_mask = (1 << self._length) - 1
        for position_mask in filter(None, map(self._places.get, words)):
            matches = unmatched & position_mask
            unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
        return self._length - unmatched.bit_count()
