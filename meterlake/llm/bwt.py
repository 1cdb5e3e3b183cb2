"""Find duplicate fixed-length substrings using the Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array of the sorted rotations is computed from the BWT alone, by
breadth-first backward extension of its intervals. Level ``l`` finds exactly the LCP values equal to
``l``, so the search can stop at the target length. See Beller, Gog, Ohlebusch and Schnattinger,
"Computing the Longest Common Prefix Array Based on the Burrows-Wheeler Transform" (2013).
"""

from __future__ import annotations

import numpy as np

from meterlake.llm.arrays import concat_ranges, is_run_start

_NO_OWNER = np.iinfo(np.int64).max


def find_repeated_windows(
    text: np.ndarray, offsets: np.ndarray, owner_ids: np.ndarray, length: int
) -> np.ndarray:
    """Return the sorted start positions of ``length``-byte windows that also occur under a lower owner id.

    ``text`` holds the concatenated segments, each with an owner id. Windows that cross a segment
    boundary never match.
    """
    window_counts = np.maximum(np.diff(offsets) - length + 1, 0)
    starts = concat_ranges(offsets[:-1], window_counts)
    window_owners = np.full(len(text), _NO_OWNER)
    window_owners[starts] = np.repeat(owner_ids, window_counts)
    rotations = sort_rotations(text, length)
    is_group_start = compute_lcp_array(text[rotations - 1], length) < length
    group_starts = np.flatnonzero(is_group_start)
    min_owners = np.empty_like(window_owners)
    min_owners[rotations] = np.minimum.reduceat(window_owners[rotations], group_starts)[
        np.cumsum(is_group_start) - 1
    ]
    return starts[min_owners[starts] < window_owners[starts]]


def sort_rotations(text: np.ndarray, depth: int) -> np.ndarray:
    """Return rotation start positions sorted by at least the first ``depth`` bytes, using prefix doubling.

    The order of ties does not affect backward extension up to that depth.
    """
    position_bits = len(text).bit_length()
    ranks = text.astype(np.uint64)
    rank_bits = 8
    sorted_depth = 1
    while True:
        ranks_per_key = min(
            max(2, (64 - position_bits) // rank_bits), -(-depth // sorted_depth)
        )
        keys = ranks
        for i in range(1, ranks_per_key):
            keys = (keys << np.uint64(rank_bits)) | np.roll(ranks, -i * sorted_depth)
        order, keys = _sort_with_indices(keys, ranks_per_key * rank_bits, position_bits)
        sorted_depth *= ranks_per_key
        if sorted_depth >= depth:
            return order
        dense_ranks = np.cumsum(is_run_start(keys), dtype=np.uint64)
        ranks[order], rank_bits = dense_ranks, int(dense_ranks[-1]).bit_length()


def compute_lcp_array(bwt: np.ndarray, max_length: int) -> np.ndarray:
    """Return each sorted rotation's common prefix length with its predecessor, capped at ``max_length``."""
    size = len(bwt)
    last_to_first, prev_occurrence, next_occurrence = _build_symbol_links(bwt)
    lcp = np.full(size + 1, max_length, np.min_scalar_type(max_length))
    lcp[[0, size]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for length in range(max_length):
        # A symbol's first and last occurrences in an interval bound the backward extension by that symbol.
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        first_rows = rows[
            np.flatnonzero(prev_occurrence[rows] < np.repeat(starts, widths))
        ]
        last_rows = rows[
            np.flatnonzero(next_occurrence[rows] >= np.repeat(ends, widths))
        ]
        starts = np.sort(last_to_first[first_rows])
        ends = np.sort(last_to_first[last_rows]) + 1
        # Prune intervals whose end already has an LCP value, since they cannot produce new values.
        unvisited = np.flatnonzero(lcp[ends] == max_length)
        if not len(unvisited):
            break
        starts, ends = starts[unvisited], ends[unvisited]
        lcp[ends] = length
    return lcp[:size]


def _build_symbol_links(bwt: np.ndarray) -> np.ndarray:
    """Return each row's last-to-first (LF) mapping and the previous and next rows with the same symbol."""
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable")
    is_first = is_run_start(bwt[symbol_order])
    links = np.empty((3, size), np.int32)
    links[0][symbol_order] = np.arange(size, dtype=np.int32)
    links[1][symbol_order] = np.where(is_first, -1, np.roll(symbol_order, 1))
    links[2][symbol_order] = np.where(
        np.roll(is_first, -1), size, np.roll(symbol_order, -1)
    )
    return links


def _sort_with_indices(
    keys: np.ndarray, key_bits: int, position_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and the sorted keys.

    When a key and its position fit in 64 bits, packing and sorting them is much faster than ``argsort``.
    """
    if key_bits + position_bits > 64:
        order = np.argsort(keys)
        return order, keys[order]
    packed = (keys << np.uint64(position_bits)) | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed & np.uint64((1 << position_bits) - 1)).view(
        np.int64
    ), packed >> np.uint64(position_bits)
