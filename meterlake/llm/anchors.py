"""Minimizer fingerprints, which always match for identical byte windows and usually for adjacent ones.

A window's anchor is the minimum hash of its k-grams. See Schleimer, Wilkerson and
Aiken, "Winnowing: Local Algorithms for Document Fingerprinting" (2003).
"""

from __future__ import annotations

import numpy as np

from meterlake.llm.arrays import sliding_uint64, mix64, is_run_start

_WINDOWS_PER_STEP = 1 << 15


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, ...]:
    """Group each text's windows into runs with the same anchor; return their starts, lengths and anchors."""
    num_windows = max(len(data) - window_size + 1, 0)
    stops = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    boundaries = np.union1d(offsets, stops)
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for chunk_start in range(0, num_windows, _WINDOWS_PER_STEP):
        minimizers = _minimizer_hashes(
            data[chunk_start : chunk_start + _WINDOWS_PER_STEP + window_size - 1],
            window_size,
        )
        is_start = is_run_start(minimizers)
        is_start[
            boundaries[
                slice(
                    *np.searchsorted(
                        boundaries, [chunk_start, chunk_start + len(minimizers)]
                    )
                )
            ]
            - chunk_start
        ] = True
        run_starts = np.flatnonzero(is_start)
        starts.append(run_starts + chunk_start)
        anchors.append(mix64(minimizers[run_starts]))
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    within_text = starts < np.repeat(stops, np.diff(np.searchsorted(starts, offsets)))
    return (
        starts[within_text],
        np.diff(starts, append=num_windows)[within_text],
        anchors[within_text],
    )


def hash_windows(windows: np.ndarray) -> np.ndarray:
    """Compute one hash per row over all of its bytes."""
    return mix64(windows @ mix64(np.arange(1, windows.shape[1] + 1)))


def _minimizer_hashes(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return each window's minimum k-gram hash. A k of about half the window keeps chance matches rare and runs long."""
    kgram_size = 8 * (window_size // 16) or min(8, window_size)
    block_hashes = (
        sliding_uint64(data) << np.uint64(8 * max(8 - kgram_size, 0))
    ) * np.uint64(0x9E3779B97F4A7C15)
    block_hashes ^= block_hashes >> np.uint64(29)
    num_kgrams = len(data) - kgram_size + 1
    hashes = np.zeros(num_kgrams, np.uint64)
    for offset in range(0, kgram_size, 8):
        hashes += block_hashes[offset : offset + num_kgrams]
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
    covered = 1
    kgrams_per_window = window_size - kgram_size + 1
    while covered < kgrams_per_window:
        step = min(covered, kgrams_per_window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return hashes
