"""Order MinHash: sketches that match only if two texts share shingles in the same order.

Each shingle is labelled with its occurrence number, so that repeats count. A sketch consists of
the few labelled shingles with the smallest hash values, in text order. See Marçais,
DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance" (2019).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from meterlake.llm.arrays import (
    mix64,
    counts_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class OrderMinHash:
    """Computes ``n_sketches`` sketches, each with ``sketch_shingles`` shingles of ``shingle_words`` words.

    With the defaults, if two texts have their common shingles in the same order, the probability
    that no sketch matches is 1e-10 at a Jaccard similarity of 0.8, and 1.4% at 0.5.
    """

    shingle_words: int = 5
    sketch_shingles: int = 3
    n_sketches: int = 32
    seed: int = 0

    def shingles(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's labelled shingles and their offsets. Short texts are padded to one shingle."""
        pad_lengths = np.maximum(self.shingle_words - np.diff(offsets), 0)
        padded = np.insert(
            words.astype(np.uint64), np.repeat(offsets[1:], pad_lengths), 0
        )
        lengths = np.diff(offsets) + pad_lengths
        rolling = np.zeros(len(padded) - self.shingle_words + 1, np.uint64)
        for shift in range(self.shingle_words):
            rolling += padded[shift : shift + len(rolling)]
            rolling *= _HASH_MULTIPLIER
        counts = lengths - self.shingle_words + 1
        hashes = mix64(rolling[concat_ranges(counts_to_offsets(lengths)[:-1], counts)])
        offsets = counts_to_offsets(counts)
        return mix64(hashes + _occurrence_numbers(hashes, offsets)), offsets

    def sketches(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a matrix of hashes with one row per text and one column per sketch."""
        salts = mix64(
            np.arange(1, self.n_sketches + 1) + (self.seed << 32)
        ) | np.uint64(1)
        # Pack the hash into the high 32 bits and the position into the low 32, so the min also gives the argmin.
        high_bits = shingles & ~_LOW_32_BITS_MASK
        positions = np.arange(len(shingles), dtype=np.uint64)
        min_positions = np.empty(
            (self.sketch_shingles, self.n_sketches, len(offsets) - 1), np.int64
        )
        for sketch_index, salt in enumerate(salts):
            ranks = high_bits * salt
            ranks |= positions
            for selected in min_positions[:, sketch_index]:
                selected[:] = (
                    np.minimum.reduceat(ranks, offsets[:-1]) & _LOW_32_BITS_MASK
                )
                ranks[selected] |= ~_LOW_32_BITS_MASK
        hashes = salts[:, None]
        for shingle_indices in np.sort(min_positions, axis=0):
            hashes = mix64(hashes + shingles[shingle_indices])
        return hashes.T.view(np.int64)


def _occurrence_numbers(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the earlier occurrences of each shingle within the same text."""
    position_bits = np.uint64(len(hashes).bit_length())
    keys = (
        hashes + offsets_to_row_indices(offsets).view(np.uint64) * _HASH_MULTIPLIER
    ) << position_bits
    keys |= np.arange(len(hashes), dtype=np.uint64)
    keys.sort()
    shingles = keys >> position_bits
    occurrences = np.empty(len(hashes), np.uint64)
    occurrences[(keys ^ (shingles << position_bits)).view(np.int64)] = concat_ranges(
        0, np.diff(run_offsets(shingles))
    )
    return occurrences
