"""Blended-spectrum presence kernel, which measures text similarity by shared character n-grams.

With ``grams(x)`` the set of all n-grams of one to ``max_gram`` characters, the kernel is
``|grams(x) & grams(y)| / sqrt(|grams(x)| * |grams(y)|)``. See Ionescu, Popescu and Cahill, "String
Kernels for Native Language Identification" (2016). N-grams are hashed into a fixed number of features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterlake.llm.arrays import byte_view, counts_to_offsets, is_run_start

_FEATURE_BITS = 18
NUM_FEATURES = 1 << _FEATURE_BITS

# Nominal size per text when slicing a batch, which limits the row count of each slice's dense matrix.
ROW_BYTES = 2048
_POINTS_PER_STEP = 1 << 19


@dataclass(frozen=True)
class PresenceMatrix:
    """L2-normalized n-gram presence vectors, with one row per text and columns for the observed ``features``."""

    matrix: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, max_gram: int) -> PresenceMatrix:
        """Vectorize full texts after lowercasing them and padding each side with a space."""
        keys = _distinct_ngram_keys(texts, max_gram)
        rows = keys >> _FEATURE_BITS
        features = keys & (NUM_FEATURES - 1)
        is_active = np.zeros(NUM_FEATURES, bool)
        is_active[features] = True
        active_features = np.flatnonzero(is_active)
        feature_to_column = np.empty(NUM_FEATURES, np.int32)
        feature_to_column[active_features] = np.arange(len(active_features))
        counts = np.diff(np.searchsorted(rows, np.arange(len(texts) + 1)))
        matrix = np.zeros((len(texts), len(active_features)), np.float32)
        values = np.repeat(counts.astype(np.float32) ** -0.5, counts)
        matrix.ravel()[
            rows * len(active_features) + feature_to_column[features]
        ] = values
        return cls(matrix, active_features)

    def bitmaps(self) -> np.ndarray:
        """Return one packed bitmap per text over the full feature space."""
        bits = np.zeros((len(self.matrix), NUM_FEATURES), bool)
        bits[:, self.features] = self.matrix > 0
        return np.packbits(bits, axis=1, bitorder="little")


@dataclass(frozen=True)
class Landmarks:
    """Feature bitmaps of the reference texts that the kernel is evaluated against."""

    bitmaps: np.ndarray

    def vectors(self, features: np.ndarray) -> np.ndarray:
        """Return the landmarks' unit vectors as columns, restricted to ``features``."""
        bits = (self.bitmaps[:, features >> 3] >> (features & 7).astype(np.uint8)) & 1
        return (
            bits.T
            * np.bitwise_count(self.bitmaps).sum(axis=1, dtype=np.float32) ** -0.5
        )

    def kernel(self, presence: PresenceMatrix) -> np.ndarray:
        """Compute the kernel matrix between the texts and the landmarks."""
        return presence.matrix @ self.vectors(presence.features)

    def combine(self, coefficients: np.ndarray) -> np.ndarray:
        """Compute per-feature weights whose product with a text's vector equals ``kernel @ coefficients``."""
        weights = np.zeros((NUM_FEATURES, coefficients.shape[1]), np.float32)
        active_features = np.flatnonzero(
            np.unpackbits(np.bitwise_or.reduce(self.bitmaps), bitorder="little")
        )
        for features in np.array_split(active_features, 32):
            weights[features] = self.vectors(features) @ coefficients
        return weights


def _distinct_ngram_keys(texts: pa.Array, max_gram: int) -> np.ndarray:
    """Return the sorted, distinct (row, feature) pairs, each packed into one integer."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast(pa.string())), "", " "
    )
    code_points = np.frombuffer(
        byte_view(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    offsets = counts_to_offsets(pc.utf8_length(padded).to_numpy())
    keys = np.empty(0, np.uint32)
    for start in range(0, len(code_points), _POINTS_PER_STEP):
        stop = start + _POINTS_PER_STEP + max_gram - 1
        keys = np.append(
            keys,
            _ngram_keys(
                code_points[start:stop], offsets.clip(start, stop) - start, max_gram
            ),
        )
        keys.sort()
        keys = keys[np.flatnonzero(is_run_start(keys))]
    return keys.astype(np.int64)


def _ngram_keys(
    code_points: np.ndarray, offsets: np.ndarray, max_gram: int
) -> np.ndarray:
    rows = np.repeat(
        np.arange(len(offsets) - 1, dtype=np.uint32) << _FEATURE_BITS, np.diff(offsets)
    )
    offsets = np.unique(offsets)
    keys = np.empty((max_gram, len(code_points)), np.uint32)
    hashes = np.ones(len(code_points), np.uint32)
    for shift in range(max_gram):
        shifted = code_points[shift:]
        hashes[: len(shifted)] += shifted
        hashes *= np.uint32(0x9E3779B1)
        np.bitwise_or(rows, hashes >> (32 - _FEATURE_BITS), out=keys[shift])
        hashes ^= hashes >> 15
        # Replace n-grams that cross a text boundary with the shorter n-gram at the same position.
        overrun = np.maximum(
            offsets[1:, None] - np.arange(1, shift + 1), offsets[:-1, None]
        )
        keys[shift, overrun] = keys[shift - 1, overrun]
    return keys
