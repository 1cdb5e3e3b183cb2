"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterlake.llm.arrays import (
    byte_view,
    sliding_uint64,
    mix64,
    counts_to_offsets,
    concat_ranges,
)

_IS_WORD_BYTE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Non-ASCII word separators, and scripts that are written without spaces.
_UNICODE_SEPARATOR_PATTERN = r"[^\p{L}\p{N}\p{M}\x{00}-\x{7F}\x{C0}-\x{1FFF}]"
_UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}]"


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash per word and each text's offsets into the hash array.

    A word is a lowercased run of letters and digits, or a single Han, Hiragana or Katakana character.
    """
    data, offsets = _normalize_texts(texts)
    word_mask = np.frombuffer(b"\0" + data.tobytes().translate(_IS_WORD_BYTE), bool)
    boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1])
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return _hash_spans(data, starts, ends), np.searchsorted(starts, offsets)


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts and ensure that an ASCII separator follows every word."""
    lowercased = pc.binary_join_element_wise(
        pc.utf8_lower(texts.cast(pa.string()).fill_null("")), "", " "
    )
    data, offsets = byte_view(lowercased)
    # Run the regexes only if needed: every character they match starts with one of these UTF-8 lead bytes.
    if ((data == 0xC2) | (data >= 0xE2)).any():
        separated = pc.replace_substring_regex(
            lowercased, _UNICODE_SEPARATOR_PATTERN, " "
        )
        return byte_view(
            pc.replace_substring_regex(separated, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
        )
    return data, offsets


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    windows = sliding_uint64(data)

    def hash_chunks(chunk_starts: np.ndarray, span_ends: np.ndarray) -> np.ndarray:
        return mix64(
            windows[chunk_starts] & _BYTE_MASKS[np.minimum(span_ends - chunk_starts, 8)]
        )

    hashes = hash_chunks(starts, ends)
    long_spans = np.flatnonzero(ends - starts > 8)
    counts = (ends[long_spans] - starts[long_spans] - 1) >> 3
    indices = concat_ranges(1, counts)
    tail_hashes = hash_chunks(
        np.repeat(starts[long_spans], counts) + 8 * indices,
        np.repeat(ends[long_spans], counts),
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(tail_hashes + indices.astype(np.uint64)), counts_to_offsets(counts)[:-1]
    )
    return hashes
