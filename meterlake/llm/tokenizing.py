"""Encode batches of text with ``tokenizers``, caching the encodings of distinct words per task."""

from __future__ import annotations

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from meterlake.llm.arrays import (
    to_binary_array,
    byte_view,
    counts_to_offsets,
    text_slices,
)

# Maximum number of pieces a task caches between batches. Evicted pieces are re-encoded if they recur.
_REMEMBERED_PIECES = 150_000
_PIECES_PER_CALL = 1024


class TextEncoder:
    """Batch encoder that exactly matches ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    A byte-level tokenizer splits its input at certain boundaries regardless of context. Texts are
    pre-split at those boundaries and only the distinct pieces are encoded, which is several times
    faster. Other tokenizers receive full texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._splits_locally = _splits_locally(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._pieces = pa.array([], pa.binary())
        self._piece_ids = pa.array([], pa.large_list(pa.uint32()))
        self._uses = np.empty(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts produce no tokens."""
        if not self._splits_locally:
            return self._call(texts.fill_null("").to_pylist(), pretokenized=False)
        splits = [_split_texts(texts[start:stop]) for start, stop in text_slices(texts)]
        cache_indices = self._learn([pieces for pieces, _ in splits])
        ids = [np.empty(0, np.uint32)]
        counts = [np.empty(0, np.int64)]
        for (_, piece_offsets), indices in zip(splits, cache_indices):
            encoded = self._piece_ids.take(indices)
            ids.append(encoded.values.to_numpy())
            counts.append(np.diff(encoded.offsets.to_numpy()[piece_offsets]))
        self._forget_rare_pieces()
        return np.concatenate(ids), counts_to_offsets(np.concatenate(counts))

    def _learn(self, chunks: list[pa.Array]) -> list[np.ndarray]:
        """Encode and cache new pieces, and return the cache indices of each chunk's pieces."""
        n_cached = len(self._pieces)
        dict_array = pc.dictionary_encode(pa.concat_arrays([self._pieces, *chunks]))
        new_pieces = dict_array.dictionary[n_cached:].cast(pa.string())
        encoded = [
            self._encode_pieces(new_pieces[start:stop])
            for start, stop in text_slices(new_pieces, row_bytes=1)
        ]
        self._pieces, self._piece_ids = dict_array.dictionary, pa.concat_arrays(
            [self._piece_ids, *encoded]
        )
        cache_indices = dict_array.indices.to_numpy()[n_cached:]
        self._uses = np.pad(self._uses, (0, len(new_pieces))) + np.bincount(
            cache_indices, minlength=len(self._pieces)
        )
        return np.split(
            cache_indices,
            np.cumsum([len(chunk) for chunk in chunks], dtype=np.int64)[:-1],
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        words = pieces.to_numpy(zero_copy_only=False).tolist()
        chunks = [
            words[i : i + _PIECES_PER_CALL]
            for i in range(0, len(words), _PIECES_PER_CALL)
        ]
        ids, _ = self._call(chunks, pretokenized=True)
        _, byte_offsets = byte_view(pieces)
        offsets = np.searchsorted(
            counts_to_offsets(self._token_bytes[ids]), byte_offsets
        )
        return pa.LargeListArray.from_arrays(offsets, ids)

    def _call(self, inputs: list, pretokenized: bool) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            inputs, pretokenized, add_special_tokens=False
        )
        offsets = counts_to_offsets([len(encoding) for encoding in encodings])
        ids = chain.from_iterable(encoding.ids for encoding in encodings)
        return np.fromiter(ids, np.uint32, offsets[-1]), offsets

    def _forget_rare_pieces(self) -> None:
        if len(self._uses) > _REMEMBERED_PIECES:
            top_indices = np.sort(
                np.argpartition(-self._uses, _REMEMBERED_PIECES)[:_REMEMBERED_PIECES]
            )
            self._pieces, self._piece_ids = self._pieces.take(
                top_indices
            ), self._piece_ids.take(top_indices)
            self._uses = self._uses[top_indices]


def vocabulary_size(tokenizer_json: str) -> int:
    """Return the maximum token id plus one, without loading the tokenizer."""
    config = json.loads(tokenizer_json)
    vocabulary = config["model"]["vocab"]
    ids = (
        vocabulary.values() if isinstance(vocabulary, dict) else range(len(vocabulary))
    )
    return 1 + max(
        chain(ids, (token["id"] for token in config.get("added_tokens") or []))
    )


def _splits_locally(config: dict) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE, for which :func:`_split_texts` is safe."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config.get("added_tokens") or []
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and all(
            token["content"].startswith("<|") and token["content"].isascii()
            for token in added_tokens
        )
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
    )


def _split_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pieces, and return the pieces with per-text offsets.

    Splits occur between a Latin letter and an ASCII non-letter, and between a visible ASCII
    character and a space or line feed. Texts that may contain a special token are not split.
    """
    data, offsets = byte_view(texts)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    # UTF-8 sequences with lead byte 0xC3 are letters, except for the multiplication and division signs.
    is_letter[1:] |= (data[:-1] == 0xC3) & ((data[1:] | 0x20) != 0xB7)
    before, after = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (after < 0x80)
    is_boundary[1:-1] |= (
        (before > 0x20) & (before < 0x7F) & ((after == 0x20) | (after == 0x0A))
    )
    special_token_starts = np.flatnonzero((before == ord("<")) & (after == ord("|")))
    for row in np.unique(np.searchsorted(offsets, special_token_starts, "right") - 1):
        is_boundary[offsets[row] : offsets[row + 1]] = False
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return to_binary_array(data, bounds), np.searchsorted(bounds, offsets)
