"""A bit-packed file format for token ids, using the minimum bit width for the vocabulary.

All integers are little-endian, and ids are packed least significant bit first::

    blocks          ``block_tokens`` ids each, the last block padded to a multiple of eight ids
    block offsets   int64 x (blocks + 1), the byte offset of each block
    block checksums uint32 x blocks, the CRC-32 of each block
    document ids    int64 x documents, ascending
    token offsets   int64 x (documents + 1), the token offset of each document
    trailer         token count, document count, ids per block, bits per id, ``TOKPACK1``
"""

from __future__ import annotations

import struct
import zlib
from typing import BinaryIO

import numpy as np

from meterlake.llm.arrays import sliding_uint64, counts_to_offsets

_MAGIC = b"TOKPACK1"
_TRAILER = "<qqii8s"


def required_bit_width(vocabulary_size: int) -> int:
    """Return the minimum bit width that can represent every id below ``vocabulary_size``."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack ids of up to 32 bits into ``bits`` bytes per group of eight, zero-padding the last group."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"Id {ids.max()} does not fit in {bits} bits")
    groups = (
        np.append(ids, np.zeros(-len(ids) % 8, ids.dtype))
        .astype(np.uint64)
        .reshape(-1, 8)
    )
    words = np.zeros((len(groups), -(-bits // 8)), "<u8")
    for lane in range(8):
        word_idx, shift = divmod(lane * bits, 64)
        words[:, word_idx] |= groups[:, lane] << np.uint64(shift)
        if shift + bits > 64:
            words[:, word_idx + 1] |= groups[:, lane] >> np.uint64(64 - shift)
    return words.view(np.uint8)[:, :bits].tobytes()


def unpack(packed: bytes, bits: int) -> np.ndarray:
    """Decode the ids written by :func:`pack`, including any padding."""
    words = sliding_uint64(np.frombuffer(packed, np.uint8))
    groups = np.empty((len(packed) // bits, 8), "<u4")
    for lane in range(8):
        byte_offset, shift = divmod(lane * bits, 8)
        groups[:, lane] = (words[byte_offset::bits] >> np.uint64(shift)) & np.uint64(
            (1 << bits) - 1
        )
    return groups.ravel()


class ShardWriter:
    """Streams documents to a shard file, buffering less than one block of token ids."""

    def __init__(self, file: BinaryIO, bits: int, block_tokens: int) -> None:
        if block_tokens <= 0 or block_tokens % 8:
            raise ValueError(
                f"A block holds a positive multiple of 8 ids, got {block_tokens}"
            )
        self._file = file
        self._bits = bits
        self._block_tokens = block_tokens
        self._pending = np.empty(0, np.uint32)
        self._block_bytes: list[int] = []
        self._crcs: list[int] = []
        self._doc_ids = [np.empty(0, np.int64)]
        self._counts = [np.empty(0, np.int64)]

    def add(
        self, doc_ids: np.ndarray, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Append documents from a flat array of token ids, with document boundaries at ``offsets``."""
        self._doc_ids.append(doc_ids.astype(np.int64))
        self._counts.append(np.diff(offsets))
        token_ids = np.append(self._pending, token_ids)
        aligned_length = len(token_ids) - len(token_ids) % self._block_tokens
        for block in token_ids[:aligned_length].reshape(-1, self._block_tokens):
            self._write_block(block)
        self._pending = token_ids[aligned_length:].copy()

    def finish(self) -> tuple[int, int]:
        """Flush the last block, write the index and trailer, and return the document and token counts."""
        if len(self._pending):
            self._write_block(self._pending)
        doc_ids = np.concatenate(self._doc_ids)
        offsets = counts_to_offsets(np.concatenate(self._counts))
        self._file.write(counts_to_offsets(self._block_bytes).astype("<i8").tobytes())
        self._file.write(np.array(self._crcs, "<u4").tobytes())
        self._file.write(np.append(doc_ids, offsets).astype("<i8").tobytes())
        trailer = (offsets[-1], len(doc_ids), self._block_tokens, self._bits, _MAGIC)
        self._file.write(struct.pack(_TRAILER, *trailer))
        return len(doc_ids), int(offsets[-1])

    def _write_block(self, token_ids: np.ndarray) -> None:
        packed = pack(token_ids, self._bits)
        self._file.write(packed)
        self._block_bytes.append(len(packed))
        self._crcs.append(zlib.crc32(packed))


class ShardReader:
    """Random-access reader for a shard file. Each read loads and verifies only the blocks it needs."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        trailer_offset = file.seek(0, 2) - struct.calcsize(_TRAILER)
        file.seek(max(trailer_offset, 0))
        trailer = file.read()
        if trailer_offset < 0 or not trailer.endswith(_MAGIC):
            raise ValueError("Not a complete file of packed token ids")
        self.n_tokens, n_docs, self._block_tokens, self.bits, _ = struct.unpack(
            _TRAILER, trailer
        )
        n_blocks = -(-self.n_tokens // self._block_tokens)
        index_layout = [
            ("<i8", n_blocks + 1),
            ("<u4", n_blocks),
            ("<i8", n_docs),
            ("<i8", n_docs + 1),
        ]
        sizes = [np.dtype(dtype).itemsize * count for dtype, count in index_layout]
        file.seek(trailer_offset - sum(sizes))
        self._block_offsets, self._crcs, self.doc_ids, self.token_offsets = (
            np.frombuffer(file.read(size), dtype)
            for (dtype, _), size in zip(index_layout, sizes)
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at positions ``[start, stop)``."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(
                f"Ids {start} to {stop} are outside the {self.n_tokens} of this file"
            )
        start_block = start // self._block_tokens
        stop_block = -(-stop // self._block_tokens)
        self._file.seek(int(self._block_offsets[start_block]))
        bounds = (
            self._block_offsets[start_block : stop_block + 1]
            - self._block_offsets[start_block]
        )
        packed = memoryview(self._file.read(int(bounds[-1])))
        for block, (start_byte, stop_byte) in enumerate(
            zip(bounds, bounds[1:]), start_block
        ):
            if zlib.crc32(packed[start_byte:stop_byte]) != self._crcs[block]:
                raise ValueError(f"Block {block} is damaged")
        base_offset = start_block * self._block_tokens
        return unpack(packed, self.bits)[start - base_offset : stop - base_offset]

    def document(self, doc_id: int) -> np.ndarray:
        """Read the token ids of the first document matching ``doc_id``."""
        row = np.searchsorted(self.doc_ids, doc_id)
        if row == len(self.doc_ids) or self.doc_ids[row] != doc_id:
            raise KeyError(doc_id)
        return self.ids(self.token_offsets[row], self.token_offsets[row + 1])
