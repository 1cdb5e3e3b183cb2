"""Read and write bundles of named records in the Zstandard seekable format.

Records are grouped into independent frames, followed by two skippable frames that standard decoders
ignore: a directory mapping each record name to its frame and offset within that frame, and the
format's seek table listing all frame sizes. Reading a record decompresses only one frame.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby
from typing import BinaryIO, NamedTuple

import zstandard

# The seekable format defines the first two magic numbers. The third is our skippable-frame magic for the directory.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_DIRECTORY_MAGIC = 0x184D2A50

_UINT32_PAIR_FORMAT = "<II"
_FOOTER_FORMAT = "<IBI"


class RecordLocation(NamedTuple):
    """A record's frame index and its byte range within the decompressed frame."""

    frame: int
    offset: int
    length: int


class BundleWriter:
    """Streaming bundle writer. Flushes a frame once it reaches ``frame_bytes``; records never span frames."""

    def __init__(self, file: BinaryIO, frame_bytes: int, level: int) -> None:
        self._file, self._frame_bytes = file, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._open_frame = bytearray()
        self._frame_sizes: list[tuple[int, int]] = []
        self.directory: list[tuple[str, RecordLocation]] = []

    def add(self, name: str, record: bytes) -> None:
        """Append one record."""
        self.directory.append(
            (
                name,
                RecordLocation(
                    len(self._frame_sizes), len(self._open_frame), len(record)
                ),
            )
        )
        self._open_frame += record
        if len(self._open_frame) >= self._frame_bytes:
            self._close_frame()

    def finish(self) -> None:
        """Write the last frame, the directory and the seek table."""
        if self._open_frame:
            self._close_frame()
        directory = self._compressor.compress(json.dumps(self.directory).encode())
        self._write_frame(_build_skippable_frame(_DIRECTORY_MAGIC, directory), 0)
        entries = b"".join(
            struct.pack(_UINT32_PAIR_FORMAT, *sizes) for sizes in self._frame_sizes
        )
        footer = struct.pack(_FOOTER_FORMAT, len(self._frame_sizes), 0, _SEEKABLE_MAGIC)
        self._file.write(_build_skippable_frame(_SEEK_TABLE_MAGIC, entries + footer))

    def _close_frame(self) -> None:
        self._write_frame(
            self._compressor.compress(self._open_frame), len(self._open_frame)
        )
        self._open_frame = bytearray()

    def _write_frame(self, frame: bytes, decompressed_size: int) -> None:
        self._file.write(frame)
        self._frame_sizes.append((len(frame), decompressed_size))


class BundleReader:
    """Random-access bundle reader that locates frames using the trailing seek table."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = file.seek(0, 2) - struct.calcsize(_FOOTER_FORMAT)
        footer = self._read(max(footer_offset, 0), struct.calcsize(_FOOTER_FORMAT))
        if footer_offset < 0 or struct.unpack(_FOOTER_FORMAT, footer)[1:] != (
            0,
            _SEEKABLE_MAGIC,
        ):
            raise ValueError("The bundle does not end in a seek table")
        table_bytes = struct.unpack(_FOOTER_FORMAT, footer)[0] * struct.calcsize(
            _UINT32_PAIR_FORMAT
        )
        entries = struct.iter_unpack(
            _UINT32_PAIR_FORMAT, self._read(footer_offset - table_bytes, table_bytes)
        )
        self._frame_offsets = list(
            accumulate((compressed_size for compressed_size, _ in entries), initial=0)
        )

    def directory(self) -> list[tuple[str, RecordLocation]]:
        """Return the name and location of every record, in write order."""
        content = self._stored_frame(len(self._frame_offsets) - 2)[
            struct.calcsize(_UINT32_PAIR_FORMAT) :
        ]
        entries = json.loads(self._decompressor.decompress(content))
        return [(name, RecordLocation(*location)) for name, location in entries]

    def records(self, locations: Iterable[RecordLocation]) -> Iterator[bytes]:
        """Yield the records at ``locations``, in write order. A corrupt frame raises an error."""
        for frame_index, frame_locations in groupby(
            sorted(locations), key=lambda location: location.frame
        ):
            content = self._decompressor.decompress(self._stored_frame(frame_index))
            for _, offset, length in frame_locations:
                yield content[offset : offset + length]

    def _stored_frame(self, frame_index: int) -> bytes:
        start, stop = self._frame_offsets[frame_index : frame_index + 2]
        return self._read(start, stop - start)

    def _read(self, offset: int, length: int) -> bytes:
        self._file.seek(offset)
        return self._file.read(length)


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_UINT32_PAIR_FORMAT, magic, len(content)) + content
