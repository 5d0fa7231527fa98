"""Reader and writer for the seekable Zstandard format: independent frames followed by a seek table of their sizes.

The seek table is stored in a skippable frame, so any Zstandard decoder can also read the file sequentially.
"""

from __future__ import annotations

import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1

_PAIR, _PAIR_BYTES = "<II", 8
_FOOTER, _FOOTER_BYTES = "<IBI", 9
_CHECKSUM_FLAG = 0x80


class SeekableWriter:
    """Groups records into frames of about ``frame_bytes``. Records are never split across frames."""

    def __init__(self, sink: BinaryIO, frame_bytes: int, level: int = 3) -> None:
        self._sink, self._frame_bytes = sink, frame_bytes
        self._compress = zstandard.ZstdCompressor(
            level=level, write_checksum=True
        ).compress
        self._open_frame = bytearray()
        self._entries: list[bytes] = []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within the decompressed frame."""
        location = len(self._entries), len(self._open_frame)
        self._open_frame += record
        if len(self._open_frame) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        if self._open_frame:
            self._end_frame()
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), 0, SEEKABLE_MAGIC
        )
        self._sink.write(
            struct.pack(_PAIR, SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        frame = self._compress(self._open_frame)
        self._sink.write(frame)
        self._entries.append(struct.pack(_PAIR, len(frame), len(self._open_frame)))
        self._open_frame = bytearray()


class SeekableReader:
    """Reads individual frames using the seek table. Raises ``ValueError`` if the table is missing or invalid."""

    def __init__(self, source: BinaryIO) -> None:
        self._source = source
        footer_start = source.seek(0, 2) - _FOOTER_BYTES
        if footer_start < _PAIR_BYTES:
            raise ValueError("the file is too short to hold a seek table")
        self.frames, flags, magic = struct.unpack(
            _FOOTER, self._read(footer_start, _FOOTER_BYTES)
        )
        entry_struct = struct.Struct("<III" if flags & _CHECKSUM_FLAG else "<II")
        table_start = footer_start - self.frames * entry_struct.size
        if magic != SEEKABLE_MAGIC or table_start < _PAIR_BYTES:
            raise ValueError("the file does not end in a seek table")
        entries = entry_struct.iter_unpack(
            self._read(table_start, self.frames * entry_struct.size)
        )
        self._starts = list(accumulate((sizes[0] for sizes in entries), initial=0))
        if self._starts[-1] != table_start - _PAIR_BYTES:
            raise ValueError("the seek table does not match the size of the file")
        self._decompress = zstandard.ZstdDecompressor().decompress

    def frame(self, index: int) -> bytes:
        start, end = self._starts[index : index + 2]
        return self._decompress(self._read(start, end - start))

    def _read(self, start: int, size: int) -> bytes:
        self._source.seek(start)
        return self._source.read(size)
