"""Reader and writer for the Zstandard seekable format.

A file consists of independent frames followed by a seek table in a skippable frame. Any Zstandard
decoder can read it sequentially and will ignore the table.
"""

from __future__ import annotations

import struct
from io import SEEK_END
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Constants and struct layouts defined by the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER = "<II"
_ENTRY = "<II"
_ENTRY_WITH_CHECKSUM = "<III"
_FOOTER = "<IBI"


class SeekableWriter:
    """Writes compressed frames to a stream, followed by their seek table."""

    def __init__(self, stream: BinaryIO, level: int = 3) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._entries: list[bytes] = []

    def add_frame(self, content: bytes) -> int:
        """Write an independently decompressible frame and return its index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append(struct.pack(_ENTRY, len(frame), len(content)))
        return len(self._entries) - 1

    def finish(self) -> None:
        """Write the seek table."""
        footer = struct.pack(_FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC)
        table = b"".join([*self._entries, footer])
        self._stream.write(struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(table)) + table)


class SeekableReader:
    """Provides random access to a file's frames using its seek table."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_bytes = struct.calcsize(_FOOTER)
        file.seek(-footer_bytes, SEEK_END)
        self.frames, descriptor, magic = struct.unpack(_FOOTER, file.read(footer_bytes))
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("the file does not end in a seek table")
        entry_format = _ENTRY_WITH_CHECKSUM if descriptor & _HAS_CHECKSUMS else _ENTRY
        table_bytes = self.frames * struct.calcsize(entry_format)
        file.seek(-footer_bytes - table_bytes, SEEK_END)
        entries = struct.iter_unpack(entry_format, file.read(table_bytes))
        self._bounds = list(accumulate((entry[0] for entry in entries), initial=0))

    def frame(self, index: int) -> bytes:
        """Read and decompress the frame at ``index``."""
        start, stop = self._bounds[index : index + 2]
        self._file.seek(start)
        return self._decompressor.decompressobj().decompress(
            self._file.read(stop - start)
        )
