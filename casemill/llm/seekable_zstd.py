"""Reader and writer for the Zstandard seekable format: independent frames plus a seek table.

The seek table stores the frame sizes in a skippable frame, so any Zstandard decoder can read the
file as a single stream.
"""

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# Constants from the seekable format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_FOOTER = "<IBI"  # number of frames, descriptor, magic


class SeekableWriter:
    """Writes entries into frames of about ``frame_bytes``. No entry spans two frames."""

    def __init__(self, stream: pa.NativeFile, frame_bytes: int, level: int):
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._pending = bytearray()
        self._sizes: list[tuple[int, int]] = []

    def add(self, entry: bytes) -> tuple[int, int]:
        """Append an entry and return its frame index and offset in the uncompressed frame."""
        if len(self._pending) + len(entry) > self._frame_bytes:
            self._end_frame()
        self._pending += entry
        return len(self._sizes), len(self._pending) - len(entry)

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self._sizes)
        table += struct.pack(_FOOTER, len(self._sizes), 0, _SEEKABLE_MAGIC)
        self._stream.write(struct.pack("<II", _SKIPPABLE_MAGIC, len(table)) + table)

    def _end_frame(self) -> None:
        if self._pending:
            frame = self._compressor.compress(self._pending)
            self._stream.write(frame)
            self._sizes.append((len(frame), len(self._pending)))
            self._pending = bytearray()


class SeekableReader:
    """Provides random access to a file's frames using its seek table."""

    def __init__(self, file: pa.NativeFile):
        footer_bytes = struct.calcsize(_FOOTER)
        footer_pos = file.size() - footer_bytes
        footer = (
            file.read_at(footer_bytes, footer_pos)
            if footer_pos >= 0
            else bytes(footer_bytes)
        )
        num_frames, descriptor, magic = struct.unpack(_FOOTER, footer)
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("The file does not end in a Zstandard seek table.")
        entry_fmt = "<III" if descriptor & _HAS_CHECKSUMS else "<II"
        table_bytes = num_frames * struct.calcsize(entry_fmt)
        table = struct.iter_unpack(
            entry_fmt, file.read_at(table_bytes, footer_pos - table_bytes)
        )
        self._bounds = list(accumulate((sizes[0] for sizes in table), initial=0))
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()

    def frame(self, index: int) -> bytes:
        """Return the decompressed bytes of one frame without reading any others."""
        start, stop = self._bounds[index : index + 2]
        return self._decompressor.decompress(self._file.read_at(stop - start, start))
