"""Read and write the seekable Zstandard format: independent frames followed by a seek table in a skippable frame.

Any Zstandard decoder can read the file as a single stream. The seek table lists the frame sizes, which gives
decoders that support the format random access to individual frames.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import xxhash
import zstandard

# Magic numbers for the seek table frame and its footer, and the footer's checksum flag.
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80

_HEADER, _ENTRY, _PLAIN_ENTRY, _FOOTER = map(
    struct.Struct, ("<II", "<III", "<II", "<IBI")
)


class CorruptBundleError(ValueError):
    """Raised when a file's seek table is missing or does not match its contents."""


class SeekableWriter:
    """Appends frames to a stream. `size` is the number of bytes written so far."""

    def __init__(self, stream: BinaryIO, level: int):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._entries: list[bytes] = []
        self._digest = xxhash.xxh3_128()
        self.size = 0

    def add_frame(self, content: bytes) -> int:
        """Compress and write one frame, and return its index."""
        frame = self._compressor.compress(content)
        self._write(frame)
        self._entries.append(_ENTRY.pack(len(frame), len(content), _checksum(content)))
        return len(self._entries) - 1

    def finish(self) -> str:
        """Write the seek table and return the hex digest of the whole file."""
        seek_table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), _HAS_CHECKSUMS, _FOOTER_MAGIC
        )
        self._write(_HEADER.pack(_TABLE_MAGIC, len(seek_table)) + seek_table)
        return self._digest.hexdigest()

    def _write(self, content: bytes) -> None:
        self._stream.write(content)
        self._digest.update(content)
        self.size += len(content)


class SeekableReader:
    """Reads individual frames using the file's seek table. `len()` returns the number of frames."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._size = file.seek(0, 2)
        frame_count, flags, magic = _FOOTER.unpack(self._tail(_FOOTER.size))
        if magic != _FOOTER_MAGIC:
            raise CorruptBundleError("the file does not end in a seek table")
        entry_struct = _ENTRY if flags & _HAS_CHECKSUMS else _PLAIN_ENTRY
        seek_table = self._tail(
            _HEADER.size + frame_count * entry_struct.size + _FOOTER.size
        )
        self._entries = list(
            entry_struct.iter_unpack(seek_table[_HEADER.size : -_FOOTER.size])
        )
        self._starts = [0, *accumulate(entry[0] for entry in self._entries)]
        has_valid_header = _HEADER.unpack_from(seek_table) == (
            _TABLE_MAGIC,
            len(seek_table) - _HEADER.size,
        )
        if not has_valid_header or self._starts[-1] + len(seek_table) != self._size:
            raise CorruptBundleError("the seek table does not fit the file")

    def __len__(self) -> int:
        return len(self._entries)

    def frame(self, index: int) -> bytes:
        """Return the decompressed frame at `index`, validated against the seek table."""
        compressed_size, size, *checksum = self._entries[index]
        self._file.seek(self._starts[index])
        try:
            content = zstandard.decompress(
                self._file.read(compressed_size), max_output_size=size
            )
        except zstandard.ZstdError as error:
            raise CorruptBundleError(f"frame {index} cannot be decompressed") from error
        if len(content) != size or checksum not in ([], [_checksum(content)]):
            raise CorruptBundleError(
                f"frame {index} differs from its entry in the seek table"
            )
        return content

    def _tail(self, size: int) -> bytes:
        if size > self._size:
            raise CorruptBundleError("the file is too short for its seek table")
        self._file.seek(self._size - size)
        return self._file.read(size)


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
