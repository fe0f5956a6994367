"""Read and write the Zstandard Seekable Format: independent frames, then a table of their sizes and checksums.

The seek table is stored in a skippable frame, so any zstd tool can still decompress the whole file.
"""

import struct
from collections.abc import Iterator, Sequence
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from tillscope.llm.arrays import lengths_to_offsets

# Seek table layout: frame header, one entry per frame, footer.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"

# Reads of adjacent frames are coalesced into requests of about this size.
_REQUEST_BYTES = 8 << 20


class SeekableWriter:
    """Appends frames to a stream; `finish` adds the seek table."""

    def __init__(self, stream: BinaryIO, level: int = 3) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries: list[bytes] = []

    def add(self, content: bytes) -> None:
        """Compress `content` and write it as the next frame."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append(
            struct.pack(_ENTRY, len(frame), len(content), _checksum(content))
        )

    def finish(self) -> None:
        """Write the seek table. No frames may be added afterwards."""
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        self._stream.write(
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class SeekableReader:
    """Uses a file's seek table to read only the requested frames. Raises ValueError if the file is corrupt."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        footer_size = struct.calcsize(_FOOTER)
        entry_size = struct.calcsize(_ENTRY)
        footer_start = file.size() - footer_size
        if footer_start < 0:
            raise ValueError("The file is too short to have a seek table")
        num_frames, descriptor, magic = struct.unpack(
            _FOOTER, file.read_at(footer_size, footer_start)
        )
        table_start = footer_start - num_frames * entry_size
        if (magic, descriptor) != (_SEEKABLE_MAGIC, _HAS_CHECKSUMS) or table_start < 0:
            raise ValueError("The file doesn't end in a seek table with checksums")
        entries = np.frombuffer(
            file.read_at(num_frames * entry_size, table_start), "<u4"
        ).reshape(num_frames, 3)
        self._offsets = lengths_to_offsets(entries[:, 0])
        self._checksums = entries[:, 2]
        self.content_sizes = entries[:, 1].astype(np.int64)
        if self._offsets[-1] != table_start - struct.calcsize(_HEADER):
            raise ValueError("The seek table doesn't account for the file's bytes")

    def read(self, frame_indices: Sequence[int]) -> Iterator[bytes]:
        """Yield each frame's decompressed content after verifying its checksum. Indices must be in ascending order."""
        frame_indices = np.asarray(frame_indices, np.int64)
        decompressor = zstandard.ZstdDecompressor()
        is_boundary = (np.diff(frame_indices) != 1) | (
            np.diff(self._offsets[frame_indices] // _REQUEST_BYTES) != 0
        )
        for request_frames in filter(
            len, np.split(frame_indices, np.flatnonzero(is_boundary) + 1)
        ):
            offsets = self._offsets[request_frames[0] : request_frames[-1] + 2].tolist()
            data = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
            for frame_idx, start, end in zip(request_frames, offsets, offsets[1:]):
                try:
                    content = decompressor.decompress(
                        data[start - offsets[0] : end - offsets[0]]
                    )
                except zstandard.ZstdError as error:
                    raise ValueError(f"Frame {frame_idx} is damaged") from error
                if _checksum(content) != self._checksums[frame_idx]:
                    raise ValueError(f"Frame {frame_idx} is damaged")
                yield content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
