"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

Each table entry stores a frame's sizes and the low 32 bits of the XXH64 of its content. The table
is itself a skippable frame, so any Zstandard tool can decompress the whole file.
"""

from struct import calcsize, pack, unpack

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from tillstar.llm.batches import sizes_to_offsets

# Magic numbers and struct layouts from the format specification.
SKIPPABLE_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
SKIPPABLE_HEADER_FORMAT = "<II"
ENTRY_FORMAT = "<III"
FOOTER_FORMAT = "<IBI"


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class SeekableWriter:
    """Appends frames to a file. The file cannot be read until `finish` writes the seek table."""

    def __init__(self, file: pa.NativeFile, level: int = 3):
        self._file = file
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries: list[bytes] = []

    def add(self, content: bytes) -> None:
        self._append(self._compressor.compress(content), content)

    def add_note(self, metadata: bytes) -> None:
        """Write metadata as a skippable frame, which is excluded from the decompressed stream."""
        self._append(
            pack(SKIPPABLE_HEADER_FORMAT, SKIPPABLE_MAGIC, len(metadata)) + metadata,
            b"",
        )

    def finish(self) -> None:
        footer = pack(FOOTER_FORMAT, len(self._entries), HAS_CHECKSUMS, FOOTER_MAGIC)
        table = b"".join(self._entries) + footer
        self._file.write(
            pack(SKIPPABLE_HEADER_FORMAT, SEEK_TABLE_MAGIC, len(table)) + table
        )

    def _append(self, frame: bytes, content: bytes) -> None:
        self._file.write(frame)
        self._entries.append(
            pack(ENTRY_FORMAT, len(frame), len(content), _checksum(content))
        )


class SeekableReader:
    """Reads individual frames by index. Raises OSError if it detects corruption."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = file.size() - calcsize(FOOTER_FORMAT)
        if footer_offset < 0:
            raise OSError("The file is too short to have a seek table")
        self.frames, flags, magic = unpack(
            FOOTER_FORMAT, file.read_at(calcsize(FOOTER_FORMAT), footer_offset)
        )
        table_offset = footer_offset - self.frames * calcsize(ENTRY_FORMAT)
        if magic != FOOTER_MAGIC or not flags & HAS_CHECKSUMS or table_offset < 0:
            raise OSError("The file does not end in a seek table with checksums")
        entries = np.frombuffer(
            file.read_at(footer_offset - table_offset, table_offset), "<u4"
        ).reshape(-1, 3)
        self._bounds = sizes_to_offsets(entries[:, 0]).tolist()
        self._checksums = entries[:, 2]
        self.content_bounds = sizes_to_offsets(entries[:, 1])
        if self._bounds[-1] + calcsize(SKIPPABLE_HEADER_FORMAT) != table_offset:
            raise OSError("The seek table does not add up to the file's size")

    def read(self, frame_idx: int) -> bytes:
        try:
            content = self._decompressor.decompress(self._stored(frame_idx))
        except zstandard.ZstdError as error:
            raise OSError(f"Frame {frame_idx} is damaged: {error}") from error
        if _checksum(content) != self._checksums[frame_idx]:
            raise OSError(f"Frame {frame_idx} is damaged: its checksum differs")
        return content

    def read_note(self, frame_idx: int) -> bytes:
        return self._stored(frame_idx)[calcsize(SKIPPABLE_HEADER_FORMAT) :]

    def _stored(self, frame_idx: int) -> bytes:
        start, end = self._bounds[frame_idx : frame_idx + 2]
        return self._file.read_at(end - start, start)
