"""Executor-side file I/O: listing, reading and writing files in the landing area.

This module is pickled by value, so executors do not need the package installed. It must therefore
not import anything from the package.
"""

import io
import posixpath
import re
import sys
from codecs import BOM_UTF8
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

_CSV_FIELD_PATTERN = rb'(?:"(?:[^"]++|"")*+"|(?!"))[^,\n]*+'
_COMPLETE_RECORDS_RE = re.compile(
    rb'(?:[^"\n]*+\n|%b(?:,%b)*+\n)*+' % (_CSV_FIELD_PATTERN, _CSV_FIELD_PATTERN)
)


def expand_folders(
    entries: Batches, file_system: fs.FileSystem, recursive: bool
) -> Batches:
    """Replace each directory row (a `path` with a null `file_mtime`) with its entries."""
    for batch in entries:
        yield batch.drop_null()
        for directory in batch.filter(batch["file_mtime"].is_null())[
            "path"
        ].to_pylist():
            selector = fs.FileSelector(
                directory, allow_not_found=True, recursive=recursive
            )
            file_infos = file_system.get_file_info(selector)
            paths = [entry.path for entry in file_infos]
            mtimes = [
                entry.mtime_ns / 10**9 if entry.is_file else None
                for entry in file_infos
            ]
            sizes = [entry.size for entry in file_infos]
            yield pa.record_batch([paths, mtimes, sizes], schema=batch.schema)


def read_pieces(
    files: Batches, piece_bytes: int, root: fs.FileSystem | None
) -> Batches:
    """Expand each file row into one row per chunk, with its `piece` index and `content`.

    Files without inline content are read from their `ledger_key` path under `root`.
    """
    rows, buffered_bytes = [], 0
    for batch in files:
        for file_row in batch.to_pylist():
            with _open(file_row, root) as stream:
                for chunk_index, content in enumerate(
                    iter_csv_chunks(stream, piece_bytes)
                ):
                    rows.append(file_row | {"content": content, "piece": chunk_index})
                    buffered_bytes += len(content)
                    if buffered_bytes >= piece_bytes:
                        yield pa.RecordBatch.from_pylist(rows)
                        rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _open(file_row: dict, root: fs.FileSystem | None) -> BinaryIO:
    content = file_row.get("content")
    return (
        root.open_input_file(file_row["ledger_key"])
        if content is None
        else io.BytesIO(content)
    )


def iter_csv_chunks(stream: BinaryIO, piece_bytes: int) -> Iterator[bytes]:
    """Yield CSV chunks of roughly `piece_bytes`, splitting only at newlines outside quotes.

    At least one chunk is yielded, and the first includes the header. A UTF-8 BOM is stripped.
    """
    buffer = stream.read(len(BOM_UTF8)).removeprefix(BOM_UTF8) + stream.read(
        piece_bytes
    )
    read_size = piece_bytes
    while block := stream.read(read_size):
        chunk = _COMPLETE_RECORDS_RE.match(buffer)[0]
        if chunk.strip(b"\r\n"):
            yield chunk
            buffer = buffer[len(chunk) :] + block
            read_size = piece_bytes
        else:
            buffer, read_size = buffer + block, 2 * read_size
    yield buffer


def write_files(files: Batches, root: fs.FileSystem) -> Batches:
    """Write each file's `content` to its `ledger_key` path under `root` and yield the keys."""
    for batch in files:
        for file_row in batch.to_pylist():
            path = posixpath.normpath(file_row["ledger_key"])
            if path.split("/")[0] in ("", ".", ".."):
                raise ValueError(
                    f"{file_row['ledger_key']!r} lies outside the landing folder"
                )
            if parent_dir := posixpath.dirname(path):
                root.create_dir(parent_dir)
            with root.open_output_stream(path, compression=None) as stream:
                stream.write(file_row["content"].encode())
        yield batch.select(["ledger_key"])
