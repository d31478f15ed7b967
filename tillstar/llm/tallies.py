"""Distributed counting over a DataFrame into a fixed-size array."""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tillstar.llm.batches import SLICE_BYTES, Batches, slice_text_batches

SECTION_CELLS = 1 << 13
_SECTION_SCHEMA = "section int, counts binary"
_SAFE_ADDITIONS = 1 << 31
_CELL_BATCH_SIZE = 1 << 14


def count_cells(
    texts: DataFrame,
    cells_of: Callable[[pa.RecordBatch], np.ndarray],
    size: int,
    slice_bytes: int = SLICE_BYTES,
) -> np.ndarray:
    """Count how often `cells_of` returns each of `size` cell indices over all slices of `texts`.

    `texts` must have a `text` column. Each task computes partial counts and splits them into
    sections, which are summed in a shuffle, so the driver collects only one array regardless of
    the number of tasks.
    """
    sections = -(-size // SECTION_CELLS)
    count = partial(
        _count_partition, cells_of=cells_of, sections=sections, slice_bytes=slice_bytes
    )
    partial_counts = texts.mapInArrow(count, _SECTION_SCHEMA)
    totals = np.zeros((sections, SECTION_CELLS), np.int64)
    for section, counts in (
        partial_counts.repartition("section")
        .mapInArrow(_merge_counts, _SECTION_SCHEMA)
        .collect()
    ):
        totals[section] = _decompress_section(counts)
    return totals.ravel()[:size]


def _count_partition(
    batches: Batches, cells_of: Callable, sections: int, slice_bytes: int
) -> Batches:
    counts = np.zeros((sections, SECTION_CELLS), np.uint32)
    n_increments = 0
    for batch in slice_text_batches(batches, slice_bytes):
        n_increments += _increment_counts(counts.ravel(), cells_of(batch))
        if n_increments >= _SAFE_ADDITIONS:
            yield _compress_sections(dict(enumerate(counts)))
            counts[:], n_increments = 0, 0
    yield _compress_sections(dict(enumerate(counts)))


def _increment_counts(counts: np.ndarray, cells: np.ndarray) -> int:
    for start in range(0, len(cells), _CELL_BATCH_SIZE):
        np.add.at(
            counts,
            cells[start : start + _CELL_BATCH_SIZE].astype(np.intp),
            np.uint32(1),
        )
    return len(cells)


def _merge_counts(batches: Batches) -> Batches:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for row in batch.to_pylist():
            totals[row["section"]] = totals.get(
                row["section"], 0
            ) + _decompress_section(row["counts"])
    yield _compress_sections(totals)


def _compress_sections(sections: dict[int, np.ndarray]) -> pa.RecordBatch:
    """Compress each section using the smallest dtype that fits, skipping all-zero sections."""
    compress = zstandard.ZstdCompressor(1).compress
    compressed = {
        section: compress(counts.astype(np.min_scalar_type(max_count)).tobytes())
        for section, counts in sections.items()
        if (max_count := counts.max())
    }
    columns = [
        pa.array(compressed.keys(), pa.int32()),
        pa.array(compressed.values(), pa.binary()),
    ]
    return pa.record_batch(columns, ["section", "counts"])


def _decompress_section(compressed: bytes) -> np.ndarray:
    raw = zstandard.decompress(compressed)
    return np.frombuffer(raw, f"u{len(raw) // SECTION_CELLS}").astype(np.int64)
