"""Array helpers for processing Arrow batches of documents on executors.

Texts are stored as one flat array plus `offsets`: text `i` is `flat[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

Batches = Iterator[pa.RecordBatch]
Model = TypeVar("Model")

SLICE_BYTES = 1 << 18
_ROW_BYTES = 64


def broadcast_model(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a model with its class and return a loader that unpickles it once per worker."""
    broadcast = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(model)})

    def load_model() -> Model:
        cache = broadcast.value
        if "model" not in cache:
            cache["model"] = cloudpickle.loads(cache.pop("packed"))
        return cache["model"]

    return load_model


def slice_text_batches(
    batches: Batches, max_bytes: int = SLICE_BYTES, column: str = "text"
) -> Batches:
    """Split batches into slices of at most `max_bytes` of text. A longer text gets its own slice.

    This makes a task's working memory scale with its longest text rather than its partition size.
    """
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        offsets = sizes_to_offsets(sizes + _ROW_BYTES)
        start = 0
        while start < len(batch):
            stop = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the row that each element of a flat array belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a flat array and its offsets to an Arrow binary array with one value per row."""
    byte_offsets = offsets.astype(np.int64) * flat.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(flat)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than `np.unique` for integers."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def build_word_byte_mask(separators: Iterable[int]) -> np.ndarray:
    """Build a boolean lookup table of the byte values that can be part of a word."""
    return ~np.isin(np.arange(256), list(separators))


def hash_words(
    texts: pa.Array, word_byte_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ASCII-lowercased word, and per-text offsets into the hashes.

    A word is a contiguous run of bytes allowed by `word_byte_mask`.
    """
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    is_word_byte = word_byte_mask.take(data)
    follows_boundary = np.concatenate([[True], ~is_word_byte])
    follows_boundary[offsets] = True
    is_word_start = is_word_byte & follows_boundary[:-1]
    word_data = data[is_word_byte]
    starts = np.flatnonzero(is_word_start[is_word_byte])
    positions = np.arange(len(word_data)) - np.repeat(
        starts, np.diff(starts, append=len(word_data))
    )
    hashes = np.add.reduceat(mix64(positions << 8 | word_data), starts)
    return hashes, np.searchsorted(np.flatnonzero(is_word_start), offsets)
