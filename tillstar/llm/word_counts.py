"""Exact corpus-wide word counts for bundles of texts, without exploding to one row per word.

Each bundle lists only its distinct words, which avoids hot keys. The list is hash-partitioned into
chunks, one per bucket. Each task sums the counts for one bucket and returns the totals for every
chunk, keyed by its source bundle.
"""

from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillstar.llm.batches import (
    Batches,
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    mix64,
)
from tillstar.session import get_task_count

# Approximate number of word list bytes aggregated by each task.
BUCKET_BYTES = 1 << 22

# Longer words are replaced by their SHA-256 digest so a repeated long word cannot fill a bucket.
MAX_LISTED_WORD_LENGTH = 256

_BYTE_CODES = mix64(np.arange(256)).astype(np.uint32)
_BUCKETED_COUNTS_SCHEMA = (
    "bucket int, bundle long, words string, places binary, counts binary"
)
_TOTALS_SCHEMA = "bundle long, places binary, totals binary, kinds long"


def encode_word_list(words: pa.Array) -> pa.Array:
    """Encode words as one space-delimited string. Words must not contain whitespace or A-Z."""
    is_long = pc.greater(pc.binary_length(words), MAX_LISTED_WORD_LENGTH)
    if long_words := words.filter(is_long).to_pylist():
        digests = [f"SHA{sha256(word.encode()).hexdigest()}" for word in long_words]
        words = pc.replace_with_mask(words, is_long, pa.array(digests))
    return _join_words(words, np.array([0, len(words)]))


def aggregate_corpus_counts(bundles: DataFrame, total_bytes: int) -> DataFrame:
    """Sum the 32-bit `counts` of each `bundle` by word. `words` comes from `encode_word_list`.

    `total_bytes` is the combined size of all word lists. Returns one row per `bundle` and non-empty
    bucket, to be read with `unpack_word_totals`. The `kinds` column sums to the number of distinct
    words with a non-zero total.
    """
    buckets = max(get_task_count(bundles.sparkSession), -(-total_bytes // BUCKET_BYTES))
    word_lists = bundles.select("bundle", "words", "counts").filter(
        "octet_length(words) > 0"
    )
    chunks = word_lists.mapInArrow(
        partial(_split_into_buckets, buckets=buckets), _BUCKETED_COUNTS_SCHEMA
    )
    return chunks.repartitionById(buckets, "bucket").mapInArrow(
        _sum_bucket_counts, _TOTALS_SCHEMA
    )


def unpack_word_totals(chunks: pa.Table) -> np.ndarray:
    """Unpack one bundle's `aggregate_corpus_counts` rows into totals in word list order."""
    positions = unpack_numbers(chunks["places"], np.int32)
    totals = np.empty(len(positions), np.int64)
    totals[positions] = unpack_numbers(chunks["totals"], np.int64)
    return totals


def unpack_numbers(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode a column packed by `to_binary_array` into a flat array of `dtype`."""
    return flatten_bytes(packed.combine_chunks())[0].view(dtype)


def _split_into_buckets(batches: Batches, buckets: int) -> Batches:
    for bundle in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        words = _split_words(bundle["words"]).values
        bucket_ids = (_hash_words(words) % buckets).astype(np.min_scalar_type(buckets))
        positions = np.argsort(bucket_ids, kind="stable")
        sizes = np.bincount(bucket_ids)
        nonempty_buckets = np.flatnonzero(sizes)
        offsets = sizes_to_offsets(sizes[nonempty_buckets])
        yield pa.record_batch(
            {
                "bucket": nonempty_buckets.astype(np.int32),
                "bundle": bundle["bundle"].to_numpy().repeat(len(nonempty_buckets)),
                "words": _join_words(words.take(positions), offsets),
                "places": to_binary_array(positions.astype(np.int32), offsets),
                "counts": to_binary_array(
                    flatten_bytes(bundle["counts"])[0].view(np.int32)[positions],
                    offsets,
                ),
            }
        )


def _sum_bucket_counts(batches: Batches) -> Batches:
    if not (input_batches := list(batches)):
        return
    chunks = pa.Table.from_batches(input_batches)
    words = _split_words(chunks["words"].combine_chunks())
    word_ids = words.values.dictionary_encode().indices.to_numpy()
    totals = np.bincount(word_ids, unpack_numbers(chunks["counts"], np.int32)).astype(
        np.int64
    )
    chunk_by_word = np.empty(len(totals), np.int64)
    chunk_by_word[word_ids] = words.value_parent_indices().to_numpy()
    output_columns = {
        "bundle": chunks["bundle"],
        "places": chunks["places"],
        "totals": to_binary_array(totals[word_ids], words.offsets.to_numpy()),
        "kinds": np.bincount(chunk_by_word[totals > 0], minlength=len(chunks)),
    }
    yield from pa.table(output_columns).to_batches()


def _hash_words(words: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(words)
    codes = np.arange(len(data), dtype=np.uint32).astype(np.uint8)
    codes -= offsets[:-1].astype(np.uint8).repeat(np.diff(offsets))
    codes *= 37
    codes += data
    return np.add.reduceat(_BYTE_CODES.take(codes), offsets[:-1], dtype=np.uint32)


def _join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets.astype(np.int32), words), " "
    )


def _split_words(word_lists: pa.Array) -> pa.ListArray:
    return pc.ascii_split_whitespace(word_lists.cast(pa.string()))
