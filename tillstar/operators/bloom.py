"""Prefilter a large table by a set of keys without shuffling it.

The keys are hashed into a blocked Bloom filter: a table of at most `MAX_WORDS` 64-bit words, which
is safe to broadcast regardless of the key count. The false positive rate is about 5% at ten million
keys, and the filter becomes ineffective beyond a hundred million. There are no false negatives, so
prefiltering does not change the result of a later exact join. Null is treated as a regular key.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    shiftright,
    xxhash64,
)

MAX_WORDS = 1 << 20
_HASH_BIT_OFFSETS = (40, 46, 52, 58)


def possibly_in(rows: DataFrame, key: Column | str, wanted: DataFrame) -> DataFrame:
    """Return the rows whose `key` is in `wanted`, plus any false positives.

    `wanted` must have a single column of the same type as `key`.
    """
    return _apply_bloom_filter(rows, key, wanted, "left_semi")


def surely_not_in(rows: DataFrame, key: Column | str, wanted: DataFrame) -> DataFrame:
    """Return the rows rejected by the Bloom filter, the exact complement of `possibly_in`."""
    return _apply_bloom_filter(rows, key, wanted, "left_anti")


def _apply_bloom_filter(
    rows: DataFrame, key: Column | str, wanted: DataFrame, how: str
) -> DataFrame:
    index, mask = _word_index_and_mask(wanted[0])
    bloom = wanted.groupBy(index.alias("_bloom_word")).agg(
        bit_or(mask).alias("_bloom_bits")
    )
    index, mask = _word_index_and_mask(key)
    all_bits_set = (index == bloom["_bloom_word"]) & (
        mask.bitwiseAND(bloom["_bloom_bits"]) == mask
    )
    return rows.join(broadcast(bloom), all_bits_set, how)


def _word_index_and_mask(key: Column | str) -> tuple[Column, Column]:
    """Return a key's word index in the filter and its bit mask within that word."""
    digest = xxhash64(key)
    positions = [
        shiftright(digest, offset).bitwiseAND(63).cast("int")
        for offset in _HASH_BIT_OFFSETS
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    ]
    return digest.bitwiseAND(MAX_WORDS - 1), reduce(
        lambda mask, bit: mask.bitwiseOR(bit), bits
    )
