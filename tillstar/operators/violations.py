"""Cross-row data quality checks. Each returns its violations, so an empty result is a pass."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    lower,
    octet_length,
    shiftrightunsigned,
    startswith,
    substr,
    unhex,
    unix_date,
    when,
    xxhash64,
)

from tillstar.operators.bloom import possibly_in
from tillstar.operators.joins import lookup_join
from tillstar.operators.skew import is_small
from tillstar.schemas import TEXT

_HEX, _PLAIN = b"h", b"p"

# IDs of up to this many bytes are usually sequential, and so compress better than their hashes.
_SHORT_ID_BYTES = 24


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null `value` of `column`, with its count in `occurrences`."""
    values = df.select(col(column).alias("value")).dropna()
    if values.schema["value"].dataType == TEXT and not is_small(values):
        values = _find_candidate_duplicates(values)
    encode, decode = _build_shuffle_codec(values, "value")
    counts = (
        values.withColumns(encode).groupBy("value").agg(count("*").alias("occurrences"))
    )
    return counts.filter(col("occurrences") > 1).withColumns(decode)


def find_orphan_rows(
    df: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return rows whose non-null foreign key is not in `parent_column`, cast to the same type."""
    parent_key = col(parent_column).cast(df.schema[column].dataType).alias(column)
    encode, decode = (
        ({}, {})
        if is_small(parent.select(parent_key))
        else _build_shuffle_codec(df, column)
    )
    child_df = df.filter(col(column).isNotNull()).withColumns(encode)
    parent_keys_df = parent.select(parent_key).withColumns(encode).distinct()
    return lookup_join(child_df, parent_keys_df, [column], "left_anti").withColumns(
        decode
    )


def find_overlapping_intervals(
    df: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Return pairs of a key's date intervals where `a` starts before `b` and ends after `b` starts.

    Intervals are deduplicated, and a null end is reported as 9999-12-31. Only intervals that extend
    past the key's next start are joined, so the left side of the join is empty for valid data.
    """
    intervals = df.select(
        *keys, start, coalesce(end, lit(date.max)).alias(end)
    ).distinct()
    later_starts_window = (
        Window.partitionBy(*keys)
        .orderBy(unix_date(start).desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    overlapping = (
        intervals.withColumn("_next_start", F.min(start).over(later_starts_window))
        .filter(col(end) > col("_next_start"))
        .drop("_next_start")
    )
    a = overlapping.withColumnsRenamed({start: f"a_{start}", end: f"a_{end}"})
    b = intervals.withColumnsRenamed({start: f"b_{start}", end: f"b_{end}"})
    b_start = col(f"b_{start}")
    return a.join(b, list(keys)).filter(
        (col(f"a_{start}") < b_start) & (b_start < col(f"a_{end}"))
    )


def _find_candidate_duplicates(values: DataFrame) -> DataFrame:
    """Keep all duplicate strings and a few false positives. Long values are shuffled as hashes."""
    value = col("value")
    is_short = octet_length(value) <= _SHORT_ID_BYTES
    digest = unhex(F.hex(shiftrightunsigned(xxhash64(value), 24)))
    fingerprint = when(is_short, value.cast("binary")).otherwise(digest)
    duplicates = (
        values.groupBy(fingerprint.alias("brief")).count().filter(col("count") > 1)
    )
    return possibly_in(values, fingerprint, duplicates.select("brief"))


def _build_shuffle_codec(
    df: DataFrame, column: str
) -> tuple[dict[str, Column], dict[str, Column]]:
    """Return lossless encode and decode expressions that reduce a column's shuffle size.

    Hex keys compress poorly, so they are shuffled as binary. A prefix byte marks hex or plain text.
    """
    if df.schema[column].dataType != TEXT:
        return {}, {}
    value = col(column)
    is_hex = lower(F.hex(unhex(value))) == value
    payload = substr(value, lit(2))
    as_bytes = when(is_hex, concat(lit(_HEX), unhex(value)))
    as_text = when(startswith(value, lit(_HEX)), lower(F.hex(payload)))
    return (
        {column: as_bytes.otherwise(concat(lit(_PLAIN), value.cast("binary")))},
        {column: as_text.otherwise(payload.cast(TEXT))},
    )
