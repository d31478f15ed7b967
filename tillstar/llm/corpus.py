"""Shared helpers for document tables, which must have `doc_id` and `text` columns.

Both columns may contain nulls and duplicates. Reporting operators read only these two columns;
filtering operators pass every input column through unchanged, regardless of its name.
"""

from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    char_length,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

from tillstar.operators.bloom import possibly_in, surely_not_in

FOLDS = 5


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, converting nulls to empty strings and replacing invalid UTF-8."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def doc_id() -> Column:
    return col("doc_id").cast("long")


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select `doc_id` as a long, sanitized non-null `text`, and any extra columns."""
    return docs.select(
        doc_id().alias("doc_id"), sanitize_text().alias("text"), *extra_columns
    )


def row_key() -> Column:
    """Build a non-null composite key of ID and text hash, since IDs can be null or duplicated."""
    return struct(
        doc_id().alias("doc_id"), xxhash64(sanitize_text()).alias("text_hash")
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII text uses `lower`, which is equivalent and much faster."""
    is_ascii = octet_length(text) == char_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def in_fold(fold: int) -> Column:
    """Check whether a document is in `fold`, one of five deterministic folds. False for null IDs."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % FOLDS).eqNullSafe(fold)


def to_exact_fraction(threshold: float) -> Fraction:
    """Convert a threshold to a fraction so that boundary cases use exact integer arithmetic."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"A threshold lies above 0 and at most at 1, not at {threshold}"
        )
    return Fraction(threshold).limit_denominator(10_000)


def split_by_row_keys(
    docs: DataFrame, row_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents into definite non-matches and possible matches by a `row_keys` Bloom filter.

    Filtering operators pass the non-matches through unchanged, so most text is never shuffled.
    """
    return surely_not_in(docs, row_key(), row_keys), possibly_in(
        docs, row_key(), row_keys
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select `row_key` and nest all input columns in a `row` struct to avoid name collisions."""
    return docs.select(row_key().alias("row_key"), struct("*").alias("row"))
