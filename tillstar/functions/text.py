"""Normalization and tokenization of manually entered names."""

from unicodedata import normalize

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    lit,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    trim,
)


def normalize_name(name: Column) -> Column:
    """Normalize a name to lowercase Unicode NFC, trimming and collapsing whitespace.

    Spark has no built-in Unicode normalization, so a pandas UDF normalizes each distinct name
    once per batch. Use it on dimension tables, not fact tables.
    """

    # Defined locally so it is serialized by value and executors do not need this package.
    @pandas_udf("string")
    def normalize_udf(names: pd.Series) -> pd.Series:
        normalized = {
            text: normalize("NFC", text).lower() for text in names.dropna().unique()
        }
        return names.map(normalized) if normalized else names

    return trim(regexp_replace(normalize_udf(name), r"[ \t\r\n]+", " "))


def distinct_words(text: Column) -> Column:
    """Return the distinct alphanumeric tokens in the text, or an empty array for null."""
    tokens = regexp_extract_all(coalesce(text, lit("")), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return array_distinct(tokens)
