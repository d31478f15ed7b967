"""Surrogate keys.

Each key is a hash of the natural key, so any job can compute it without a lookup. Facts get their
vendor and category keys without joining those dimensions, and keys are stable across rebuilds.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, md5, substring_index


def surrogate_key(first_col: Column, *other_cols: Column) -> Column:
    """Return the hex MD5 of the `|`-delimited column values, or null if any value is null."""
    parts = [first_col.cast("string")]
    for col in other_cols:
        parts += [lit("|"), col.cast("string")]
    return md5(concat(*parts))


def extract_store(ledger_key: Column) -> Column:
    """Extract the source store from the first segment of a file's path."""
    return substring_index(ledger_key, "/", 1)
