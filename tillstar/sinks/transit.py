"""Compact row encoding for the shuffle, sort and staging steps of a table write.

Hex keys compress poorly in a shuffle, so derivable columns are nulled out and the remaining hex
keys are encoded as binary. Rows that would not round-trip exactly keep their original values.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unhex, when
from pyspark.sql.types import StructType

from tillstar.schemas import BYTES, BOOLEAN, columns


class ShuffleCodec:
    """Encode and decode `derived` columns (name to SQL expression) and lowercase `hex_keys`."""

    def __init__(self, derived: Mapping[str, str], hex_keys: Sequence[str]):
        self._bytes = {f"_bytes_{name}": name for name in hex_keys}
        self._rules = {
            **derived,
            **{
                name: f"lower(hex({bytes_col}))"
                for bytes_col, name in self._bytes.items()
            },
        }

    def schema(self, table_schema: StructType) -> StructType:
        """Return the schema of the encoded rows."""
        if not self._rules:
            return table_schema
        return columns(
            table_schema, **dict.fromkeys(self._bytes, BYTES), _is_short=BOOLEAN
        )

    def shortened(self, df: DataFrame) -> DataFrame:
        if not self._rules:
            return df
        is_lossless = " AND ".join(
            f"{name} <=> ({expr})" for name, expr in self._rules.items()
        )
        return (
            df.select(
                "*",
                *[
                    unhex(name).alias(bytes_col)
                    for bytes_col, name in self._bytes.items()
                ],
            )
            .withColumn("_is_short", F.expr(is_lossless))
            .withColumns(
                {name: when(~col("_is_short"), col(name)) for name in self._rules}
            )
        )

    def restored(self, df: DataFrame) -> DataFrame:
        if not self._rules:
            return df
        decoded_cols = {
            name: F.expr(f"if(_is_short, {expr}, {name})")
            for name, expr in self._rules.items()
        }
        return df.withColumns(decoded_cols).drop("_is_short", *self._bytes)
