"""Mergeable sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)

# 2**14 registers: at most 16 kB per sketch, for a standard error below one percent.
_LOG_REGISTERS = 14


def distinct_sketch(col_name: str) -> Column:
    """Build a HyperLogLog sketch of a column's non-null values.

    Values are hashed first because the sketch supports few types and ignores empty strings.
    """
    return hll_sketch_agg(
        when(col(col_name).isNotNull(), xxhash64(col_name)), _LOG_REGISTERS
    )


def estimate_distinct_union(sketch_col: str) -> Column:
    """Merge a group's sketches and return the approximate distinct count."""
    return hll_sketch_estimate(hll_union_agg(sketch_col))
