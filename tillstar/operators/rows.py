"""Helpers to union, diff, replicate and deduplicate rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence, struct

from tillstar.session import get_task_count

COPIES_PER_CHUNK = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return distinct rows whose count changed from `before` to `after`; `gain` is the delta."""
    signed_dfs = [before.withColumn("gain", lit(-1)), after.withColumn("gain", lit(1))]
    deltas = (
        union_all(signed_dfs).groupBy(*before.columns).agg(F.sum("gain").alias("gain"))
    )
    return deltas.filter(col("gain") != 0)


def repeat_rows(rows: DataFrame, times: str) -> DataFrame:
    """Replicate each row by the count in its `times` column, then drop that column.

    Large counts are split into chunks that are exploded in parallel.
    """
    chunk_starts = sequence(lit(0), col(times) - 1, lit(COPIES_PER_CHUNK))
    chunk_size = least(col(times) - col("_start"), lit(COPIES_PER_CHUNK))
    return (
        rows.filter(col(times) > 0)
        .withColumn("_start", explode(chunk_starts))
        .repartition(get_task_count(rows.sparkSession), "_start", *rows.columns)
        .withColumn("_copy", explode(sequence(lit(1), chunk_size)))
        .drop(times, "_start", "_copy")
    )


def max_row_per_key(
    rows: DataFrame, keys: Sequence[str], by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate on `keys`, keeping the maximum row ordered by `by`, then by all other columns.

    Nulls sort lowest. `aggregates` become extra columns, computed over all of the key's rows. Using
    an aggregate instead of a window reduces hot keys on the map side and supports streaming.
    """
    other_cols = [name for name in rows.columns if name not in (*keys, *by)]
    max_rows = rows.groupBy(*keys).agg(
        F.max(struct(*by, *other_cols)).alias("_winner"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    return max_rows.select(*keys, "_winner.*", *aggregates).select(
        *rows.columns, *aggregates
    )
