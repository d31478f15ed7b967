"""Skew-resistant joins between a large table and a lookup table."""

import math
import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    last_day,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    trunc,
    xxhash64,
)

from tillstar.operators.bloom import possibly_in, surely_not_in
from tillstar.operators.skew import estimate_salt_buckets, is_small
from tillstar.schemas import DATE, INT, LONG, columns
from tillstar.scratch import Workspace
from tillstar.session import create_local_dataframe

# Rows plus versions that fit in one task's memory, with headroom for broadcasts.
ROWS_PER_MONTH_TASK = 400_000

_SUPPORTED_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Equi-join `df` to `lookup` on `keys`, with `where` as an additional join condition.

    The join strategy depends on the input sizes:

    - If `lookup` is small, it is broadcast.
    - If `df` is small, its keys are broadcast to filter the lookup before the shuffle.
    - Otherwise both sides are shuffled, and each hot key of `df` is salted: its rows are spread
      over several salt buckets and its lookup rows are replicated to each. AQE skew handling is not
      enough, because it does not apply when the lookup has just been aggregated on the join key.

    The last two strategies scan the keys an extra time. If `df` is expensive to compute, pass a
    plain scan containing all of its keys as `keys_from`. Non-key columns must have different names
    on the two sides.
    """
    if how not in _SUPPORTED_JOIN_TYPES:
        raise ValueError(
            f"A lookup join is one of {_SUPPORTED_JOIN_TYPES}, not {how!r}"
        )
    keys = list(keys)
    key_source = df if keys_from is None else keys_from
    if is_small(lookup):
        lookup = broadcast(lookup)
    elif is_small(key_source):
        lookup = lookup.join(
            broadcast(key_source.select(*keys).distinct()), keys, "left_semi"
        )
    elif salt_buckets := estimate_salt_buckets(key_source, keys):
        df, lookup = _salt_join_inputs(df, lookup, keys, salt_buckets)
        keys.append("_lane")

    lookup_keys = {key: f"_lookup_{key}" for key in keys}
    conditions = [
        col(key) == col(lookup_key) for key, lookup_key in lookup_keys.items()
    ]
    if where is not None:
        conditions.append(where)
    joined = df.join(
        lookup.withColumnsRenamed(lookup_keys), reduce(operator.and_, conditions), how
    )
    return joined.drop("_lane", *lookup_keys.values())


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    as_of_col: str,
    *,
    start: str = "valid_from",
    end: str = "valid_to",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Left-join each row to the version of its key that is valid at `as_of_col`.

    A version is valid from `start` (inclusive) to `end` (exclusive); a null `end` is open-ended.
    """
    return lookup_join(
        df,
        versions,
        keys,
        where=is_valid_at(as_of_col, start, end),
        keys_from=keys_from,
    )


def as_of_join_by_month(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    as_of_col: str,
    *,
    keys_from: DataFrame,
    widen: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    """Run an `as_of_join` on dates, giving each partition a bounded number of one month's rows.

    The result can be written by day without another shuffle. The trade-off is that each version is
    replicated to every month in which it is valid, so `versions` should be narrow: `widen` derives
    its columns after the shuffle and must preserve those passed to it. `keys_from` is a plain scan
    containing the `keys` and `as_of_col` of `df`.

    `versions` is read twice. It counts towards partition size, so a shuffle hash join is safe.
    """
    keys, routing_cols, month = list(keys), [], trunc(as_of_col, "month")
    month_start = col("_month")
    valid_to = col("valid_to")
    overlaps_month = (col("valid_from") <= last_day(month_start)) & (
        valid_to.isNull() | (month_start < valid_to)
    )
    row_counts = dict(keys_from.groupBy(month).count().collect())
    months = create_local_dataframe(
        df.sparkSession, zip(row_counts), columns(_month=DATE)
    )
    version_counts = dict(
        versions.join(broadcast(months), overlaps_month)
        .groupBy(month_start)
        .count()
        .collect()
    )
    allocations, num_tasks = [], 0
    for month_date, row_count in row_counts.items():
        month_tasks = math.ceil(
            (row_count + version_counts.get(month_date, 0)) / ROWS_PER_MONTH_TASK
        )
        allocations.append((month_date, num_tasks, month_tasks))
        num_tasks += month_tasks
    if num_tasks > len(allocations) and (
        salt_buckets := estimate_salt_buckets(keys_from, keys)
    ):
        df, versions = _salt_join_inputs(df, versions, keys, salt_buckets)
        routing_cols.append("_lane")
    months = create_local_dataframe(
        df.sparkSession, allocations, columns(_month=DATE, _first=INT, _share=INT)
    )
    partition_id = (
        col("_first") + pmod(xxhash64(*keys, *routing_cols), col("_share"))
    ).cast(INT)
    routing_cols.append("_task")

    def repartition_by_month(side: DataFrame, month_condition: Column) -> DataFrame:
        assigned = side.join(broadcast(months), month_condition).select(
            *side.columns, partition_id.alias("_task")
        )
        # Use at least two partitions: Spark would reshuffle a single partition for the join.
        return assigned.repartitionById(max(num_tasks, 2), "_task")

    lookup_keys = {key: f"_lookup_{key}" for key in keys + routing_cols}
    versions = widen(
        repartition_by_month(versions, overlaps_month), routing_cols
    ).withColumnsRenamed(lookup_keys)
    conditions = [
        col(key) == col(lookup_key) for key, lookup_key in lookup_keys.items()
    ]
    df = repartition_by_month(df, month.eqNullSafe(month_start))
    joined = df.join(
        versions.hint("shuffle_hash"), [*conditions, is_valid_at(as_of_col)], "left"
    )
    return joined.drop(*routing_cols, *lookup_keys.values())


def is_valid_at(
    as_of_col: str, start: str = "valid_from", end: str = "valid_to"
) -> Column:
    as_of = col(as_of_col)
    return (col(start) <= as_of) & (col(end).isNull() | (as_of < col(end)))


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Bloom-filter `df` by the key-only `keys_df` without a shuffle. May keep false positives."""
    key_struct = struct(*keys_df.columns)
    return possibly_in(df, key_struct, keys_df.select(key_struct))


def split_by_candidate_keys(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that pass `prefilter_by_keys` and rows definitely not in `keys_df`.

    Neither output is shuffled, and all rows with the same key go to the same output.
    """
    key_struct = struct(*keys_df.columns)
    return prefilter_by_keys(df, keys_df), surely_not_in(
        df, key_struct, keys_df.select(key_struct)
    )


def split_candidate_duplicates(
    df: DataFrame, keys: Sequence[str], work: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible duplicates on `keys` and rows that are definitely unique.

    Only the key columns are shuffled. The duplicate keys are materialized in `work`.
    """
    if is_small(df):
        return df, df.limit(0)
    duplicate_keys = df.groupBy(*keys).count().filter(col("count") > 1)
    return split_by_candidate_keys(df, work.save(duplicate_keys.select(*keys)))


def with_salt(df: DataFrame) -> DataFrame:
    """Precompute `_salt` for a join after a union, where file metadata is no longer available."""
    return df.withColumn("_salt", _deterministic_salt(df))


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Select the few rows of a large table with keys in `keys_df`, without shuffling the rest."""
    if not is_small(keys_df):
        df = prefilter_by_keys(df, keys_df)
    return lookup_join(df, keys_df.distinct(), keys_df.columns, "left_semi")


def _salt_join_inputs(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_buckets: dict[int, int]
) -> tuple[DataFrame, DataFrame]:
    """Assign each row a salt bucket (`_lane`) and replicate lookup rows to their key's buckets."""
    hot_keys = create_local_dataframe(
        df.sparkSession, salt_buckets.items(), columns(_key_hash=LONG, _lanes=INT)
    )
    num_buckets = coalesce("_lanes", lit(1))

    def with_salt_bucket(side: DataFrame, bucket: Column) -> DataFrame:
        joined = side.join(
            broadcast(hot_keys), xxhash64(*keys) == col("_key_hash"), "left"
        )
        return joined.select(*side.columns, bucket.alias("_lane"))

    return (
        with_salt_bucket(df, pmod(_deterministic_salt(df), num_buckets).cast(INT)),
        with_salt_bucket(lookup, explode(sequence(lit(0), num_buckets - 1))),
    )


def _deterministic_salt(df: DataFrame) -> Column:
    """Return a salt that distinguishes even identical rows and is stable across task retries.

    It is derived from the row's index in its file, which unlike a random number or a partition id
    does not block predicate pushdown. Rows without file metadata fall back to their partition id.
    """
    if "_salt" in df.columns:
        return col("_salt")
    try:
        metadata = df.metadataColumn("_metadata")
        position_hash = xxhash64(metadata["file_size"], metadata["row_index"])
        df.select(position_hash)
    except AnalysisException:
        return spark_partition_id()
    return position_hash
