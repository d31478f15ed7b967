"""Size estimation and hot key detection for planning shuffles.

The estimates only affect how rows are distributed, never the query results.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, desc, xxhash64

from tillstar.session import get_shuffle_partitions

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 20
MAX_HOT_KEYS = 10_000
SALT_BUCKETS_PER_PARTITION = 4


def is_small(rows: DataFrame) -> bool:
    """Whether Spark's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    broadcast_threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= broadcast_threshold


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate, which for a plain scan is the total file size."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_salt_buckets(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return salt bucket counts by key hash, for keys that would fill half a shuffle partition.

    This takes one pass over the key columns. Null is treated like any other key.
    """
    counts = (
        rows.select(xxhash64(*keys).alias("key_hash"))
        .sample(SAMPLE_FRACTION, seed=0)
        .rollup("key_hash")
        .count()
        .orderBy(desc("count"), asc_nulls_first("key_hash"))
        .take(MAX_HOT_KEYS + 1)
    )
    if not counts:
        return {}
    (_, sample_size), *top_keys = counts
    rows_per_partition = sample_size / get_shuffle_partitions(rows.sparkSession)
    return {
        key_hash: math.ceil(SALT_BUCKETS_PER_PARTITION * count / rows_per_partition)
        for key_hash, count in top_keys
        if count >= max(rows_per_partition / 2, MIN_SAMPLED_ROWS)
    }


def split_hot_keys(
    rows: DataFrame, keys: Sequence[str], keys_from: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split `rows` into regular-key rows and hot-key rows (None if there are no hot keys)."""
    key_source = rows if keys_from is None else keys_from
    if is_small(rows) or not (salt_buckets := estimate_salt_buckets(key_source, keys)):
        return rows, None
    is_hot = xxhash64(*keys).isin(*salt_buckets)
    return rows.filter(~is_hot), rows.filter(is_hot)


def aggregate_in_tasks(
    rows: DataFrame,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    num_tasks: int | None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Apply `aggregate` over high-cardinality `keys`, using `num_tasks` tasks if given.

    When most keys have few rows, map-side aggregation saves nothing and holds a task's whole input
    in memory, so the rows are shuffled first. Only hot keys are aggregated on the map side.
    """
    if num_tasks is None:
        return aggregate(rows)
    regular_df, hot_df = split_hot_keys(rows, keys, keys_from)
    aggregated = aggregate(regular_df.repartition(num_tasks, *keys))
    return aggregated if hot_df is None else aggregated.unionByName(aggregate(hot_df))
