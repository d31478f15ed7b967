"""Ranks and running totals over groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    rank,
    row_number,
    spark_partition_id,
    struct,
)

from tillstar.functions.measures import coalesce_zero
from tillstar.scratch import Workspace, materialize


def rank_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    rank_col: str,
    *,
    within: Sequence[str] = (),
    share_ties: bool = False,
    running_totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add `rank_col` with each row's 1-based rank within its group, ordered by `order_by`.

    With `share_ties`, tied rows get the same rank, followed by a gap (1, 1, 3).
    `running_totals` maps additional output columns to the source columns to sum cumulatively,
    including the current row.

    Rows are range-partitioned, ranked within each partition, and offset by their group's totals
    from the preceding partitions. A group may therefore span the whole table.
    """
    totals = dict(running_totals or {})
    # Materialize twice: the range shuffle would otherwise recompute its input to sample it,
    # and both consumers of the result must see the same partition boundaries.
    with Workspace(df.sparkSession) as work:
        range_partitioned = work.save(df).repartitionByRange(*within, *order_by)
        partitioned_df = materialize(
            range_partitioned.withColumn("_slice", spark_partition_id())
        )
    partition_window = Window.partitionBy(*within, "_slice").orderBy(*order_by)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_cols = {
        rank_col: (rank() if share_ties else row_number()).over(partition_window)
    }
    local_cols |= {
        total: F.sum(source).over(running_window) for total, source in totals.items()
    }
    weights = {rank_col: lit(1)} | {
        total: col(source) for total, source in totals.items()
    }

    # Only a group that continues from the previous partition has an offset: one row per partition.
    offsets = broadcast(_compute_partition_offsets(partitioned_df, within, weights))
    return (
        partitioned_df.withColumns(local_cols)
        .join(offsets, struct(*within, "_slice") == col("_part"), "left")
        .select(
            *df.columns,
            *[
                (col(name) + coalesce_zero(f"_before_{name}")).alias(name)
                for name in local_cols
            ],
        )
    )


def top_per_group(
    df: DataFrame, within: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group, with their row number in `position`.

    Spark also applies the limit before the shuffle, so a large group does not overload one task.
    """
    position = row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= limit)


def _compute_partition_offsets(
    partitioned_df: DataFrame, within: Sequence[str], weights: Mapping[str, Column]
) -> DataFrame:
    """For each of a group's partitions after the first, sum `weights` over the preceding ones."""
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partitioned_df.groupBy(*within, "_slice")
        .agg(*[F.sum(weight).alias(name) for name, weight in weights.items()])
        .select(
            struct(*within, "_slice").alias("_part"),
            count("*").over(preceding_window).alias("_earlier_parts"),
            *[
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in weights
            ],
        )
        .filter(col("_earlier_parts") > 0)
    )
