"""Queries that run the streaming jobs over a data directory, each in a sandbox.

The directory's rows or files are replayed in a few batches, in their original arrival order.
The job is started for each batch and stops after it, so every query also exercises a restart.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_date
from pyspark.sql.streaming import StreamingQuery

from tillstar.models.star import Star
from tillstar.sandbox import Sandbox
from tillstar.sinks.warehouse import Warehouse
from tillstar.sources.feeds import CATALOG, LINES, ORDERS, Feed
from tillstar.sources.raw import RawTables
from tillstar.streaming import lines, orphans

NUM_REPLAY_BATCHES = 3


def stream_dedupe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged order lines after streaming deduplication."""
    sandbox = Sandbox(spark, data_dir)
    _replay_feeds(sandbox, [LINES], lines.start_deduplication)
    return sandbox.warehouse.read(lines.DISTINCT_LINES)


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per store and hour after all order lines have been processed."""
    sandbox = Sandbox(spark, data_dir)
    _replay_feeds(sandbox, [LINES], lines.start_hourly_revenue)
    return sandbox.warehouse.read(lines.HOURLY_REVENUE)


def stream_orphan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for lines with a late or missing header, once both streams have ended."""
    sandbox = Sandbox(spark, data_dir)
    _replay_feeds(
        sandbox, [LINES, ORDERS], orphans.start_orphan_alerts, at_end=orphans.end_input
    )
    return sandbox.warehouse.read(orphans.ORPHAN_ALERTS)


def _replay_feeds(
    sandbox: Sandbox,
    feeds: Sequence[Feed],
    start_job: Callable[[RawTables, Warehouse], StreamingQuery],
    at_end: Callable[[RawTables, Warehouse], None] | None = None,
) -> None:
    """Append the feeds' rows to replay tables in batches, running the job after each batch."""
    replay_tables = RawTables(sandbox.spark, f"{sandbox.folder}/arrivals")
    load_day = unix_date(col("loaded_at").cast("date"))
    batch_filters = _build_batch_filters(sandbox.raw.rows(feeds[0]), load_day)
    for batch_filter in batch_filters:
        for feed in feeds:
            sandbox.raw.rows(feed).filter(batch_filter).write.parquet(
                replay_tables.location(feed.table), "append"
            )
        if at_end and batch_filter is batch_filters[-1]:
            at_end(replay_tables, sandbox.warehouse)
        start_job(replay_tables, sandbox.warehouse).awaitTermination()


def _build_batch_filters(df: DataFrame, arrival_col: Column) -> list[Column]:
    """Build filters that split the full range of `arrival_col` into similarly sized batches."""
    probabilities = [i / NUM_REPLAY_BATCHES for i in range(1, NUM_REPLAY_BATCHES)]
    bounds = df.select(arrival_col.alias("arrival")).approxQuantile(
        "arrival", probabilities, 0.01
    )
    above_bounds = [lit(True), *[arrival_col > bound for bound in bounds], lit(False)]
    return [
        above_lower & ~above_upper
        for above_lower, above_upper in pairwise(above_bounds)
    ]
