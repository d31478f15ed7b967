"""Shared source, checkpoint and trigger setup for the streaming jobs."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillstar.scratch import Workspace
from tillstar.session import SHUFFLE_PARTITIONS_KEY, get_task_count
from tillstar.sinks.warehouse import Warehouse
from tillstar.sources.feeds import Feed
from tillstar.sources.landing import UNLIMITED_FILE_AGE
from tillstar.sources.raw import RawTables

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

# Most of these jobs accept arbitrarily late data, so their state outgrows the heap. These
# settings apply unless the session already configures a state store provider.
STATE_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count costs a lookup before every write and every eviction.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# Maximum input size per micro-batch when processing a backlog. Files are never split across
# batches, so a file over the limit gets its own batch.
MAX_BATCH_BYTES_KEY = "spark.tillstar.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 64 * 2**30

_query_start_lock = threading.Lock()


def read_table_stream(
    spark: SparkSession, location: str, schema: StructType
) -> DataFrame:
    """Read a Parquet table as a stream of appended rows."""
    max_bytes = spark.conf.get(MAX_BATCH_BYTES_KEY, str(DEFAULT_BATCH_BYTES))
    reader = spark.readStream.options(
        maxFileAge=UNLIMITED_FILE_AGE, maxBytesPerTrigger=max_bytes
    )
    return reader.schema(schema).parquet(location, recursiveFileLookup=True)


def read_raw_stream(raw: RawTables, feed: Feed) -> DataFrame:
    """Read a raw table as a stream. The table must be append-only."""
    return read_table_stream(raw.spark, raw.location(feed.table), feed.raw_schema)


def start(
    job_name: str,
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a job from its checkpoint, to run every `interval` or until its input is exhausted.

    `batch_handler` receives each materialized micro-batch and its id. A stateful stream's batch
    must be computed once and in full, even if the handler reads it several times, or skips it
    because an interrupted run already processed it.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Workspace(warehouse.spark) as workspace:
            batch_handler(workspace.save(batch_df), batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _apply_state_settings(warehouse.spark):
        return writer.start(
            checkpointLocation=f"{warehouse.root}/checkpoints/{job_name}"
        )


@contextmanager
def _apply_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply default state settings, as a query copies the session config on start."""
    with _query_start_lock:
        defaults = {SHUFFLE_PARTITIONS_KEY: str(get_task_count(spark))}
        if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None:
            defaults |= STATE_SETTINGS
        missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in missing_keys:
                spark.conf.set(key, defaults[key])
            yield
        finally:
            for key in missing_keys:
                spark.conf.unset(key)
