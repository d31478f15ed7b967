"""High-water mark tracking for the loads an incremental job has already processed."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.schemas import TIMESTAMP_NTZ, columns
from tillstar.session import create_local_dataframe
from tillstar.sinks.table import TableSpec
from tillstar.sinks.warehouse import PARTITION_BY_LOAD, Warehouse
from tillstar.sources.feeds import Feed
from tillstar.sources.raw import RawTables

_PROGRESS_SCHEMA = columns(loaded_at=TIMESTAMP_NTZ)
_TIMESTAMP_RESOLUTION = timedelta(microseconds=1)


@contextmanager
def unseen_rows(
    warehouse: Warehouse, job: str, raw: RawTables, feed: Feed
) -> Iterator[DataFrame]:
    """Yield the feed's rows loaded after the job's high-water mark.

    The high-water mark advances only when the block succeeds. After a failure the same rows are
    yielded again, so the block must be idempotent.
    """
    state = warehouse.writable(
        TableSpec("state", job, _PROGRESS_SCHEMA, PARTITION_BY_LOAD)
    )
    last_ts = (
        state.read().agg(F.max("loaded_at")).first()[0] if state.exists() else None
    )
    df = raw.loaded_between(
        last_ts and last_ts + _TIMESTAMP_RESOLUTION, raw.loaded_before
    ).rows(feed)
    max_loaded_at = df.agg(F.max("loaded_at")).first()[0]
    yield df
    if max_loaded_at:
        progress_df = create_local_dataframe(
            warehouse.spark, [(max_loaded_at,)], _PROGRESS_SCHEMA
        )
        state.append_once(progress_df, f"{max_loaded_at:%Y%m%dT%H%M%S%f}")
