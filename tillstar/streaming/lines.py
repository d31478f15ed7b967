"""Streaming jobs that depend only on the order line stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions.keys import extract_store
from tillstar.functions.measures import money_sum
from tillstar.models.staging import STAGE_LINES
from tillstar.schemas import (
    TIMESTAMP_NTZ,
    LONG,
    STAGED_LINES,
    TEXT,
    TOTAL_MONEY,
    columns,
)
from tillstar.sinks.table import TableSpec
from tillstar.sinks.warehouse import PARTITION_BY_LOAD, Warehouse, partition_by_month
from tillstar.sources.feeds import LINES
from tillstar.sources.raw import RawTables
from tillstar.streaming.runner import read_raw_stream, start

DISTINCT_LINES = TableSpec("live", "distinct_lines", STAGED_LINES, PARTITION_BY_LOAD)
HOURLY_REVENUE = TableSpec(
    "live",
    "hourly_revenue",
    columns(
        store=TEXT,
        hour_start=TIMESTAMP_NTZ,
        line_count=LONG,
        units_sold=LONG,
        net_revenue=TOTAL_MONEY,
    ),
    partition_by_month("hour_start"),
)


def start_deduplication(
    raw: RawTables, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate staged order lines and append them to `live/distinct_lines`.

    Exact duplicates from retries and re-exports are dropped, even months later. Corrections
    differ in at least one column, so they are kept.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.writable(DISTINCT_LINES).append_once(batch_df, str(batch_id))

    deduplicated_df = STAGE_LINES.apply(read_raw_stream(raw, LINES)).dropDuplicates()
    return start(
        DISTINCT_LINES.name,
        deduplicated_df,
        append_batch,
        warehouse,
        interval,
        "update",
    )


def start_hourly_revenue(
    raw: RawTables, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Aggregate revenue by store and hour (POS local time) into `live/hourly_revenue`.

    Order headers are not joined, so only the line-level void flag applies. There is no watermark,
    so windows never close: each micro-batch upserts the totals for every hour it has lines for.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table = warehouse.writable(HOURLY_REVENUE)
        table.delete_insert(
            batch_df, ["store", "hour_start"], search=table.partitions_of(batch_df)
        )

    hourly_totals_df = (
        STAGE_LINES.apply(
            read_raw_stream(raw, LINES), extract_store(col("ledger_key")).alias("store")
        )
        .filter(~col("is_voided"))
        .groupBy("store", window("sent_at", "1 hour"))
        .agg(
            count("*").alias("line_count"),
            F.sum("qty").alias("units_sold"),
            money_sum("net_price").alias("net_revenue"),
        )
        .withColumn("hour_start", col("window.start"))
    )
    return start(
        HOURLY_REVENUE.name,
        hourly_totals_df,
        upsert_batch,
        warehouse,
        interval,
        "update",
    )
