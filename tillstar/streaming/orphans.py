"""Alerts for order lines whose header does not arrive within three days of them.

Both streams are first aggregated into arrivals: one row per order id and load time. Map-side
partial aggregation prevents skew from very large orders or many lines with a null order id, and
the join state holds no line data. When an unmatched arrival times out, its lines are read back
from the raw table to build the alerts.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, timestamp_seconds
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions.conversions import local_time_literal, to_money
from tillstar.operators.joins import lookup_join
from tillstar.schemas import TIMESTAMP_NTZ, MONEY, PROVENANCE, TEXT, columns
from tillstar.session import create_local_dataframe
from tillstar.sinks.table import TableSpec
from tillstar.sinks.warehouse import PARTITION_BY_LOAD, Warehouse
from tillstar.sources.feeds import LINES, ORDERS, Feed
from tillstar.sources.raw import RawTables
from tillstar.streaming.runner import read_raw_stream, start, read_table_stream

HEADER_TIMEOUT = timedelta(hours=72)

# Allowed lateness in `loaded_at`. Loads run sequentially, so this only has to let the rows of one
# load span several micro-batches.
_WATERMARK_DELAY = timedelta(minutes=1)

ORPHAN_ALERTS = TableSpec(
    "live",
    "orphan_lines",
    columns(
        columns(item_selection_id=TEXT, order_id=TEXT), PROVENANCE, net_price=MONEY
    ),
    PARTITION_BY_LOAD,
)

# Both sides of the join read these heartbeats, which advance the watermark and match each other.
# Their join key must be a stored column: with a literal, the optimizer would filter one side by it
# whenever the other side's batch contained only heartbeats.
_CLOCK = TableSpec(
    "state",
    "orphan_clock",
    columns(order=TEXT, loaded_at=TIMESTAMP_NTZ),
    PARTITION_BY_LOAD,
)


def start_orphan_alerts(
    raw: RawTables, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append to `live/orphan_lines` each line without a header loaded within 72 hours of it.

    Both raw tables must be appended to in `loaded_at` order. An alert is emitted once both streams
    have passed the line's deadline, or `advance_clock` has moved the watermark past it.
    """

    def write_alerts(expired_df: DataFrame, batch_id: int) -> None:
        min_loaded_at, max_loaded_at = expired_df.agg(
            F.min("loaded_at"), F.max("loaded_at")
        ).first()
        if min_loaded_at is None:
            return
        lines_df = (
            raw.loaded_between(min_loaded_at, max_loaded_at + _WATERMARK_DELAY)
            .rows(LINES)
            .withColumns(
                {
                    "order": _build_order_join_key(LINES),
                    "net_price": to_money(col("net_price")),
                }
            )
        )
        orphans_df = lookup_join(
            lines_df, expired_df, ["order", "loaded_at"], "left_semi"
        )
        warehouse.writable(ORPHAN_ALERTS).append_once(orphans_df, str(batch_id))

    warehouse.ensure(ORPHAN_ALERTS, _CLOCK)
    lines_df = _read_arrival_stream(raw, LINES, warehouse).alias("line")
    headers_df = _read_arrival_stream(raw, ORDERS, warehouse).alias("header")
    unmatched_df = (
        lines_df.join(headers_df, _build_join_condition(), "left")
        .filter(col("header.order").isNull())
        .select("line.order", "line.loaded_at")
    )
    return start(ORPHAN_ALERTS.name, unmatched_df, write_alerts, warehouse, interval)


def advance_clock(warehouse: Warehouse, now: datetime) -> None:
    """Write a heartbeat marking loads up to `now` complete, so alerts fire while a feed is idle."""
    heartbeat_df = create_local_dataframe(
        warehouse.spark, [("clock", now)], _CLOCK.schema
    )
    warehouse.writable(_CLOCK).append_once(heartbeat_df, f"{now:%Y%m%dT%H%M%S%f}")


def end_input(raw: RawTables, warehouse: Warehouse) -> None:
    """Signal end of input by advancing the clock far enough that all pending lines time out."""
    if max_loaded_at := raw.rows(LINES).agg(F.max("loaded_at")).first()[0]:
        advance_clock(warehouse, max_loaded_at + HEADER_TIMEOUT + 2 * _WATERMARK_DELAY)


def _build_join_condition() -> Column:
    """Build the time-range join condition in seconds, as interval arithmetic is affected by DST."""
    line_time, header_time = (
        col(f"{side}.event_time").cast("double") for side in ("line", "header")
    )
    timeout_secs = HEADER_TIMEOUT.total_seconds()
    same_order = col("line.order") == col("header.order")
    return same_order & header_time.between(
        line_time - timeout_secs, line_time + timeout_secs
    )


def _build_order_join_key(feed: Feed) -> Column:
    """Build a join key from the order id, such that a null id never matches the other feed."""
    return coalesce(concat(lit("#"), "order_id"), lit(feed.table))


def _read_arrival_stream(raw: RawTables, feed: Feed, warehouse: Warehouse) -> DataFrame:
    feed_df = read_raw_stream(raw, feed).select(
        _build_order_join_key(feed).alias("order"), "loaded_at"
    )
    heartbeats_df = read_table_stream(
        raw.spark, warehouse.table(_CLOCK).path.uri, _CLOCK.schema
    )
    # Keep the key non-nullable so the state key schema does not depend on which sources have rows.
    heartbeats_df = heartbeats_df.fillna("", "order")
    # Watermarks need TIMESTAMP, not TIMESTAMP_NTZ. Converting via an epoch offset avoids DST shifts.
    since_epoch = col("loaded_at") - local_time_literal(datetime(1970, 1, 1))
    return (
        feed_df.unionByName(heartbeats_df)
        .withColumn("event_time", timestamp_seconds(since_epoch.cast("decimal(20,6)")))
        .withWatermark("event_time", f"{_WATERMARK_DELAY.seconds} seconds")
        .groupBy("order", "event_time")
        .agg(F.max("loaded_at").alias("loaded_at"))
    )
