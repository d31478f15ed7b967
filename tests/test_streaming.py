"""Tests for streaming jobs with out-of-order data, restarts and replayed micro-batches."""

from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pytest

from tests.support import collect_rows, collect_values
from tests.tables import make_line, make_order
from tillstar.session import create_local_dataframe
from tillstar.sinks.warehouse import raw_table
from tillstar.sources.feeds import LINES, ORDERS
from tillstar.streaming import lines, orphans


@pytest.fixture
def arrive(spark, warehouse):
    """Return a function that appends rows to one of the warehouse's raw tables."""
    batch_ids = count()

    def append(feed, *rows):
        df = create_local_dataframe(
            spark, [tuple(row.values()) for row in rows], feed.raw_schema
        )
        warehouse.writable(raw_table(feed)).append_once(df, str(next(batch_ids)))

    return append


@pytest.fixture
def run(warehouse):
    """Return a function that runs a streaming job until all available raw data is processed."""
    return lambda start_job: start_job(warehouse.raw, warehouse).awaitTermination()


def delete_last_commit(warehouse):
    """Delete the latest checkpoint commit to simulate a crash right after writing the last batch."""
    commits = Path(warehouse.root.mounted_path).glob("checkpoints/*/commits/[0-9]*")
    last_commit = max(commits, key=lambda path: int(path.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_deduplication_drops_duplicates_and_keeps_corrections(warehouse, arrive, run):
    arrive(LINES, make_line(qty=1), make_line(qty=1))
    run(lines.start_deduplication)
    delete_last_commit(warehouse)
    arrive(LINES, make_line(qty=1, loaded_at=datetime(2030, 1, 1)), make_line(qty=2))
    run(lines.start_deduplication)
    assert collect_values(warehouse.read(lines.DISTINCT_LINES), "qty") == [1, 2]


def test_hourly_totals_are_correct_after_batch_replay(warehouse, arrive, run):
    arrive(
        LINES,
        make_line(sent_date="2026-03-08 02:10:00"),
        make_line(void_flag=1),
        make_line(sent_date=None),
    )
    run(lines.start_hourly_revenue)
    delete_last_commit(warehouse)
    arrive(LINES, make_line(sent_date="2026-03-08 02:59:59"))
    run(lines.start_hourly_revenue)
    totals = collect_rows(warehouse.read(lines.HOURLY_REVENUE))
    assert totals == [("s1", datetime(2026, 3, 8, 2), 2, 2, 20)]


def test_orphan_alert_fires_only_when_order_header_is_over_72_hours_late(
    warehouse, arrive, run
):
    before_dst_change = datetime(2026, 3, 7, 6)
    deadline = before_dst_change + timedelta(hours=72)
    order_ids = ("just in time", "too late")
    arrive(
        LINES,
        *[
            make_line(order_id=order_id, loaded_at=before_dst_change)
            for order_id in order_ids
        ],
    )
    arrive(ORDERS, make_order(None))
    run(orphans.start_orphan_alerts)
    assert warehouse.read(orphans.ORPHAN_ALERTS).isEmpty()

    arrive(
        ORDERS,
        make_order("just in time", loaded_at=deadline),
        make_order("too late", loaded_at=deadline + timedelta(microseconds=1)),
    )
    orphans.advance_clock(warehouse, deadline + timedelta(hours=1))
    run(orphans.start_orphan_alerts)
    assert collect_values(warehouse.read(orphans.ORPHAN_ALERTS), "order_id") == [
        "too late"
    ]


def test_orphan_state_store_updates_without_tracking_total_rows(warehouse, arrive):
    arrive(LINES, make_line())
    arrive(ORDERS, make_order())
    query = orphans.start_orphan_alerts(warehouse.raw, warehouse)
    query.awaitTermination()
    state_operators = query.recentProgress[0].stateOperators
    assert sorted(operator.numRowsUpdated for operator in state_operators) == [0, 1, 1]
    assert [operator.numRowsTotal for operator in state_operators] == [0, 0, 0]
