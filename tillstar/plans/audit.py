"""Audit log of builds: newly loaded rows, unparseable values and fact table changes.

Each run computes its log entry and writes it to a write-ahead journal, then updates the fact table,
then appends the entry to the log. After an interruption, the next run completes the pending entry,
so every run is logged exactly once and with its original counts.
"""

import logging
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillstar.functions.keys import surrogate_key
from tillstar.models.staging import STAGE_LINES, STAGES
from tillstar.models.star import Star
from tillstar.operators.rows import union_all
from tillstar.plans.fact import (
    extend_fact,
    get_high_water_mark,
    get_latest_business_date,
)
from tillstar.schemas import DATE, INT, LONG, TEXT, columns
from tillstar.scratch import Workspace
from tillstar.session import create_local_dataframe
from tillstar.sinks.journal import Journal
from tillstar.sinks.table import TableSpec
from tillstar.sinks.warehouse import PARTITION_BY_LOAD, FACT_SALES, Warehouse
from tillstar.sources.feeds import LINES
from tillstar.sources.raw import RawTables

log = logging.getLogger(__name__)

RUN_LOG = TableSpec(
    "marts",
    "run_log",
    columns(
        run=INT,
        arrived_rows=LONG,
        bad_values=LONG,
        status=TEXT,
        inserted_rows=LONG,
        deleted_rows=LONG,
        changed_days=LONG,
        fact_rows=LONG,
        high_water_mark=DATE,
        seen_before=TEXT,
    ),
    PARTITION_BY_LOAD,
)

BadValueCounts = dict[str, int]
"""Counts of unparseable raw values, keyed by `table.column`. Columns with none are omitted."""


@dataclass(frozen=True)
class _RunLogEntry:
    """A run's planned changes, covering rows loaded before the ISO timestamp `seen_before`."""

    run: int
    seen_before: str | None
    arrived_rows: int
    bad_values: BadValueCounts
    rebuild: bool = True
    inserted_rows: int = 0
    deleted_rows: int = 0
    changed_days: int = 0
    losing: list[list[str]] = field(default_factory=list)


def extend_fact_with_audit(
    warehouse: Warehouse, star: Star, *, full_refresh: bool = False
) -> BadValueCounts:
    """Run `extend_fact` and append an audit record to `marts/run_log`.

    Returns bad value counts for raw rows that no earlier run processed. They do not fail the run.
    """
    journal = Journal(warehouse.root / "journal/run")
    warehouse.ensure(RUN_LOG)
    bad_values: BadValueCounts = {}
    if pending_entry := journal.unfinished():
        bad_values = _apply_and_log_run(warehouse, star, _RunLogEntry(**pending_entry))
        journal.finish()

    entry = _create_log_entry(warehouse, star.raw)
    if (
        pending_entry
        and not entry.arrived_rows
        and (pending_entry["rebuild"] or not full_refresh)
    ):
        return bad_values
    entry = _with_fact_changes(entry, warehouse, star.raw, full_refresh)
    journal.begin(asdict(entry))
    for column, count in _apply_and_log_run(warehouse, star, entry).items():
        bad_values[column] = bad_values.get(column, 0) + count
    journal.finish()
    return bad_values


def _create_log_entry(warehouse: Warehouse, raw: RawTables) -> _RunLogEntry:
    last_run, load_cutoff = (
        warehouse.read(RUN_LOG).agg(F.max("run"), F.max("seen_before")).first()
    )
    unprocessed = raw.loaded_between(
        load_cutoff and datetime.fromisoformat(load_cutoff), raw.loaded_before
    )
    feed_stats = union_all(
        stage.intake(unprocessed.rows(stage.feed)) for stage in STAGES
    ).collect()
    if latest_load := max(
        (stats.last_load for stats in feed_stats if stats.rows), default=None
    ):
        load_cutoff = (latest_load + timedelta(microseconds=1)).isoformat(
            timespec="microseconds"
        )
    bad_values = {
        column: count
        for stats in feed_stats
        for column, count in stats.lost.items()
        if count
    }
    return _RunLogEntry(
        (last_run or 0) + 1,
        load_cutoff,
        sum(stats.rows for stats in feed_stats),
        bad_values,
    )


def _with_fact_changes(
    entry: _RunLogEntry, warehouse: Warehouse, raw: RawTables, full_refresh: bool
) -> _RunLogEntry:
    fact = warehouse.writable(FACT_SALES)
    rebuild = full_refresh or not fact.exists()
    with Workspace(warehouse.spark) as work:
        if rebuild:
            incoming_df = _select_keys_and_dates(raw.rows(LINES))
            replaced_counts = (
                fact.scan().groupBy("month", "day", "date_key").count()
                if fact.exists()
                else None
            )
        else:
            incoming_df = work.save(
                _select_keys_and_dates(
                    raw.rows(LINES, dated_after=get_high_water_mark(warehouse))
                )
            )
            replaced_counts = fact.rows_per_partition(
                incoming_df.select("sales_key"), "date_key"
            )
        inserted = incoming_df.groupBy("date_key").count().collect()
        deleted = replaced_counts.collect() if replaced_counts else []
    return replace(
        entry,
        rebuild=rebuild,
        inserted_rows=sum(row["count"] for row in inserted),
        deleted_rows=sum(row["count"] for row in deleted),
        changed_days=len({row.date_key for row in inserted + deleted}),
        losing=[[row.month, row.day] for row in deleted],
    )


def _select_keys_and_dates(raw_lines: DataFrame) -> DataFrame:
    sales_key = surrogate_key(col("item_selection_id")).alias("sales_key")
    return STAGE_LINES.apply(raw_lines).select(
        sales_key, col("export_date").alias("date_key")
    )


def _apply_and_log_run(
    warehouse: Warehouse, star: Star, entry: _RunLogEntry
) -> BadValueCounts:
    """Update the fact table and log the run. Both steps are idempotent."""
    load_cutoff = (
        datetime.fromisoformat(entry.seen_before) if entry.seen_before else datetime.min
    )
    star = star.with_raw(star.raw.loaded_between(None, load_cutoff))
    extend_fact(
        warehouse,
        star,
        full_refresh=entry.rebuild,
        losing=set(map(tuple, entry.losing)),
    )
    row = asdict(entry) | {
        "bad_values": sum(entry.bad_values.values()),
        "status": "warned" if entry.bad_values else "ok",
        "fact_rows": warehouse.read(FACT_SALES).count(),
        "high_water_mark": get_latest_business_date(warehouse),
    }
    log_df = create_local_dataframe(
        warehouse.spark, [map(row.get, RUN_LOG.schema.names)], RUN_LOG.schema
    )
    warehouse.writable(RUN_LOG).append_once(log_df, str(entry.run))
    for column, count in entry.bad_values.items():
        log.warning(
            "%s: %d newly loaded values are unreadable and became null", column, count
        )
    return dict(entry.bad_values)
