"""Warehouse jobs exposed as queries over a data directory, each run in a sandbox.

Incremental jobs replay the directory's load history: they run once for each of the `cutoffs`, on
the raw rows loaded by that time, and then once more on all rows.
"""

import logging
from collections.abc import Iterator, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillstar.models.star import PublishedStar, Star
from tillstar.operators.rows import union_all
from tillstar.plans import rollback
from tillstar.plans.audit import RUN_LOG, extend_fact_with_audit
from tillstar.plans.build import (
    FULL_REFRESH,
    BuildFailed,
    build_marts,
    build_with_gates,
)
from tillstar.plans.fact import (
    BACKFILL_DAYS,
    backfill_fact,
    compact_fact,
    extend_fact,
    merge_new_lines,
)
from tillstar.plans.history import (
    apply_catalog_corrections,
    is_late_snapshot,
    merge_versions,
    update_history,
)
from tillstar.plans.inference import infer_missing_versions
from tillstar.plans.inventory import (
    compare_daily_totals,
    compute_daily_totals,
    compute_fact_partition_totals,
    count_mart_rows,
)
from tillstar.plans.nightly import run_warehouse
from tillstar.plans.summary import INCREMENTAL_SUMMARY, refresh_summary
from tillstar.quality.quarantine import clean_raw_tables
from tillstar.quality.suite import check_warehouse
from tillstar.reports.tie_out import tie_out
from tillstar.sandbox import Sandbox
from tillstar.scratch import materialize
from tillstar.sinks.warehouse import DAILY_SALES_SUMMARY, DIM_ITEM_HISTORY, FACT_SALES
from tillstar.sources.feeds import CATALOG

log = logging.getLogger(__name__)

REPLAY_CUTOFFS = (datetime(2026, 7, 1), datetime(2026, 12, 1))
NIGHTLY_CUTOFFS = tuple(datetime(2026, 12, day) for day in (2, 3, 4, 5))


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full build and return the row and distinct key counts of the seven marts."""
    sandbox = Sandbox(spark, data_dir)
    build_marts(spark, data_dir, sandbox.warehouse_dir)
    return count_mart_rows(sandbox.warehouse)


def run_data_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new warehouse and return the failure count for each of the 41 checks."""
    sandbox = Sandbox(spark, data_dir)
    build_marts(spark, data_dir, sandbox.warehouse_dir)
    return check_warehouse(spark, sandbox.warehouse_dir, data_dir).to_frame(spark)


def gated_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a gated build on the raw tables before and after cleaning, and return both reports."""
    sandbox = Sandbox(spark, data_dir)
    attempts = {
        "raw": sandbox.raw,
        "cleaned": clean_raw_tables(sandbox.raw, sandbox.warehouse),
    }
    reports = []
    for attempt, raw in attempts.items():
        try:
            report = build_with_gates(
                spark, raw.folder, f"{sandbox.folder}/from-{attempt}"
            )
        except BuildFailed as exc:
            log.warning("The build from the %s tables failed: %s", attempt, exc)
            report = exc.report
        reports.append(
            report.to_frame(spark).select(lit(attempt).alias("attempt"), "*")
        )
    return union_all(reports)


def nightly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse, run the pipeline on the landing files and return the daily summary."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.copy_raw()
    build_marts(spark, data_dir, sandbox.warehouse_dir)
    run_warehouse(spark, sandbox.deliver(), sandbox.warehouse_dir)
    return sandbox.warehouse.read(DAILY_SALES_SUMMARY)


def rebuild_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from the landing files alone and return its fact table."""
    sandbox = Sandbox(spark, data_dir)
    run_warehouse(spark, sandbox.deliver(), sandbox.warehouse_dir, FULL_REFRESH)
    return sandbox.warehouse.read(FACT_SALES)


def fact_sales_incremental(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = REPLAY_CUTOFFS
) -> DataFrame:
    """Return the fact table loaded by high-water mark, which skips late-arriving lines."""
    sandbox = Sandbox(spark, data_dir)
    for _, star in _replay_loads(sandbox, cutoffs):
        extend_fact(sandbox.warehouse, star)
    return sandbox.warehouse.read(FACT_SALES)


def fact_sales_full_refresh(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = REPLAY_CUTOFFS
) -> DataFrame:
    """Compare an incremental fact table's daily totals before and after a full refresh."""
    sandbox = Sandbox(spark, data_dir)
    for _, star in _replay_loads(sandbox, cutoffs):
        extend_fact(sandbox.warehouse, star)
    totals_before = materialize(compute_daily_totals(sandbox.warehouse))
    extend_fact(sandbox.warehouse, Star(sandbox.raw), full_refresh=True)
    return compare_daily_totals(totals_before, compute_daily_totals(sandbox.warehouse))


def fact_sales_backfill(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = REPLAY_CUTOFFS,
    days: int = BACKFILL_DAYS,
) -> DataFrame:
    """Return the incremental fact table after backfilling its recent months from all lines."""
    sandbox = Sandbox(spark, data_dir)
    for _, star in _replay_loads(sandbox, cutoffs):
        extend_fact(sandbox.warehouse, star)
    backfill_fact(sandbox.warehouse, Star(sandbox.raw), days)
    return sandbox.warehouse.read(FACT_SALES)


def fact_sales_keyed_merge(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = REPLAY_CUTOFFS
) -> DataFrame:
    """Return the fact table loaded by upserts, with the latest state of every line."""
    sandbox = Sandbox(spark, data_dir)
    for _, star in _replay_loads(sandbox, cutoffs):
        merge_new_lines(sandbox.warehouse, star)
    return sandbox.warehouse.read(FACT_SALES)


def fact_sales_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals per fact partition after compacting the closed months."""
    sandbox = Sandbox(spark, data_dir)
    extend_fact(sandbox.warehouse, Star(sandbox.raw))
    compact_fact(sandbox.warehouse)
    return compute_fact_partition_totals(sandbox.warehouse)


def restate_after_catalog_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales that are restated when late catalog exports are applied."""
    sandbox = Sandbox(spark, data_dir)
    on_time_snapshots = sandbox.raw.rows(CATALOG).filter(~is_late_snapshot())
    merge_versions(
        sandbox.warehouse.writable(DIM_ITEM_HISTORY),
        on_time_snapshots,
        on_time_snapshots,
    )
    extend_fact(sandbox.warehouse, PublishedStar(sandbox.warehouse, sandbox.raw))
    return apply_catalog_corrections(sandbox.warehouse, sandbox.raw)


def item_history_incremental(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = REPLAY_CUTOFFS
) -> DataFrame:
    """Return a snapshot of the item history after each merge of newly loaded exports."""
    sandbox = Sandbox(spark, data_dir)
    snapshots = []
    for run_number, star in _replay_loads(sandbox, cutoffs):
        update_history(sandbox.warehouse, star.raw)
        snapshots.append(
            _snapshot_after_run(run_number, sandbox.warehouse.read(DIM_ITEM_HISTORY))
        )
    return union_all(snapshots)


def daily_summary_incremental(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = REPLAY_CUTOFFS
) -> DataFrame:
    """Return a snapshot of the summary after each fact load and refresh of the changed days."""
    sandbox = Sandbox(spark, data_dir)
    snapshots = []
    for run_number, star in _replay_loads(sandbox, cutoffs):
        extend_fact(sandbox.warehouse, star)
        refresh_summary(sandbox.warehouse, star)
        snapshots.append(
            _snapshot_after_run(run_number, sandbox.warehouse.read(INCREMENTAL_SUMMARY))
        )
    return union_all(snapshots)


def inferred_item_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inferred versions and recovered margin for items sold before they were cataloged."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.warehouse.publish(DIM_ITEM_HISTORY, Star(sandbox.raw).dim_item_history)
    extend_fact(sandbox.warehouse, PublishedStar(sandbox.warehouse, sandbox.raw))
    return infer_missing_versions(sandbox.warehouse)


def run_audit_log(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = NIGHTLY_CUTOFFS
) -> DataFrame:
    """Return the audit log of nightly runs: rows loaded, unparseable values and fact changes."""
    sandbox = Sandbox(spark, data_dir)
    for _, star in _replay_loads(sandbox, cutoffs):
        extend_fact_with_audit(sandbox.warehouse, star)
    return sandbox.warehouse.read(RUN_LOG).drop("seen_before")


def roll_back_load(
    spark: SparkSession, data_dir: str, load_date: date = date(2026, 12, 2)
) -> DataFrame:
    """Build a warehouse, roll back one nightly load and return each table's row change counts."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.copy_raw()
    build_marts(spark, data_dir, sandbox.warehouse_dir)
    return rollback.roll_back_load(spark, sandbox.warehouse_dir, load_date)


def warehouse_tie_out(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = REPLAY_CUTOFFS
) -> DataFrame:
    """Reconcile monthly revenue between the raw lines and the incremental summary."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.copy_raw()
    clean_raw_tables(sandbox.raw, sandbox.warehouse)
    for _, star in _replay_loads(sandbox, cutoffs):
        extend_fact(sandbox.warehouse, star)
    refresh_summary(sandbox.warehouse, Star(sandbox.raw))
    return tie_out(spark, sandbox.warehouse_dir)


def _replay_loads(
    sandbox: Sandbox, cutoffs: Sequence[datetime]
) -> Iterator[tuple[int, Star]]:
    for run_number, cutoff in enumerate([*cutoffs, None], start=1):
        yield run_number, Star(sandbox.raw.loaded_between(None, cutoff))


def _snapshot_after_run(run_number: int, df: DataFrame) -> DataFrame:
    """Materialize a table, tagged with the run number, before the next run modifies it."""
    return materialize(df.select(lit(run_number).alias("run"), "*"))
