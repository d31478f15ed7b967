"""Incremental maintenance of the item history table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, datediff, lit

from tillstar.functions.conversions import to_day
from tillstar.models.dimensions import build_item_history
from tillstar.models.staging import STAGE_SNAPSHOTS
from tillstar.operators.joins import filter_by_keys
from tillstar.operators.rows import diff_rows
from tillstar.plans.fact import restate_fact
from tillstar.scratch import Workspace
from tillstar.sinks.progress import unseen_rows
from tillstar.sinks.table import StoredTable
from tillstar.sinks.warehouse import DIM_ITEM_HISTORY, EXPORTED, Warehouse
from tillstar.sources.feeds import CATALOG
from tillstar.sources.raw import RawTables


def merge_versions(
    history: StoredTable, all_snapshots: DataFrame, new_snapshots: DataFrame
) -> None:
    """Rebuild the versions of the items in `new_snapshots` from the raw rows in `all_snapshots`.

    A late export can split a closed version or move its start date. That cannot be determined from
    the versions alone, so the affected items are recomputed from their snapshots. Only buckets
    containing items whose versions changed are rewritten.
    """
    if not history.exists():
        history.overwrite(build_item_history(STAGE_SNAPSHOTS.apply(all_snapshots)))
        return
    with Workspace(history.spark) as work:
        item_ids = work.save(new_snapshots.select("item_id").distinct())
        rebuilt_versions = work.save(
            build_item_history(
                STAGE_SNAPSHOTS.apply(filter_by_keys(all_snapshots, item_ids))
            )
        )
        existing_versions = filter_by_keys(
            history.scan((EXPORTED,)).select(*rebuilt_versions.columns), item_ids
        )
        changed_ids = work.save(
            diff_rows(existing_versions, rebuilt_versions).select("item_id").distinct()
        )
        history.delete_insert(
            filter_by_keys(rebuilt_versions, changed_ids),
            ["item_id"],
            delete=changed_ids,
        )


def update_history(warehouse: Warehouse, raw: RawTables) -> None:
    """Merge the catalog exports loaded since the last update into the stored history."""
    with unseen_rows(warehouse, "merged_snapshots", raw, CATALOG) as new_snapshots:
        merge_versions(
            warehouse.writable(DIM_ITEM_HISTORY), raw.rows(CATALOG), new_snapshots
        )


def is_late_snapshot() -> Column:
    """Return whether a raw catalog row was loaded more than one calendar day after its export."""
    load_lag_days = datediff(col("loaded_at").cast("date"), to_day(col("export_date")))
    return coalesce(load_lag_days > 1, lit(False))


def apply_catalog_corrections(warehouse: Warehouse, raw: RawTables) -> DataFrame:
    """Apply late catalog exports to the history and fact tables, and return the restated lines."""
    with unseen_rows(warehouse, "applied_corrections", raw, CATALOG) as new_snapshots:
        late_snapshots = new_snapshots.filter(is_late_snapshot())
        merge_versions(
            warehouse.writable(DIM_ITEM_HISTORY), raw.rows(CATALOG), late_snapshots
        )
        return restate_fact(warehouse, late_snapshots)
