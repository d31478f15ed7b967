"""Incremental refresh of the daily summary from changed fact partitions."""

from tillstar import schemas
from tillstar.models.sales import (
    build_daily_summary,
    select_fact_columns,
    with_category_labels,
)
from tillstar.models.star import Star
from tillstar.schemas import LONG, TEXT, columns
from tillstar.session import create_local_dataframe
from tillstar.sinks.table import WHOLE_TABLE, Partition, TableSpec
from tillstar.sinks.warehouse import (
    FACT_SALES,
    WHOLE_MONTH_PARTITION,
    Warehouse,
    partition_by_day,
)

INCREMENTAL_SUMMARY = TableSpec(
    "marts",
    "incremental_sales_summary",
    schemas.DAILY_SALES_SUMMARY,
    partition_by_day("date_key"),
)
_SUMMARY_STATE = TableSpec(
    "state", "summarized_days", columns(month=TEXT, day=TEXT, stamp=LONG)
)


def refresh_summary(warehouse: Warehouse, star: Star) -> set[Partition]:
    """Recompute the summary for the fact partitions rewritten since the last refresh.

    Changes are detected by comparing the fact table's file listing with the previously saved one,
    so it does not matter which job made them or whether it was interrupted before this step.
    Returns the refreshed partitions. `star` supplies the category labels.
    """
    fact = warehouse.table(FACT_SALES)
    summary = warehouse.writable(INCREMENTAL_SUMMARY)
    state_table = warehouse.writable(_SUMMARY_STATE)
    fact_rows = fact.scan()
    current_stamps = fact.partition_stamps()

    stale_partitions = {WHOLE_TABLE}
    if summary.exists() and state_table.exists():
        previous_stamps = {
            (month, day): stamp for month, day, stamp in state_table.read().collect()
        }
        stale_partitions = _find_stale_partitions(previous_stamps, current_stamps)
    if not stale_partitions:
        return stale_partitions

    sales = select_fact_columns(fact_rows.filter(fact.within(stale_partitions)))
    totals = build_daily_summary(
        with_category_labels(sales, star.dim_category, star.item_versions)
    )
    summary.replace_partitions(totals, stale_partitions)
    state_rows = [(*partition, stamp) for partition, stamp in current_stamps.items()]
    state_table.overwrite(
        create_local_dataframe(warehouse.spark, state_rows, _SUMMARY_STATE.schema)
    )
    return stale_partitions


def _find_stale_partitions(
    previous_stamps: dict[Partition, int], current_stamps: dict[Partition, int]
) -> set[Partition]:
    """Return the changed day partitions, or the whole month if it is or was compacted."""
    partitions = previous_stamps.keys() | current_stamps.keys()
    return {
        (month,) if (month, WHOLE_MONTH_PARTITION) in partitions else (month, day)
        for month, day in partitions
        if previous_stamps.get((month, day)) != current_stamps.get((month, day))
    }
