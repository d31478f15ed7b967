"""Rollback of one nightly load from a warehouse, preserving later loads.

The marts are restated first and the raw rows are deleted last. A retry after an interruption can
therefore still identify the rows to roll back, and is a no-op for tables already processed.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, greatest, lit, when

from tillstar.functions.measures import coalesce_zero
from tillstar.models import dimensions, sales
from tillstar.models.staging import STAGE_LINES, STAGE_ORDERS, STAGE_SNAPSHOTS
from tillstar.operators.joins import split_by_candidate_keys
from tillstar.operators.rows import diff_rows, union_all
from tillstar.schemas import LONG, TEXT, columns
from tillstar.scratch import Workspace
from tillstar.session import concurrently, create_local_dataframe
from tillstar.sinks import warehouse as tables
from tillstar.sinks.table import StoredTable, TableSpec
from tillstar.sinks.warehouse import FACT_SALES, MARTS, Warehouse, raw_table
from tillstar.sources.feeds import CATALOG, FEEDS, LINES, ORDERS

_REPORT_SCHEMA = columns(
    table_name=TEXT,
    rows_before=LONG,
    rows_after=LONG,
    rows_removed=LONG,
    rows_added=LONG,
)


@dataclass(frozen=True)
class _RowChangeCounts:
    """Counts of rows removed from and added to a table. An updated row counts in both."""

    removed: int = 0
    added: int = 0


def roll_back_load(
    spark: SparkSession, warehouse_dir: str, load_date: date
) -> DataFrame:
    """Delete the raw rows and ledger entries loaded on `load_date`, and restate the marts.

    Dimensions are rebuilt. In the fact table, only the sales of orders and items with a deleted raw
    row are recomputed, and only the days that change are rewritten. Returns each table's row count
    before and after, and the number of rows removed and added.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    specs = (tables.INGESTION_LEDGER, *map(raw_table, FEEDS), *MARTS.values())
    row_counts = concurrently(
        spark, lambda spec: warehouse.writable(spec).read().count(), specs
    )

    def matches_load_date(spec: TableSpec) -> Column:
        timestamp_column = (
            "ingested_at" if spec is tables.INGESTION_LEDGER else "loaded_at"
        )
        return col(timestamp_column).cast("date").eqNullSafe(lit(load_date))

    in_target_load = matches_load_date(raw_table(LINES))
    retained_raw = {
        feed.table: warehouse.raw.rows(feed).filter(~in_target_load) for feed in FEEDS
    }
    with Workspace(spark) as work:
        removed_raw = {
            feed.table: work.save(warehouse.raw.rows(feed).filter(in_target_load))
            for feed in FEEDS
        }
        changes = _restate_dimensions(warehouse, retained_raw[CATALOG.table], work)
        changes |= _restate_sales(warehouse, retained_raw, removed_raw, work)
    for spec in reversed(specs[: 1 + len(FEEDS)]):
        changes[spec.name] = _delete_rows(
            warehouse.table(spec), matches_load_date(spec)
        )

    report = [
        (
            spec.name,
            row_count,
            row_count - change.removed + change.added,
            change.removed,
            change.added,
        )
        for spec, row_count in zip(specs, row_counts, strict=True)
        for change in [changes.get(spec.name, _RowChangeCounts())]
    ]
    return create_local_dataframe(spark, report, _REPORT_SCHEMA)


def _restate_dimensions(
    warehouse: Warehouse, raw_snapshots: DataFrame, work: Workspace
) -> dict[str, _RowChangeCounts]:
    snapshots = STAGE_SNAPSHOTS.apply(raw_snapshots)
    history = work.save(dimensions.build_item_history(snapshots))
    rebuilt_dims = {
        tables.DIM_ITEM_HISTORY.name: history,
        tables.DIM_ITEM.name: dimensions.get_current_items(history),
        tables.DIM_VENDOR.name: dimensions.build_dim_vendor(snapshots),
        tables.DIM_CATEGORY.name: dimensions.build_dim_category(snapshots),
    }

    def restate(name: str) -> _RowChangeCounts:
        is_history = MARTS[name] is tables.DIM_ITEM_HISTORY
        scope = col("origin") == tables.EXPORTED if is_history else lit(True)
        return _overwrite_scope(
            warehouse.table(MARTS[name]), scope, rebuilt_dims[name], work
        )

    return dict(
        zip(
            rebuilt_dims,
            concurrently(warehouse.spark, restate, rebuilt_dims),
            strict=True,
        )
    )


def _restate_sales(
    warehouse: Warehouse,
    retained_raw: Mapping[str, DataFrame],
    removed_raw: Mapping[str, DataFrame],
    work: Workspace,
) -> dict[str, _RowChangeCounts]:
    fact = warehouse.table(FACT_SALES)
    summary = warehouse.table(tables.DAILY_SALES_SUMMARY)
    order_ids = union_all(
        removed_raw[feed.table].select("order_id") for feed in (ORDERS, LINES)
    )
    item_months = work.save(
        _get_affected_item_months(removed_raw[CATALOG.table], fact.top_partitions())
    )

    def split_candidates(
        df: DataFrame, date_column: str
    ) -> tuple[DataFrame, DataFrame]:
        """Split off rows the load may affect. A line and its fact row land on the same side."""
        order_candidates, unaffected_rows = split_by_candidate_keys(
            df.withColumn("month", _folder("month", date_column)), order_ids
        )
        item_candidates, unaffected_rows = split_by_candidate_keys(
            unaffected_rows, item_months
        )
        return order_candidates.unionByName(item_candidates), unaffected_rows

    lines = work.save(
        split_candidates(STAGE_LINES.apply(retained_raw[LINES.table]), "export_date")[0]
    )
    versions = dimensions.get_versions_from_history(
        warehouse.read(tables.DIM_ITEM_HISTORY)
    )
    new_sales = sales.derive_sales(
        lines, STAGE_ORDERS.apply(retained_raw[ORDERS.table]), versions, work
    )
    old_sales, unaffected_sales = split_candidates(fact.scan(), "date_key")
    fact_changes = _replace_rows(
        fact,
        old_sales,
        work.save(sales.select_fact_columns(new_sales)),
        unaffected_sales,
        work,
    )

    affected_lines = union_all([lines, STAGE_LINES.apply(removed_raw[LINES.table])])
    day_partitions = fact.partitions_of(
        affected_lines.select(col("export_date").alias("date_key"))
    )
    is_affected_day = _folder("day", "date_key").isin(
        [day for _, day in day_partitions]
    )
    fact_rows = fact.scan().filter(
        fact.within({partition[:1] for partition in day_partitions}) & is_affected_day
    )
    categories = dimensions.build_dim_category(
        union_all([versions, warehouse.read(tables.DIM_CATEGORY)])
    )
    totals = sales.build_daily_summary(
        sales.with_category_labels(
            sales.select_fact_columns(fact_rows), categories, versions
        )
    )
    summary_changes = _overwrite_scope(
        summary, is_affected_day, work.save(totals), work
    )
    return {FACT_SALES.name: fact_changes, summary.spec.name: summary_changes}


def _get_affected_item_months(raw_snapshots: DataFrame, months: list[str]) -> DataFrame:
    """Pair each item with the `months` its snapshots can affect, from its first snapshot onward."""
    first_month_expr = F.min(_folder("month", "export_date")).alias("first")
    first_months = (
        STAGE_SNAPSHOTS.apply(raw_snapshots).groupBy("item_id").agg(first_month_expr)
    )
    item_months = first_months.withColumn(
        "month", explode(lit(months).cast("array<string>"))
    )
    return item_months.filter(col("month") >= col("first")).select("item_id", "month")


def _folder(partition_column: str, date_column: str) -> Column:
    return expr(tables.partition_by_day(date_column)[partition_column])


def _overwrite_scope(
    table: StoredTable, scope: Column, new_rows: DataFrame, work: Workspace
) -> _RowChangeCounts:
    """Replace the rows matching the `scope` predicate with `new_rows`."""
    existing_rows = table.scan()
    return _replace_rows(
        table, existing_rows.filter(scope), new_rows, existing_rows.filter(~scope), work
    )


def _replace_rows(
    table: StoredTable,
    old_rows: DataFrame,
    new_rows: DataFrame,
    unaffected_rows: DataFrame,
    work: Workspace,
) -> _RowChangeCounts:
    """Replace `old_rows`, keep `unaffected_rows`, and rewrite only the partitions that changed."""
    changes, count_delta = work.save(
        diff_rows(old_rows.select(*new_rows.columns), new_rows)
    ), col("gain")
    if table.spec is FACT_SALES:
        new_rows, changes = (
            _with_day_partition(table, df) for df in (new_rows, changes)
        )
    changed_partitions = table.partitions_of(changes)
    if table.spec is FACT_SALES:
        # A compacted month may also have day partitions written later, which are merged into it.
        compacted_months = {
            month
            for month, day in changed_partitions
            if day == tables.WHOLE_MONTH_PARTITION
        }
        changed_partitions = {
            (month,) if month in compacted_months else (month, day)
            for month, day in changed_partitions
        }
        unaffected_rows = _with_day_partition(
            table, unaffected_rows.filter(table.within(changed_partitions))
        )
    partition_filter = table.within(changed_partitions)
    table.replace_partitions(
        table.placed(new_rows).filter(partition_filter),
        changed_partitions,
        unaffected_rows.filter(partition_filter),
    )
    totals = [
        coalesce_zero(F.sum(greatest(delta, lit(0))))
        for delta in (-count_delta, count_delta)
    ]
    return _RowChangeCounts(*changes.agg(*totals).first())


def _with_day_partition(fact: StoredTable, df: DataFrame) -> DataFrame:
    """Add the `day` partition column, using the whole-month partition for compacted months."""
    compacted_months = [
        month
        for month, day in fact.partition_stamps()
        if day == tables.WHOLE_MONTH_PARTITION
    ]
    month, day = map(expr, FACT_SALES.partition_by.values())
    return df.withColumn(
        "day",
        when(month.isin(compacted_months), tables.WHOLE_MONTH_PARTITION).otherwise(day),
    )


def _delete_rows(table: StoredTable, condition: Column) -> _RowChangeCounts:
    existing_rows = table.scan()
    removed_count = existing_rows.filter(condition).count()
    partitions = table.partitions_of(existing_rows.filter(condition))
    retained_rows = existing_rows.filter(table.within(partitions) & ~condition)
    table.replace_partitions(existing_rows.limit(0), partitions, settled=retained_rows)
    return _RowChangeCounts(removed_count)
