"""Split the raw tables into valid rows and quarantined rows with a rejection reason."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from tillstar.functions.conversions import to_day
from tillstar.operators.joins import (
    lookup_join,
    split_by_candidate_keys,
    split_candidate_duplicates,
)
from tillstar.operators.rows import max_row_per_key, repeat_rows, union_all
from tillstar.schemas import TEXT, columns
from tillstar.scratch import Workspace
from tillstar.session import concurrently
from tillstar.sinks.table import TableSpec
from tillstar.sinks.warehouse import Warehouse
from tillstar.sources.feeds import CATALOG, FEEDS, LINES, ORDERS, Feed
from tillstar.sources.raw import RawTables


def cleaned_table(feed: Feed) -> TableSpec:
    return TableSpec("cleaned", feed.table, feed.raw_schema)


def quarantine_table(feed: Feed) -> TableSpec:
    return TableSpec("quarantine", feed.table, columns(feed.raw_schema, reason=TEXT))


def clean_raw_tables(raw: RawTables, warehouse: Warehouse) -> RawTables:
    """Write every raw row to `cleaned` or to `quarantine`, and return the cleaned tables.

    Each quarantined row is tagged with the first reason that applies:

    - `missing_id`: it has no ID, or is a line without an order ID;
    - `bad_date`: its business date is missing or cannot be parsed;
    - `superseded`: a later load has the same ID (for snapshots, on the same day), or the same
      load has a duplicate that is identical or sorts higher;
    - `orphan`: it is a line with no valid order header.

    Duplicates and missing orders are detected from the key columns alone. Full rows are shuffled
    only if they are candidate duplicates or orphans; the rest go directly to the cleaned table.
    """
    with Workspace(raw.spark) as work:

        def clean_feed(feed: Feed) -> None:
            valid_rows, dedup_keys = _get_valid_rows_and_keys(raw, feed)
            candidate_duplicates, unique_rows = split_candidate_duplicates(
                valid_rows, dedup_keys, work
            )
            candidate_duplicates = work.save(candidate_duplicates)
            latest_rows = work.save(
                _deduplicate_latest(candidate_duplicates, dedup_keys)
            )
            cleaned_rows = unique_rows.unionByName(latest_rows.drop("contenders"))
            invalid_rows = (
                raw.rows(feed)
                .withColumn("reason", _rejection_reason(feed))
                .dropna(subset="reason")
            )
            rejected_dfs = [
                invalid_rows,
                _get_superseded_rows(
                    candidate_duplicates, dedup_keys, latest_rows, work
                ),
            ]
            if feed is LINES:
                header_order_ids = (
                    _get_valid_rows_and_keys(raw, ORDERS)[0]
                    .select("order_id")
                    .distinct()
                )
                line_order_ids = cleaned_rows.select("order_id").distinct()
                missing_order_ids = work.save(
                    line_order_ids.join(header_order_ids, "order_id", "left_anti")
                )
                candidate_orphans, cleaned_rows = split_by_candidate_keys(
                    cleaned_rows, missing_order_ids
                )
                candidate_orphans = work.save(candidate_orphans)
                orphans = lookup_join(
                    candidate_orphans, missing_order_ids, ["order_id"], "left_semi"
                )
                rejected_dfs.append(orphans.withColumn("reason", lit("orphan")))
                cleaned_rows = cleaned_rows.unionByName(
                    lookup_join(
                        candidate_orphans, missing_order_ids, ["order_id"], "left_anti"
                    )
                )
            warehouse.publish(cleaned_table(feed), cleaned_rows)
            warehouse.publish(quarantine_table(feed), union_all(rejected_dfs))

        concurrently(raw.spark, clean_feed, FEEDS)
    return RawTables(raw.spark, f"{warehouse.root}/cleaned")


def list_quarantined_rows(warehouse: Warehouse) -> DataFrame:
    """Return the ID, date, source and reason of the quarantined rows of all three tables."""
    return union_all(
        warehouse.read(quarantine_table(feed)).select(
            lit(feed.table).alias("source_type"),
            col(feed.id_column).alias("record_id"),
            "export_date",
            "ledger_key",
            "loaded_at",
            "reason",
        )
        for feed in FEEDS
    )


def _rejection_reason(feed: Feed) -> Column:
    is_missing_id = col(feed.id_column).isNull()
    if feed is LINES:
        is_missing_id |= col("order_id").isNull()
    return when(is_missing_id, "missing_id").when(
        to_day(col("export_date")).isNull(), "bad_date"
    )


def _get_valid_rows_and_keys(raw: RawTables, feed: Feed) -> tuple[DataFrame, list[str]]:
    """Return the rows that pass row-level validation and their deduplication key columns."""
    valid_rows = raw.rows(feed).filter(_rejection_reason(feed).isNull())
    if feed is CATALOG:
        return valid_rows.withColumn("day", to_day(col("export_date"))), [
            feed.id_column,
            "day",
        ]
    return valid_rows, [feed.id_column]


def _deduplicate_latest(df: DataFrame, dedup_keys: list[str]) -> DataFrame:
    return max_row_per_key(df, dedup_keys, by=["loaded_at"], contenders=count("*"))


def _get_superseded_rows(
    df: DataFrame, dedup_keys: list[str], latest_rows: DataFrame, work: Workspace
) -> DataFrame:
    """Return all rows with a duplicate key, except one copy of the latest row per key."""
    row_struct = struct(*df.columns)
    latest_per_duplicate_key = latest_rows.filter(col("contenders") > 1).select(
        *dedup_keys, row_struct.alias("winner")
    )
    superseded_counts = (
        lookup_join(df, work.save(latest_per_duplicate_key), dedup_keys, "inner")
        .groupBy(*df.columns)
        .agg(
            (count("*") - F.max(row_struct == col("winner")).cast("int")).alias(
                "copies"
            )
        )
    )
    return repeat_rows(superseded_counts, "copies").withColumn(
        "reason", lit("superseded")
    )
