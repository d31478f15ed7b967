"""Detect new and changed files by comparing the landing area with the ingestion ledger."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_replace, when

from tillstar.operators.ranking import rank_rows
from tillstar.sources.feeds import CATALOG, FEEDS, LINES, Feed, resolve_raw_table

PENDING_STATUSES = ("new", "changed")


def build_file_manifest(
    listing: DataFrame, ledger: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Return each listed file with its raw table and status: ignored, new, unchanged or changed.

    Any difference in modification time counts as a change. This includes older timestamps,
    because files can be restored from backups.
    """
    loaded_files = ledger.select("ledger_key", col("file_mtime").alias("ledger_mtime"))
    source_type = resolve_raw_table(col("ledger_key"), feeds)
    status = (
        when(source_type.isNull(), "ignored")
        .when(col("ledger_mtime").isNull(), "new")
        .when(col("ledger_mtime") == col("file_mtime"), "unchanged")
        .otherwise("changed")
    )
    return listing.join(loaded_files, "ledger_key", "left").select(
        "ledger_key",
        source_type.alias("source_type"),
        *listing.drop("ledger_key").columns,
        "ledger_mtime",
        status.alias("status"),
    )


def pending_files(manifest: DataFrame) -> DataFrame:
    """Return the new and changed files that need to be loaded."""
    return manifest.filter(col("status").isin(*PENDING_STATUSES)).drop(
        "ledger_mtime", "status"
    )


def with_load_order(manifest: DataFrame) -> DataFrame:
    """Add a `load_order` column that ranks pending files in dependency order.

    Catalogs sort before daily files, folders sort by name, and a day's headers precede its lines.
    """
    sort_keys = [
        col("source_type") != CATALOG.table,
        regexp_replace("ledger_key", r"/?[^/]*\z", ""),
        col("source_type") == LINES.table,
        "ledger_key",
    ]
    flagged = manifest.withColumn("is_pending", col("status").isin(*PENDING_STATUSES))
    ranked = rank_rows(flagged, sort_keys, "place", within=["is_pending"])
    load_order = when(col("is_pending"), col("place"))
    return ranked.select(*manifest.columns, load_order.alias("load_order"))
