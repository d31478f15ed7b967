"""Warehouse table definitions and directory layout.

ROOT/raw/          the three raw tables and the ingestion ledger
ROOT/marts/        dimension, fact and summary tables
ROOT/cleaned/      raw rows that passed cleaning
ROOT/quarantine/   raw rows that failed cleaning, and records from rejected files
ROOT/live/         tables maintained by streaming jobs
ROOT/state/        progress of incremental jobs
ROOT/journal/      writes in progress
ROOT/checkpoints/  progress and state of streaming jobs
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstar import schemas
from tillstar.paths import SharedPath
from tillstar.session import concurrently
from tillstar.sinks.table import StoredTable, TableSpec
from tillstar.sources.feeds import Feed
from tillstar.sources.raw import RawTables

UNDATED_PARTITION = "undated"
WHOLE_MONTH_PARTITION = "all"
EXPORTED, INFERRED = "exported", "inferred"

# One partition per appended batch. Full-table writes go to the `initial` partition.
PARTITION_BY_LOAD = {"load_id": "'initial'"}


def partition_by_month(column: str) -> dict[str, str]:
    """One folder per calendar month: `month=2026-03`."""
    return {
        "month": f"coalesce(left(cast({column} AS string), 7), '{UNDATED_PARTITION}')"
    }


def partition_by_day(column: str) -> dict[str, str]:
    """One folder per day, inside one per month: `month=2026-03/day=2026-03-14`.

    The month level lets a report open one month without listing the others' days, and lets
    compaction replace a month's days by the single folder `day=all`.
    """
    return partition_by_month(column) | {
        "day": f"coalesce(cast({column} AS string), '{UNDATED_PARTITION}')"
    }


def format_month_partition(day: date) -> str:
    """Return the `month` partition value for a date."""
    return day.isoformat()[:7]


def raw_table(feed: Feed) -> TableSpec:
    """Return the spec of a feed's raw table, partitioned by load so that appends are idempotent,
    then by business month so that incremental builds can prune old months."""
    month_expr = f"coalesce(regexp_substr(export_date, '^[0-9]{{4}}-[01][0-9]'), '{UNDATED_PARTITION}')"
    return TableSpec(
        "raw",
        feed.table,
        feed.raw_schema,
        PARTITION_BY_LOAD | {"export_month": month_expr},
    )


INGESTION_LEDGER = TableSpec("raw", "ingested_files", schemas.LEDGER)

# Inferred versions are partitioned separately. Updating a few items rewrites only their buckets.
HISTORY_BUCKETS = 16
DIM_ITEM_HISTORY = TableSpec(
    "marts",
    "dim_item_history",
    schemas.DIM_ITEM_HISTORY,
    {
        "origin": f"'{EXPORTED}'",
        "bucket": f"cast(pmod(xxhash64(item_id), {HISTORY_BUCKETS}) AS string)",
    },
)
DIM_ITEM = TableSpec("marts", "dim_item", schemas.DIM_ITEM)
DIM_VENDOR = TableSpec("marts", "dim_vendor", schemas.DIM_VENDOR)
DIM_CATEGORY = TableSpec("marts", "dim_category", schemas.DIM_CATEGORY)
DIM_DATE = TableSpec("marts", "dim_date", schemas.DIM_DATE)
_MARGIN = f"try_cast(net_price - extended_cost AS {schemas.LINE_MONEY.simpleString()})"
FACT_SALES = TableSpec(
    "marts",
    "fact_sales",
    schemas.FACT_SALES,
    partition_by_day("date_key"),
    cluster_by=("category_key",),
    derived={
        "sales_key": "md5(item_selection_id)",
        "margin_amount": _MARGIN,
        "margin_pct": f"round(try_divide(double({_MARGIN}), double(net_price)) * 1e4) / 1e4",
    },
    hex_keys=("item_history_key", "vendor_key"),
)
FACT_ORDERS = TableSpec(
    "marts",
    "fact_orders",
    schemas.FACT_ORDERS,
    partition_by_day("date_key"),
    cluster_by=("store",),
)
DAILY_SALES_SUMMARY = TableSpec(
    "marts", "daily_sales_summary", schemas.DAILY_SALES_SUMMARY
)

DIMENSIONS = (DIM_ITEM_HISTORY, DIM_ITEM, DIM_VENDOR, DIM_CATEGORY, DIM_DATE)
MARTS = {spec.name: spec for spec in (*DIMENSIONS, FACT_SALES, DAILY_SALES_SUMMARY)}


class Warehouse:
    """The tables under a root directory. Each table supports only one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = SharedPath(spark, root)

    @property
    def raw(self) -> RawTables:
        return RawTables(self.spark, f"{self.root}/raw")

    def table(self, spec: TableSpec) -> StoredTable:
        """Open a table for reading."""
        return StoredTable(self.root, spec)

    def writable(self, spec: TableSpec) -> StoredTable:
        """Open a table for writing, first recovering any change left by an interrupted run."""
        table = self.table(spec)
        table.recover()
        return table

    def ensure(self, *specs: TableSpec) -> None:
        """Create any missing tables as empty tables."""
        concurrently(
            self.spark, lambda spec: self.writable(spec).create_if_absent(), specs
        )

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def publish(self, spec: TableSpec, df: DataFrame) -> None:
        """Overwrite an entire table."""
        self.writable(spec).overwrite(df)
