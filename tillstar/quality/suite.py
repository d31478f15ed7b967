"""The suite of 41 data quality checks for the warehouse."""

import logging

from pyspark.sql import SparkSession

from tillstar.models.star import PublishedStar
from tillstar.quality.checks import (
    CheckReport,
    NoOverlap,
    Relationship,
    RowCheck,
    Unique,
    not_null,
    run_checks,
)
from tillstar.sinks.warehouse import Warehouse
from tillstar.sources.raw import RawTables

log = logging.getLogger(__name__)

# Key columns must be non-null and unique.
KEY_COLUMNS = (
    ("pos_orders", "order_id"),
    ("pos_order_lines", "item_selection_id"),
    ("stage_item_snapshots", "item_snapshot_key"),
    ("stage_orders", "order_id"),
    ("stage_order_lines", "item_selection_id"),
    ("dim_item_history", "item_history_key"),
    ("dim_item", "item_key"),
    ("dim_item", "item_id"),
    ("dim_date", "date_day"),
    ("dim_vendor", "vendor_key"),
    ("dim_category", "category_key"),
    ("fact_sales", "sales_key"),
)

# Additional columns that must be non-null.
REQUIRED_COLUMNS = (
    ("item_snapshots", "item_id"),
    ("item_snapshots", "export_date"),
    ("pos_order_lines", "order_id"),
    ("stage_item_snapshots", "item_id"),
    ("stage_order_lines", "order_id"),
    ("dim_item_history", "item_id"),
    ("dim_item_history", "valid_from"),
    ("fact_sales", "item_history_key"),
    ("fact_sales", "date_key"),
    ("fact_sales", "net_price"),
    ("daily_sales_summary", "date_key"),
)

NOT_NULL_CHECKS = tuple(not_null(*column) for column in KEY_COLUMNS + REQUIRED_COLUMNS)
UNIQUE_CHECKS = tuple(Unique(*column) for column in KEY_COLUMNS)
RELATIONSHIP_CHECKS = (
    Relationship(
        "stage_order_lines", "order_id", parent="stage_orders", parent_column="order_id"
    ),
    Relationship(
        "fact_sales",
        "item_history_key",
        parent="dim_item_history",
        parent_column="item_history_key",
    ),
    Relationship("fact_sales", "date_key", parent="dim_date", parent_column="date_day"),
)

# Overlapping versions would fan out the join, giving a sale two costs and two fact rows.
VERSION_OVERLAP_CHECK = NoOverlap("dim_item_history", "item_id")

# A margin below -100% or above 100% suggests an incorrect unit or cost rather than a real sale.
MARGIN_BOUNDS_CHECK = RowCheck(
    "fact_sales", "margin_pct", "margin_bounds", "NOT is_voided AND abs(margin_pct) > 1"
)
NEGATIVE_NET_PRICE_CHECK = RowCheck(
    "fact_sales", "net_price", "negative_net_price", "net_price < 0"
)

CHECKS = (
    *NOT_NULL_CHECKS,
    *UNIQUE_CHECKS,
    *RELATIONSHIP_CHECKS,
    VERSION_OVERLAP_CHECK,
    MARGIN_BOUNDS_CHECK,
    NEGATIVE_NET_PRICE_CHECK,
)


def check_warehouse(
    spark: SparkSession, warehouse_dir: str, raw_dir: str | None = None
) -> CheckReport:
    """Run all checks on a built warehouse without changing it; see `passed` on the result.

    Set `raw_dir` if the raw tables are stored outside the warehouse.
    """
    raw = RawTables(spark, raw_dir) if raw_dir else None
    report = run_checks(PublishedStar(Warehouse(spark, warehouse_dir), raw), CHECKS)
    for check in report.failed:
        log.info("%s: %d failures", check, report.failures[check])
    level = logging.INFO if report.passed else logging.WARNING
    log.log(level, "%d of %d checks failed", len(report.failed), len(CHECKS))
    return report
