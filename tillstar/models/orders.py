"""The order fact table: guest count, opening time, store, revenue and margin per order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from tillstar import schemas
from tillstar.functions.conversions import to_flag
from tillstar.functions.keys import extract_store
from tillstar.functions.measures import coalesce_zero
from tillstar.models.sales import sales_aggregates, with_catalog
from tillstar.models.staging import STAGE_ORDERS
from tillstar.operators.rows import max_row_per_key
from tillstar.operators.skew import aggregate_in_tasks, is_small
from tillstar.session import get_task_count

ROWS_PER_TASK = 500_000

_SUM_COLUMNS = ("qty", "net_price", "margin_amount")
_ORDER_MEASURES = ("units_sold", "net_revenue", "total_margin", "blended_margin_pct")


def build_fact_orders(
    raw_orders: DataFrame, lines: DataFrame, versions: DataFrame
) -> DataFrame:
    """Build one row per order ID from its last loaded header, voided if any header is voided.

    `line_count` includes all of the order's staged `lines`; the item count and totals include only
    non-voided ones. Lines are aggregated by order before the join to the headers.
    The task count scales with the row count to keep memory per task bounded.
    """
    num_tasks = None
    if not (is_small(lines) and is_small(raw_orders)):
        row_count = lines.count() + raw_orders.count()
        num_tasks = max(get_task_count(lines.sparkSession), row_count // ROWS_PER_TASK)
    orders_with_id = raw_orders.filter(col("order_id").isNotNull())
    headers = aggregate_in_tasks(
        orders_with_id, ["order_id"], _get_latest_headers, num_tasks
    )
    staged = STAGE_ORDERS.apply(
        headers, extract_store(col("ledger_key")).alias("store"), "any_void"
    )
    not_voided = ~col("any_void")
    derived = {
        "date_key": col("export_date"),
        "is_voided": col("any_void"),
        "line_count": coalesce_zero("line_count"),
        "item_count": coalesce_zero(when(not_voided, col("item_count"))),
        **{measure: when(not_voided, col(measure)) for measure in _ORDER_MEASURES},
    }
    with_totals = staged.join(
        _compute_line_totals(lines, versions, num_tasks), "order_id", "left"
    )
    return with_totals.withColumns(derived).select(*schemas.FACT_ORDERS.names)


def _get_latest_headers(raw_orders: DataFrame) -> DataFrame:
    any_void = F.max(to_flag(col("voided")))
    return max_row_per_key(
        raw_orders, ["order_id"], by=["loaded_at"], any_void=any_void
    )


def _compute_line_totals(
    lines: DataFrame, versions: DataFrame, num_tasks: int | None
) -> DataFrame:
    """Compute each order's line count, plus the item count and totals of its non-voided lines."""
    not_voided = ~col("is_voided")
    dated = lines.filter(col("order_id").isNotNull()).withColumnRenamed(
        "export_date", "date_key"
    )
    masked_columns = {
        name: when(not_voided, col(name)) for name in ("item_id", *_SUM_COLUMNS)
    }
    valued = with_catalog(dated, versions).withColumns(masked_columns)
    return aggregate_in_tasks(
        valued, ["order_id"], _aggregate_by_order, num_tasks, keys_from=dated
    )


def _aggregate_by_order(valued: DataFrame) -> DataFrame:
    return valued.groupBy("order_id").agg(
        count("*").alias("line_count"),
        count_distinct("item_id").alias("item_count"),
        *sales_aggregates(*_ORDER_MEASURES),
    )
