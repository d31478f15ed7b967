"""Approximate aggregates that accept a small, bounded error to avoid shuffling the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    grouping,
    inline,
    lit,
    percentile_approx,
    when,
)

from tillstar.functions.dates import month_start
from tillstar.functions.sketches import estimate_distinct_union, distinct_sketch
from tillstar.models.dimensions import CATEGORY_COLUMNS
from tillstar.models.sales import SUMMARY_GRAIN
from tillstar.models.star import Star
from tillstar.schemas import BYTES, DATE, LONG, TEXT, columns
from tillstar.sinks.table import TableSpec
from tillstar.sinks.warehouse import Warehouse

DAILY_SKETCHES = TableSpec(
    "marts",
    "daily_sales_sketches",
    columns(
        date_key=DATE,
        category_group=TEXT,
        category=TEXT,
        line_count=LONG,
        orders=BYTES,
        items=BYTES,
    ),
)

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# With this many counters, the error in a best seller's count is below 0.05% of all lines.
MAX_TRACKED_ITEMS = 8192


def build_daily_sketches(star: Star) -> DataFrame:
    """Compute line counts and fixed-size HLL sketches of orders and items per day and category."""
    return (
        star.counted_sales.filter(col("date_key").isNotNull())
        .groupBy(*SUMMARY_GRAIN)
        .agg(
            count("*").alias("line_count"),
            distinct_sketch("order_id").alias("orders"),
            distinct_sketch("item_id").alias("items"),
        )
    )


def publish_sketches(warehouse: Warehouse, star: Star) -> None:
    """Publish the output of `build_daily_sketches` for `rollup_distinct_counts` to read."""
    warehouse.publish(DAILY_SKETCHES, build_daily_sketches(star))


def rollup_distinct_counts(warehouse: Warehouse) -> DataFrame:
    """Estimate distinct orders and items per month and category, per month, and overall.

    Merges the published sketches instead of scanning the fact table.
    """
    level = (
        when(grouping("month") == 1, "total")
        .when(grouping("category") == 1, "month")
        .otherwise("category")
    )
    grain = ["month", *CATEGORY_COLUMNS]
    return (
        warehouse.read(DAILY_SKETCHES)
        .withColumn("month", month_start("date_key"))
        .groupingSets([grain, ["month"], []], *grain)
        .agg(
            level.alias("level"),
            F.sum("line_count").alias("line_count"),
            estimate_distinct_union("orders").alias("approx_orders"),
            estimate_distinct_union("items").alias("approx_items"),
        )
        .select("level", *grain, "line_count", "approx_orders", "approx_items")
    )


def margin_quantiles(star: Star) -> DataFrame:
    """Return the exact min and max and approximate quantiles of line margins per category."""
    quantiles = percentile_approx(
        "margin_pct", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        star.counted_sales.groupBy(*CATEGORY_COLUMNS)
        .agg(
            count("margin_pct").alias("line_count"),
            F.min("margin_pct").alias("min_margin"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
            F.max("margin_pct").alias("max_margin"),
        )
        .filter(col("line_count") > 0)
    )


def best_sellers(star: Star, min_share: float = 0.005) -> DataFrame:
    """Return items that make up at least `min_share` of all lines, using a frequent-items sketch.

    The sketch never undercounts, so there are no false negatives.
    """
    candidate_count = lit(int(2 / min_share))
    top_k = call_function(
        "approx_top_k", col("item_id"), candidate_count, lit(MAX_TRACKED_ITEMS)
    )
    return (
        star.counted_lines.filter(col("item_id").isNotNull())
        .agg(top_k.alias("top"), count("*").alias("total_lines"))
        .select(inline("top").alias("item_id", "approx_lines"), "total_lines")
        .filter(col("approx_lines") / col("total_lines") >= min_share)
    )
