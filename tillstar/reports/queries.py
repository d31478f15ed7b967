"""Entry points that run each report against a data directory."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillstar.models.star import PublishedStar, Star
from tillstar.plans.fact import extend_fact, get_high_water_mark
from tillstar.reports import (
    catalog,
    estimates,
    items,
    lookups,
    margins,
    revenue,
    stores,
)
from tillstar.sandbox import Sandbox
from tillstar.sinks.warehouse import DAILY_SALES_SUMMARY, DIM_CATEGORY, DIM_ITEM_HISTORY


def category_month_lookup(
    spark: SparkSession,
    data_dir: str,
    group: str = "Pantry",
    category: str = "Tea & Coffee",
) -> DataFrame:
    """Return a category's daily totals for the last complete month from the stored fact table."""
    sandbox = Sandbox(spark, data_dir)
    for dimension in (DIM_ITEM_HISTORY, DIM_CATEGORY):
        sandbox.warehouse.publish(dimension, Star(sandbox.raw)[dimension.name])
    star = PublishedStar(sandbox.warehouse, sandbox.raw)
    extend_fact(sandbox.warehouse, star)
    last_month = get_high_water_mark(sandbox.warehouse).replace(day=1) - timedelta(
        days=1
    )
    return lookups.get_category_daily_totals(
        sandbox.warehouse, star, last_month, group, category
    )


def mart_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily sales summary and return its ten latest rows."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.warehouse.publish(
        DAILY_SALES_SUMMARY, Star(sandbox.raw).daily_sales_summary
    )
    return lookups.get_latest_summary_rows(sandbox.warehouse)


def category_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and margin by category, with subtotals."""
    return revenue.monthly_rollup(Star.over(spark, data_dir))


def period_over_period_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly revenue by category, with week-over-week and year-over-year growth."""
    return revenue.weekly_growth(Star.over(spark, data_dir))


def rolling_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily revenue series per category, with rolling totals."""
    return revenue.rolling_revenue(Star.over(spark, data_dir))


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days when a category's revenue is an outlier against its recent baseline."""
    return revenue.revenue_anomalies(Star.over(spark, data_dir))


def margin_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose month-over-month margin change into its drivers."""
    return margins.monthly_bridge(Star.over(spark, data_dir))


def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vendors by quarterly margin."""
    return margins.vendor_ranking(Star.over(spark, data_dir))


def as_of_versus_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales under the point-in-time and current catalogs."""
    return margins.current_catalog_shift(Star.over(spark, data_dir))


def price_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare units and margin before and after each price change."""
    return margins.price_change_effects(Star.over(spark, data_dir))


def prices_below_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods when an item was priced below cost, with the resulting margin."""
    return margins.versions_below_cost(Star.over(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each category."""
    return margins.category_elasticity(Star.over(spark, data_dir))


def top_items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling items per category and month."""
    return items.top_items(Star.over(spark, data_dir))


def item_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's revenue rank and ABC class."""
    return items.abc_classes(Star.over(spark, data_dir))


def idle_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items that have had no sales for 90 days."""
    return items.unsold_items(Star.over(spark, data_dir))


def catalog_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change to a tracked item attribute, with its old and new values."""
    return catalog.change_log(Star.over(spark, data_dir))


def catalog_additions_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items added to, removed from and re-added to each store's catalog."""
    return catalog.assortment_changes(Star.over(spark, data_dir))


def catalog_at_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end snapshots of the price list."""
    return catalog.month_end_price_lists(Star.over(spark, data_dir))


def vendor_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suppliers that have multiple vendor keys because of spelling variants."""
    return catalog.vendor_spellings(Star.over(spark, data_dir))


def weekday_hour_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic and basket value by weekday and hour."""
    return stores.baskets_by_hour(Star.over(spark, data_dir))


def discount_void_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discounts, free lines and voids per store and month."""
    return stores.leakage(Star.over(spark, data_dir))


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order and item counts at three rollup levels from stored daily sketches."""
    sandbox = Sandbox(spark, data_dir)
    estimates.publish_sketches(sandbox.warehouse, Star(sandbox.raw))
    return estimates.rollup_distinct_counts(sandbox.warehouse)


def approx_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of line margin per category."""
    return estimates.margin_quantiles(Star.over(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items that appear on at least 0.5% of all lines, with approximate counts."""
    return estimates.best_sellers(Star.over(spark, data_dir))
