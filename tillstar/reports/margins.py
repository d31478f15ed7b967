"""Margin reports: variance analysis, vendor rankings and pricing impact."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    lag,
    log,
    quarter,
    regr_sxx,
    regr_sxy,
    struct,
    when,
    year,
)

from tillstar.functions.dates import month_start
from tillstar.functions.measures import (
    money_sum,
    money_sum_or_zero,
    coalesce_zero,
    ratio,
)
from tillstar.models.dimensions import CATEGORY_COLUMNS
from tillstar.models.sales import sales_aggregates
from tillstar.models.star import Star
from tillstar.operators.ranking import rank_rows

IMPACT_WINDOW_DAYS = 28

# Minimum sum of squared log-price deviations required to estimate elasticity.
MIN_PRICE_VARIATION = 1e-6


def monthly_bridge(star: Star) -> DataFrame:
    """Decompose month-over-month margin change into volume, price, cost and assortment effects.

    Volume, price and cost effects cover items sold in both months. Items sold in only one of the
    two months are reported as gained or lost margin.
    """
    monthly_items_df = (
        star.summed_sales(col("qty") > 0)
        .filter(col("margin_amount").isNotNull())
        .groupBy("item_id", month_start("date_key").alias("month"))
        .agg(
            struct(
                F.sum("qty").alias("units"),
                ratio(F.sum("net_price"), F.sum("qty")).alias("price"),
                ratio(F.sum("extended_cost"), F.sum("qty")).alias("cost"),
                F.sum("margin_amount").alias("margin"),
            ).alias("now")
        )
    )
    prior_month_df = monthly_items_df.select(
        "item_id", add_months("month", 1).alias("month"), col("now").alias("before")
    )
    current, prior = col("now"), col("before")
    effects = {
        "volume_effect": (current["units"] - prior["units"])
        * (prior["price"] - prior["cost"]),
        "price_effect": current["units"] * (current["price"] - prior["price"]),
        "cost_effect": current["units"] * (prior["cost"] - current["cost"]),
    }
    return (
        monthly_items_df.join(prior_month_df, ["item_id", "month"], "full")
        .groupBy("month")
        .agg(
            money_sum_or_zero(prior["margin"]).alias("previous_margin"),
            *[
                coalesce_zero(F.sum(effect)).alias(name)
                for name, effect in effects.items()
            ],
            money_sum_or_zero(when(prior.isNull(), current["margin"])).alias(
                "gained_margin"
            ),
            money_sum_or_zero(when(current.isNull(), prior["margin"])).alias(
                "lost_margin"
            ),
            money_sum(current["margin"]).alias("margin"),
        )
        .dropna(subset="margin")
    )


def vendor_ranking(star: Star) -> DataFrame:
    """Rank vendors by quarterly margin, attributing each line to its vendor at the time of sale."""
    quarterly_df = (
        star.counted_sales.filter(col("vendor_key").isNotNull())
        .groupBy(
            year("date_key").alias("year"),
            quarter("date_key").alias("quarter"),
            "vendor_key",
        )
        .agg(
            count_distinct("item_id").alias("item_count"),
            count_distinct("order_id").alias("order_count"),
            *sales_aggregates(
                "units_sold", "net_revenue", "total_margin", "blended_margin_pct"
            ),
        )
    )
    grain = quarterly_df.columns[:3]
    measure_cols = quarterly_df.columns[3:]
    joined_df = quarterly_df.join(star.dim_vendor, "vendor_key", "left")
    ranked_df = rank_rows(
        joined_df,
        [desc("total_margin")],
        "margin_rank",
        within=["year", "quarter"],
        share_ties=True,
    )
    return ranked_df.select(
        *grain, "vendor_name", *measure_cols, col("margin_rank").cast("int")
    )


def current_catalog_shift(star: Star) -> DataFrame:
    """Compare category revenue and margin under the point-in-time and current catalogs.

    Margin is linear in units, so lines are aggregated by item before joining the current cost.
    """
    net, qty = col("net_price"), col("qty")
    monthly_items_df = (
        star.summed_sales()
        .filter(col("item_history_key").isNotNull())
        .groupBy(month_start("date_key").alias("month"), *CATEGORY_COLUMNS, "item_id")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum(net).alias("net"),
            F.sum("margin_amount").alias("margin"),
            F.sum(when(qty.isNotNull(), net)).alias("costed_net"),
            F.sum(when(net.isNotNull(), qty)).alias("costed_units"),
        )
    )
    group, category = map(col, CATEGORY_COLUMNS)
    current_catalog_df = star.current_versions.select(
        "item_id",
        "cost",
        when(category.isNotNull(), group).alias("current_group"),
        when(group.isNotNull(), category).alias("current_category"),
    )
    current_margin = col("costed_net") - col("cost") * col("costed_units")
    return (
        monthly_items_df.join(current_catalog_df, "item_id", "left")
        .groupBy("month", *CATEGORY_COLUMNS, "current_group", "current_category")
        .agg(
            F.sum("lines").alias("line_count"),
            money_sum("net").alias("net_revenue"),
            money_sum("margin").alias("margin_as_of"),
            money_sum(current_margin).alias("margin_current"),
        )
    )


def price_change_effects(star: Star) -> DataFrame:
    """Compare an item's units and margin in the four weeks before and after each price change."""
    version_window = Window.partitionBy("item_id").orderBy("valid_from")
    price_changes_df = star.item_versions.select(
        "item_id",
        col("valid_from").alias("changed_on"),
        lag("price").over(version_window).alias("old_price"),
        col("price").alias("new_price"),
    ).filter(col("old_price") != col("new_price"))
    daily_df = (
        star.summed_sales()
        .groupBy(col("item_id").alias("sold_item"), "date_key")
        .agg(F.sum("qty").alias("units"), F.sum("margin_amount").alias("margin"))
    )
    day_offset = datediff("date_key", "changed_on")
    join_condition = (col("sold_item") == col("item_id")) & day_offset.between(
        -IMPACT_WINDOW_DAYS, IMPACT_WINDOW_DAYS - 1
    )
    is_before = day_offset < 0
    is_after = day_offset >= 0
    return (
        price_changes_df.join(daily_df, join_condition, "left")
        .groupBy(*price_changes_df.columns)
        .agg(
            coalesce_zero(F.sum(when(is_before, col("units")))).alias("units_before"),
            coalesce_zero(F.sum(when(is_after, col("units")))).alias("units_after"),
            money_sum_or_zero(when(is_before, col("margin"))).alias("margin_before"),
            money_sum_or_zero(when(is_after, col("margin"))).alias("margin_after"),
        )
    )


def versions_below_cost(star: Star) -> DataFrame:
    """Return item versions priced below cost, with sales totals for each.

    These versions are the usual cause of margin bounds check failures.
    """
    version_sales_df = (
        star.summed_sales()
        .groupBy("item_history_key")
        .agg(
            *sales_aggregates(
                "line_item_count", "net_revenue", "total_margin", summed=True
            )
        )
    )
    return (
        star.item_versions.filter(col("price") < col("cost"))
        .join(version_sales_df, "item_history_key", "left")
        .select(
            "item_id",
            "item_name",
            "valid_from",
            "valid_to",
            "price",
            "cost",
            *[coalesce_zero(name).alias(name) for name in version_sales_df.columns[1:]],
        )
    )


def category_elasticity(star: Star) -> DataFrame:
    """Estimate price elasticity by category: the % change in monthly units per 1% price change.

    Uses the within-item regression slope of log units on log price, so that volume differences
    between expensive and cheap items do not bias the estimate.
    """
    units = F.sum("qty")
    observations_df = (
        star.summed_sales((col("qty") > 0) & (col("gross_price") > 0))
        .filter(col("category").isNotNull())
        .groupBy(*CATEGORY_COLUMNS, "item_id", month_start("date_key"))
        .agg(log(ratio(F.sum("gross_price"), units)).alias("x"), log(units).alias("y"))
    )
    item_stats_df = observations_df.groupBy(*CATEGORY_COLUMNS, "item_id").agg(
        count("*").alias("months"),
        regr_sxy("y", "x").alias("xy"),
        regr_sxx("y", "x").alias("xx"),
    )
    variation = F.sum("xx")
    return item_stats_df.groupBy(*CATEGORY_COLUMNS).agg(
        count("*").alias("item_count"),
        F.sum("months").alias("observation_count"),
        when(variation >= MIN_PRICE_VARIATION, F.sum("xy") / variation).alias(
            "elasticity"
        ),
    )
