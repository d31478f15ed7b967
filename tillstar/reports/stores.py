"""Point-of-sale reports: traffic, baskets, discounts and voids."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, hour, when

from tillstar.functions.dates import day_name, month_start
from tillstar.functions.keys import extract_store
from tillstar.functions.measures import (
    money_sum,
    money_sum_or_zero,
    coalesce_zero,
    ratio,
)
from tillstar.models.sales import filter_non_voided, with_order_voids
from tillstar.models.staging import STAGE_LINES
from tillstar.models.star import Star


def baskets_by_hour(star: Star) -> DataFrame:
    """Return basket count, guest count, revenue and median basket value by weekday and hour.

    The median is exact. It is computed from a frequency table of basket values, whose size scales
    with the number of distinct values rather than the number of baskets.
    """
    orders_df = star.stage_orders.groupBy("order_id").agg(
        F.max("is_voided").alias("is_voided"),
        coalesce_zero(F.max("guest_count")).alias("guests"),
    )
    baskets_df = (
        filter_non_voided(star.stage_order_lines)
        .groupBy("order_id")
        .agg(
            F.min("sent_at").alias("time"),
            coalesce_zero(F.sum("qty")).alias("units"),
            coalesce_zero(F.sum("net_price")).alias("value"),
        )
        .filter(col("time").isNotNull())
        .join(filter_non_voided(orders_df), "order_id")
    )
    grain = ["day_name", "hour"]
    value_counts_df = baskets_df.groupBy(
        day_name(col("time").cast("date")).alias("day_name"),
        hour("time").alias("hour"),
        "value",
    ).agg(
        count("*").alias("baskets"),
        F.sum("guests").alias("guests"),
        F.sum("units").alias("units"),
        F.sum("value").alias("takings"),
    )
    window = Window.partitionBy(*grain)
    running_count = F.sum("baskets").over(window.orderBy("value"))
    midpoint_offset = col("past_half")
    lower_median = F.min(when(midpoint_offset >= 0, col("value")))
    upper_median = F.min(when(midpoint_offset > 0, col("value")))
    return (
        value_counts_df.withColumn(
            "past_half", running_count * 2 - F.sum("baskets").over(window)
        )
        .groupBy(*grain)
        .agg(
            F.sum("baskets").alias("basket_count"),
            F.sum("guests").alias("guest_count"),
            F.sum("units").alias("units_sold"),
            money_sum("takings").alias("net_revenue"),
            ((lower_median + upper_median).cast("double") / 2).alias("median_basket"),
        )
    )


def leakage(star: Star) -> DataFrame:
    """Summarize revenue leakage from discounts, free lines and voids by store and month."""
    lines = STAGE_LINES.apply(
        star.pos_order_lines, extract_store(col("ledger_key")).alias("store")
    )
    is_voided = col("is_voided")
    net = col("net_price")
    gross = col("gross_price")
    return (
        with_order_voids(lines, star.stage_orders)
        .groupBy("store", month_start("export_date").alias("month"))
        .agg(
            count("*").alias("line_count"),
            count_if(is_voided).alias("voided_lines"),
            count_if(is_voided.isNull()).alias("unknown_lines"),
            count_if(~is_voided & (net == 0) & (gross > 0)).alias("free_lines"),
            money_sum_or_zero(when(is_voided, net)).alias("voided_net"),
            money_sum_or_zero(when(~is_voided, gross)).alias("gross_revenue"),
            money_sum_or_zero(when(~is_voided, col("discount"))).alias(
                "total_discount"
            ),
        )
        .filter(col("month").isNotNull())
        .withColumns(
            {
                "void_rate": ratio(col("voided_lines"), col("line_count")),
                "discount_rate": ratio(col("total_discount"), col("gross_revenue")),
            }
        )
    )
