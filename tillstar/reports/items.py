"""Item performance reports: top items by revenue, ABC classification and unsold items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, desc, lit, when

from tillstar.functions.dates import month_start
from tillstar.functions.measures import (
    money_sum,
    money_sum_or_zero,
    coalesce_zero,
    ratio,
)
from tillstar.models.dimensions import CATEGORY_COLUMNS
from tillstar.models.star import Star
from tillstar.operators.ranking import rank_rows, top_per_group
from tillstar.scratch import materialize

# Cumulative revenue percentage thresholds for classes A and B.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def top_items(star: Star, count: int = 5) -> DataFrame:
    """Return the top `count` items by revenue per category and month, with their current names."""
    group_columns = ["month", *CATEGORY_COLUMNS]
    item_totals = (
        star.summed_sales()
        .filter(col("category").isNotNull())
        .withColumn("month", month_start("date_key"))
        .groupBy(*group_columns, "item_id")
        .agg(
            coalesce_zero(F.sum("qty")).alias("units_sold"),
            money_sum_or_zero("net_price").alias("net_revenue"),
        )
    )
    return (
        top_per_group(
            item_totals, group_columns, [desc("net_revenue"), "item_id"], count
        )
        .join(star.current_versions.select("item_id", "item_name"), "item_id", "left")
        .select(
            *group_columns,
            "position",
            "item_id",
            "item_name",
            "units_sold",
            "net_revenue"
        )
    )


def abc_classes(star: Star) -> DataFrame:
    """Rank items with positive revenue and assign each an ABC class.

    The class depends on the cumulative revenue share of all higher-ranked items.
    """
    revenue = col("net_revenue")
    cumulative_revenue = col("revenue_so_far")
    item_totals = (
        star.counted_lines.filter(col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(money_sum("net_price").alias("net_revenue"))
        .filter(revenue > 0)
    )
    ranked_items = rank_rows(
        item_totals,
        [revenue.desc(), "item_id"],
        "revenue_rank",
        running_totals={"revenue_so_far": "net_revenue"},
    )
    total_revenue = lit(ranked_items.agg(F.sum(revenue)).first()[0])
    scaled_preceding_revenue = (cumulative_revenue - revenue) * 100
    return ranked_items.select(
        "item_id",
        revenue,
        "revenue_rank",
        ratio(cumulative_revenue, total_revenue).alias("cumulative_share"),
        when(scaled_preceding_revenue < total_revenue * CLASS_A_PERCENT, "A")
        .when(scaled_preceding_revenue < total_revenue * CLASS_B_PERCENT, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def unsold_items(star: Star, idle_days: int = 90) -> DataFrame:
    """Return items with no sales for at least `idle_days`, as of the latest sale of any item.

    For an item that never sold, idle days are counted from its first listing.
    """
    last_sales = materialize(
        star.counted_lines.filter(col("qty") > 0)
        .groupBy("item_id")
        .agg(F.max("date_key").alias("last_sale"))
    )
    as_of_date = last_sales.agg(F.max("last_sale")).scalar()
    listings = star.stage_item_snapshots.groupBy("item_id").agg(
        F.min("export_date").alias("first_listed"),
        F.max("export_date").alias("last_listed"),
    )
    return (
        star.current_versions.join(listings, "item_id")
        .join(last_sales, "item_id", "left")
        .select(
            "item_id",
            "item_name",
            "category",
            "supplier",
            "last_sale",
            "last_listed",
            datediff(as_of_date, coalesce("last_sale", "first_listed")).alias(
                "idle_days"
            ),
        )
        .filter(col("idle_days") >= idle_days)
    )
