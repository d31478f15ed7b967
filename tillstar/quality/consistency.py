"""Cross-feed consistency audits for order headers, order lines and the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from tillstar.functions.measures import money_sum, money_sum_or_zero
from tillstar.models.sales import filter_non_voided, with_catalog, with_order_voids
from tillstar.models.star import Star
from tillstar.operators.joins import as_of_join
from tillstar.operators.rows import union_all
from tillstar.schemas import TOTAL_MONEY


def order_discrepancies(star: Star) -> DataFrame:
    """Return orders with no header, no lines, or header amounts that differ from the line totals.

    Rows are not deduplicated, so an order loaded twice in both feeds still reconciles. Headers
    and lines are unioned and aggregated once to avoid a join.
    """
    headers = star.stage_orders.select(
        "order_id", "order_total", "discount_amount", lit(True).alias("is_header")
    )
    lines = star.stage_order_lines.select(
        "order_id", "net_price", "discount", lit(False).alias("is_header")
    )
    status = (
        when(col("header_count") == 0, "no_header")
        .when(col("line_count") == 0, "no_lines")
        .when(col("header_total") != col("line_total"), "total_differs")
        .when(col("header_discount") != col("line_discount"), "discount_differs")
    )
    return (
        union_all([headers, lines])
        .filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            count_if("is_header").alias("header_count"),
            count_if(~col("is_header")).alias("line_count"),
            money_sum_or_zero("order_total").alias("header_total"),
            money_sum_or_zero("net_price").alias("line_total"),
            money_sum_or_zero("discount_amount").alias("header_discount"),
            money_sum_or_zero("discount").alias("line_discount"),
        )
        .withColumn("status", status)
        .dropna(subset="status")
    )


def uncovered_sales(star: Star) -> DataFrame:
    """Summarize lines with no matching item version, and their revenue, by item and reason."""
    lines = star.stage_order_lines.withColumnRenamed("export_date", "date_key")
    unmatched_sales = (
        with_catalog(lines, star.item_versions)
        .filter(col("item_history_key").isNull())
        .groupBy(
            "item_id",
            when(col("item_id").isNull(), "no_item_id")
            .when(col("date_key").isNull(), "no_date")
            .alias("reason"),
        )
        .agg(
            count("*").alias("line_count"),
            money_sum("net_price").alias("net_revenue"),
            F.min("date_key").alias("first_sale"),
            F.max("date_key").alias("last_sale"),
        )
    )
    first_versions = star.item_versions.groupBy("item_id").agg(
        F.min("valid_from").alias("first_version")
    )
    is_unknown_item = col("first_version").isNull()
    catalog_reason = when(is_unknown_item, "unknown_item").otherwise(
        "before_first_version"
    )
    return unmatched_sales.join(first_versions, "item_id", "left").withColumn(
        "reason", coalesce("reason", catalog_reason)
    )


def till_mismatches(star: Star) -> DataFrame:
    """Return non-voided lines whose POS price or category differs from that day's catalog."""
    lines = filter_non_voided(
        with_order_voids(star.stage_order_lines, star.stage_orders)
    )
    catalog = star.item_versions.select(
        "item_id", "valid_from", "valid_to", "price", "category"
    )
    expected_gross = (col("price") * col("qty")).cast(TOTAL_MONEY)
    return (
        as_of_join(
            lines, catalog, ["item_id"], "export_date", keys_from=star.stage_order_lines
        )
        .select(
            "item_selection_id",
            col("export_date").alias("date_key"),
            "item_id",
            "qty",
            "gross_price",
            expected_gross.alias("expected_gross"),
            "sales_category",
            col("category").alias("catalog_category"),
            (col("gross_price") != expected_gross).alias("price_differs"),
            (col("sales_category") != col("category")).alias("category_differs"),
        )
        .fillna(False)
        .filter(col("price_differs") | col("category_differs"))
    )
