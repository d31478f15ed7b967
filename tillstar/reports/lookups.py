"""Fast lookup queries against a built warehouse."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, lit, row_number

from tillstar.functions.keys import surrogate_key
from tillstar.models.dimensions import CATEGORY_COLUMNS
from tillstar.models.sales import (
    filter_non_voided,
    sales_aggregates,
    with_category_labels,
)
from tillstar.models.star import Star
from tillstar.sinks.warehouse import (
    DAILY_SALES_SUMMARY,
    FACT_SALES,
    Warehouse,
    format_month_partition,
)


def get_category_daily_totals(
    warehouse: Warehouse, star: Star, month: date, category_group: str, category: str
) -> DataFrame:
    """Return one category's daily totals for the month of `month`, with labels from `star`.

    Partition pruning limits the scan to that month, and the filter on the files' sort key skips
    most pages. Item versions are read only if other labels share the same category key.
    """
    matches_category_key = col("category_key") == surrogate_key(
        lit(category_group), lit(category)
    )
    sales = (
        warehouse.table(FACT_SALES)
        .scan((format_month_partition(month),))
        .filter(matches_category_key)
    )
    measures = (
        "line_item_count",
        "units_sold",
        "net_revenue",
        "total_margin",
        "blended_margin_pct",
    )
    return (
        with_category_labels(
            filter_non_voided(sales),
            star.dim_category.filter(matches_category_key),
            star.item_versions,
        )
        .filter(
            (col("category_group") == category_group) & (col("category") == category)
        )
        .groupBy("date_key")
        .agg(*sales_aggregates(*measures))
    )


def get_latest_summary_rows(warehouse: Warehouse, count: int = 10) -> DataFrame:
    """Return the first `count` rows of the published summary, latest day first."""
    sort_order = [desc_nulls_last("date_key"), *map(asc_nulls_last, CATEGORY_COLUMNS)]
    latest_rows = warehouse.read(DAILY_SALES_SUMMARY).orderBy(*sort_order).limit(count)
    return latest_rows.select(
        row_number().over(Window.orderBy(*sort_order)).alias("position"), "*"
    )
