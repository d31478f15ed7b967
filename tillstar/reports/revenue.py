"""Revenue time series reports by category.

Each report first aggregates sales by day, week or month, so the size of subsequent window
partitions is bounded by the calendar rather than by a category's sales volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    get,
    grouping,
    lag,
    lit,
    size,
    sort_array,
    struct,
    transform,
    unix_date,
)

from tillstar.functions.dates import is_weekend, month_start, week_start
from tillstar.functions.measures import (
    money_sum,
    money_sum_or_zero,
    ratio,
    rounded_ratio,
)
from tillstar.models.dimensions import CATEGORY_COLUMNS
from tillstar.models.sales import SUMMARY_GRAIN, sales_aggregates
from tillstar.models.star import Star
from tillstar.operators.series import fill_missing_days

ROLLUP_LEVELS = ("total", "month", "group", "category")
BASELINE_DAYS = 28
ANOMALY_THRESHOLD = 5


def monthly_rollup(star: Star) -> DataFrame:
    """Return monthly totals per category, with group and month subtotals and a grand total.

    A distinct count in a rollup would shuffle every line once per level. Instead, each order's
    first row per group is flagged at every level, and the flags are summed to count orders.
    """
    grain = ["month", *CATEGORY_COLUMNS]
    count_cols = ("line_item_count", "units_sold")
    amount_cols = ("net_revenue", "total_margin")
    order_window = Window.partitionBy("order_id").orderBy(*grain)
    first_row_flags = {}
    for depth, level in enumerate(ROLLUP_LEVELS):
        group_key = struct("order_id", *grain[:depth])
        is_first = ~group_key.eqNullSafe(lag(group_key).over(order_window))
        first_row_flags[f"first_in_{level}"] = is_first.cast("int")

    category_totals_df = (
        star.counted_sales.filter(col("date_key").isNotNull())
        .withColumn("month", month_start("date_key"))
        .groupBy("order_id", *grain)
        .agg(*sales_aggregates(*count_cols, *amount_cols))
        .withColumns(first_row_flags)
        .groupBy(*grain)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in (*count_cols, *amount_cols, *first_row_flags)
            ]
        )
    )
    rollup_depth = sum(1 - grouping(name) for name in grain)
    rollup_df = category_totals_df.rollup(*grain).agg(
        F.sum("line_item_count").alias("line_item_count"),
        array(*map(F.sum, first_row_flags))[rollup_depth].alias("order_count"),
        F.sum("units_sold").alias("units_sold"),
        *[money_sum(name).alias(name) for name in amount_cols],
        rounded_ratio(F.sum("total_margin"), F.sum("net_revenue")).alias(
            "blended_margin_pct"
        ),
        lit(list(ROLLUP_LEVELS))[rollup_depth].alias("level"),
    )
    return rollup_df.select("level", *rollup_df.columns[:-1])


def weekly_growth(star: Star) -> DataFrame:
    """Return weekly revenue by category, with week-over-week and year-over-year growth."""
    weekly_df = (
        star.summed_sales(col("date_key").isNotNull())
        .groupBy(week_start("date_key").alias("week_start"), *CATEGORY_COLUMNS)
        .agg(money_sum_or_zero("net_price").alias("net_revenue"))
    )
    category_window = Window.partitionBy(*CATEGORY_COLUMNS).orderBy(
        unix_date("week_start")
    )

    def lag_revenue(days: int) -> Column:
        return F.max("net_revenue").over(category_window.rangeBetween(-days, -days))

    def growth(prior_col: str) -> Column:
        return ratio(col("net_revenue") - col(prior_col), F.abs(prior_col))

    return weekly_df.withColumns(
        {"prior_week_revenue": lag_revenue(7), "prior_year_revenue": lag_revenue(364)}
    ).withColumns(
        {
            "week_growth": growth("prior_week_revenue"),
            "year_growth": growth("prior_year_revenue"),
        }
    )


def rolling_revenue(star: Star) -> DataFrame:
    """Return gap-filled daily revenue per category, with 7-day, 28-day and month-to-date totals."""
    day = col("date_key")
    calendar = star.calendar
    sales_df = star.daily_sales_summary.filter(calendar.contains(day))
    daily_df = fill_missing_days(
        sales_df,
        CATEGORY_COLUMNS,
        "date_key",
        "net_revenue",
        calendar.first_day,
        calendar.last_day,
    ).select(*SUMMARY_GRAIN, is_weekend(day).alias("is_weekend"), "net_revenue")
    category_window = Window.partitionBy(*CATEGORY_COLUMNS).orderBy(day)
    month_window = Window.partitionBy(*CATEGORY_COLUMNS, month_start(day)).orderBy(day)
    revenue = F.sum("net_revenue")
    return daily_df.withColumns(
        {
            "revenue_7d": revenue.over(category_window.rowsBetween(-6, 0)),
            "revenue_28d": revenue.over(category_window.rowsBetween(-27, 0)),
            "month_to_date": revenue.over(month_window),
        }
    )


def revenue_anomalies(star: Star) -> DataFrame:
    """Return days when a category's revenue is an outlier against its previous 28 trading days.

    Uses the median and median absolute deviation (MAD), so one duplicated or missing load does
    not mask the next. Both are kept as decimals to make the threshold comparison exact.
    """
    window = (
        Window.partitionBy(*CATEGORY_COLUMNS)
        .orderBy("date_key")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    revenue = col("net_revenue").cast("decimal(28,2)")
    median, mad = col("median"), col("spread")
    abs_deviations = transform("baseline", lambda value: F.abs(value - median))
    return (
        star.daily_sales_summary.dropna(subset=["date_key", "net_revenue"])
        .withColumn("baseline", collect_list(revenue).over(window))
        .filter(size("baseline") == BASELINE_DAYS)
        .withColumn("median", _baseline_median(col("baseline")))
        .withColumn("spread", _baseline_median(abs_deviations))
        .filter((mad > 0) & (F.abs(revenue - median) > mad * ANOMALY_THRESHOLD))
        .select(
            *SUMMARY_GRAIN,
            "net_revenue",
            median.cast("double").alias("baseline_median"),
            mad.cast("double").alias("baseline_spread"),
            ratio(revenue - median, mad).alias("score"),
        )
    )


def _baseline_median(values: Column) -> Column:
    """Return the median as a single-row generator so that Spark does not inline it at each use."""
    sorted_values = sort_array(values)
    mid = BASELINE_DAYS // 2
    median = (get(sorted_values, mid - 1) + get(sorted_values, mid)) * expr("0.5")
    return explode(array(median))
