"""Daily demand forecasting per category."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, datediff, greatest, lit, when

from tillstar.functions.measures import coalesce_zero, ratio
from tillstar.models.dimensions import CATEGORY_COLUMNS
from tillstar.models.sales import SUMMARY_GRAIN
from tillstar.models.star import Star
from tillstar.operators.series import fill_missing_days
from tillstar.scratch import materialize

# Half-life of the exponential decay weights used to estimate the current demand level.
HALF_LIFE_DAYS = 14

# A category's weekly seasonality outweighs the chain-wide prior once it has sold this many units.
SEASONALITY_PRIOR_UNITS = 1000


def backtest_demand(star: Star, horizon_days: int = 28) -> DataFrame:
    """Hold out the last `horizon_days` of sales and return forecasts alongside actuals.

    `baseline_units` is the unweighted mean over the training period, included for comparison.
    """
    sales, start_date, end_date = _daily_units(star)
    return _forecast(
        sales, start_date, end_date - timedelta(days=horizon_days), end_date
    )


def forecast_demand(star: Star, horizon_days: int = 28) -> DataFrame:
    """Forecast daily units per category for the `horizon_days` after the latest sale."""
    sales, start_date, end_date = _daily_units(star)
    forecasts = _forecast(
        sales, start_date, end_date, end_date + timedelta(days=horizon_days)
    )
    return forecasts.select(*SUMMARY_GRAIN, "forecast_units")


def _daily_units(star: Star) -> tuple[DataFrame, date, date]:
    """Return `units` per calendar day and category, plus the first and last sales dates."""
    day = col("date_key")
    is_valid = col("category").isNotNull() & star.calendar.contains(day)
    units = coalesce_zero("units_sold").alias("units")
    sales = materialize(
        star.daily_sales_summary.filter(is_valid).select(*SUMMARY_GRAIN, units)
    )
    start_date, end_date = sales.agg(F.min(day), F.max(day)).first()
    return (
        sales,
        start_date or star.calendar.first_day,
        end_date or star.calendar.first_day,
    )


def _forecast(
    sales: DataFrame, start_date: date, train_end: date, end_date: date
) -> DataFrame:
    """Forecast each day after `train_end` as the category's level times its weekday factor."""
    day = col("date_key")
    is_training = day <= train_end
    training = sales.filter(is_training)
    eligible_sales = sales.join(
        training.select(*CATEGORY_COLUMNS).distinct(),
        list(CATEGORY_COLUMNS),
        "left_semi",
    )

    # Null over the forecast horizon to prevent leakage into the estimates below.
    units = when(is_training, col("units"))
    demand = when(is_training, greatest("units", lit(0)))
    weight = when(
        is_training, F.pow(0.5, datediff(lit(train_end), day) / HALF_LIFE_DAYS)
    )

    category_window = Window.partitionBy(*CATEGORY_COLUMNS)
    weekday_window = Window.partitionBy(*CATEGORY_COLUMNS, F.weekday(day))
    prior_units = SEASONALITY_PRIOR_UNITS * _weekday_shares(training)[F.weekday(day)]
    share = (F.sum(demand).over(weekday_window) + prior_units) / (
        F.sum(demand).over(category_window) + SEASONALITY_PRIOR_UNITS
    )
    factor = col("factor")
    level = ratio(
        F.sum(weight * demand).over(category_window),
        F.sum(weight * factor).over(category_window),
    )
    return (
        fill_missing_days(
            eligible_sales, CATEGORY_COLUMNS, "date_key", "units", start_date, end_date
        )
        .withColumn("factor", coalesce(7 * share, lit(1)))
        .select(
            *SUMMARY_GRAIN,
            col("units").alias("actual_units"),
            avg(units).over(category_window).alias("baseline_units"),
            (coalesce_zero(level) * factor).alias("forecast_units"),
        )
        .filter(~is_training)
    )


def _weekday_shares(sales: DataFrame) -> Column:
    """Return the chain-wide share of units per weekday, as an array starting on Monday."""
    by_weekday = sales.groupBy(F.weekday("date_key")).agg(
        F.sum(greatest("units", lit(0)))
    )
    units = dict(by_weekday.collect())
    total = sum(units.values())
    return lit(
        [units.get(weekday, 0) / total if total else 1 / 7 for weekday in range(7)]
    )
