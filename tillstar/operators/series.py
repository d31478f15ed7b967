"""Gap filling for daily time series."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)

from tillstar.functions.dates import explode_date_range
from tillstar.functions.measures import coalesce_zero


def fill_missing_days(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return one row per key and date in the range, filling missing `value_col` values with 0.

    `df` must have at most one row per key and date, which bounds the data collected per key. The
    result stays partitioned by key, so windows over the series need no further shuffle.
    """
    values_by_date = map_from_entries(collect_list(struct(date_col, value_col)))
    return (
        df.groupBy(*keys)
        .agg(values_by_date.alias("_known"))
        .withColumn(date_col, explode_date_range(lit(start_date), lit(end_date)))
        .select(
            date_col,
            *keys,
            coalesce_zero(try_element_at("_known", date_col)).alias(value_col)
        )
    )
