"""Warehouse row counts and control totals for verifying job results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from tillstar.functions.measures import money_sum, money_sum_or_zero, coalesce_zero
from tillstar.operators.rows import union_all
from tillstar.sinks.warehouse import FACT_SALES, MARTS, WHOLE_MONTH_PARTITION, Warehouse


def count_mart_rows(warehouse: Warehouse) -> DataFrame:
    """Return each mart's row count and the distinct count of its first column."""
    return union_all(
        warehouse.read(spec).agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(spec.schema.names[0]).alias("key_count"),
        )
        for name, spec in MARTS.items()
    )


def compute_fact_partition_totals(warehouse: Warehouse) -> DataFrame:
    """Return row counts, key counts and totals per fact partition (month, day or undated)."""
    period = when(col("day") == WHOLE_MONTH_PARTITION, col("month")).otherwise(
        col("day")
    )
    return (
        warehouse.table(FACT_SALES)
        .scan()
        .groupBy(period.alias("period"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("sales_key").alias("key_count"),
            money_sum("net_price").alias("net_total"),
            money_sum("margin_amount").alias("margin_total"),
        )
    )


def compute_daily_totals(warehouse: Warehouse) -> DataFrame:
    """Return each day's count of all fact `rows`, and the `net` and `margin` of non-voided rows."""
    is_not_voided = ~col("is_voided")
    return (
        warehouse.read(FACT_SALES)
        .groupBy("date_key")
        .agg(
            count("*").alias("rows"),
            money_sum_or_zero(when(is_not_voided, col("net_price"))).alias("net"),
            money_sum_or_zero(when(is_not_voided, col("margin_amount"))).alias(
                "margin"
            ),
        )
    )


def compare_daily_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Full outer join two `compute_daily_totals` results, with zeros for a day either one lacks."""
    join_condition = col("before.date_key").eqNullSafe(col("after.date_key"))
    joined = before.alias("before").join(after.alias("after"), join_condition, "full")
    return joined.select(
        coalesce("before.date_key", "after.date_key").alias("date_key"),
        *[
            coalesce_zero(f"{side}.{metric}").alias(f"{metric}_{side}")
            for metric in ("rows", "net", "margin")
            for side in ("before", "after")
        ],
    )
