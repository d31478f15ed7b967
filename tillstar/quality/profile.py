"""Profiling of raw columns, used to decide which data quality checks they need."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_estimate,
    inline,
    length,
    lit,
    struct,
    trim,
)
from pyspark.sql.types import StructField

from tillstar.functions.sketches import distinct_sketch
from tillstar.operators.rows import union_all
from tillstar.schemas import INT, LONG, TEXT
from tillstar.sources.feeds import FEEDS
from tillstar.sources.raw import RawTables


def profile_exports(raw: RawTables) -> DataFrame:
    """Profile every export column of the three raw tables."""
    return union_all(
        profile_columns(raw.rows(feed).select(*feed.export_schema.names)).select(
            lit(feed.table).alias("table_name"), "*"
        )
        for feed in FEEDS
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile all columns in one pass: rows, nulls, blanks, max length, approx. distinct count."""
    profiles = array(*map(_profile_column, df.schema))
    return df.agg(profiles.alias("profiles")).select(inline("profiles"))


def _profile_column(field: StructField) -> Column:
    column = col(field.name)
    blank_count = lit(None).cast(LONG)
    max_length = lit(None).cast(INT)
    if field.dataType == TEXT:
        blank_count = count_if(trim(column) == "")
        max_length = F.max(length(column))
    return struct(
        lit(field.name).alias("column_name"),
        count("*").alias("row_count"),
        count_if(column.isNull()).alias("null_count"),
        blank_count.alias("blank_count"),
        max_length.alias("max_length"),
        hll_sketch_estimate(distinct_sketch(field.name)).alias("approx_distinct"),
    )
