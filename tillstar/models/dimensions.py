"""Dimension tables: item history, current items, vendors, categories and dates."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    dayofmonth,
    lit,
    month,
    quarter,
    regexp_extract,
    regexp_replace,
    trunc,
    year,
)

from tillstar import schemas
from tillstar.functions.dates import day_name, explode_date_range, is_weekend
from tillstar.functions.keys import surrogate_key
from tillstar.operators.history import (
    HistorySpec,
    build_all_versions,
    has_nonempty_interval,
    build_effective_versions,
)

CATEGORY_COLUMNS = ("category_group", "category")

ITEM_HISTORY_SPEC = HistorySpec(
    keys=("item_id",),
    observed_at="export_ts",
    tracked=("item_name", *CATEGORY_COLUMNS, "supplier", "price", "cost"),
    carried=("gross_margin", "barcode"),
    required="item_name",
)


@dataclass(frozen=True)
class Calendar:
    """The inclusive date range that the warehouse reports on."""

    first_day: date = date(2025, 12, 1)
    last_day: date = date(2026, 12, 31)

    @staticmethod
    def of_deliveries(ledger: DataFrame) -> Calendar:
        """Build a calendar of whole months spanning the folder dates of the loaded files.

        Unlike sale dates, folder dates are not affected by a POS terminal's clock being reset.
        """
        folder = regexp_extract("ledger_key", r"(?:\A|/)(\d{4}-?\d\d-?\d\d)/[^/]*\z", 1)
        day = regexp_replace(folder, r"(\d{4})-?(\d\d)-?", "$1-$2-").try_cast("date")
        date_range = ledger.agg(
            trunc(F.min(day), "month"), F.last_day(F.max(day))
        ).first()
        return Calendar(*date_range) if date_range[0] else Calendar()

    def days(self) -> Column:
        """Return a generator expression that produces one row per day."""
        return explode_date_range(lit(self.first_day), lit(self.last_day))

    def contains(self, day: Column) -> Column:
        return day.between(self.first_day, self.last_day)


def build_item_history(snapshots: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of the staged catalog, dated by export rather than run time.

    An item that is missing from an export is not expired: its latest version stays current.
    """
    versions = build_all_versions(snapshots, ITEM_HISTORY_SPEC)
    derived = {
        "item_history_key": _version_key(),
        "is_current": col("valid_to").isNull(),
    }
    return versions.withColumns(derived).select(*schemas.DIM_ITEM_HISTORY.names)


def get_versions_from_history(history: DataFrame) -> DataFrame:
    """Return the versions that a sale can match, excluding those superseded on the same day."""
    return history.filter(has_nonempty_interval()).drop(
        *ITEM_HISTORY_SPEC.carried, "is_current"
    )


def get_versions_from_snapshots(
    snapshots: DataFrame, item_ids: DataFrame | None = None
) -> DataFrame:
    """Return the same rows as `get_versions_from_history` without building the full history.

    `item_ids` is an optional approximate prefilter: versions of a few other items may remain.
    """
    versions = build_effective_versions(snapshots, ITEM_HISTORY_SPEC, item_ids)
    return versions.select(_version_key().alias("item_history_key"), "*")


def get_current_items(history: DataFrame) -> DataFrame:
    """Return the current version of each item."""
    current = history.filter("is_current").withColumnRenamed(
        "item_history_key", "item_key"
    )
    return current.select(*schemas.DIM_ITEM.names)


def build_dim_vendor(snapshots: DataFrame) -> DataFrame:
    """Build the vendor dimension, with one row per distinct supplier name across all exports."""
    names = snapshots.select(col("supplier").alias("vendor_name")).dropna().distinct()
    return names.select(
        surrogate_key(col("vendor_name")).alias("vendor_key"), "vendor_name"
    )


def build_dim_category(snapshots: DataFrame) -> DataFrame:
    """Build one row per group and category. Null and empty groups get the same surrogate key."""
    pairs = snapshots.select(*CATEGORY_COLUMNS).dropna(subset="category").distinct()
    key = surrogate_key(coalesce("category_group", lit("")), col("category"))
    return pairs.select(key.alias("category_key"), *CATEGORY_COLUMNS)


def calendar_days(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Build the date dimension, with one row of date attributes per calendar day."""
    day = col("day")
    days = spark.range(1, numPartitions=1).select(calendar.days().alias("day"))
    return days.select(
        day.cast(schemas.TIMESTAMP_NTZ).alias("date_day"),
        year(day).cast("long").alias("year"),
        month(day).cast("long").alias("month"),
        dayofmonth(day).cast("long").alias("day_of_month"),
        quarter(day).cast("long").alias("quarter"),
        day_name(day).alias("day_name"),
        date_format(day, "MMMM").alias("month_name"),
        is_weekend(day).alias("is_weekend"),
    )


def _version_key() -> Column:
    return surrogate_key(col("item_id"), col("valid_from"))
