"""Reports on catalog changes over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    inline,
    lag,
    last_day,
    lead,
    least,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from tillstar.functions.dates import month_start
from tillstar.functions.keys import extract_store, surrogate_key
from tillstar.functions.text import normalize_name
from tillstar.models.dimensions import ITEM_HISTORY_SPEC, CATEGORY_COLUMNS
from tillstar.models.staging import STAGE_SNAPSHOTS
from tillstar.models.star import Star
from tillstar.operators.history import build_all_versions
from tillstar.operators.joins import lookup_join
from tillstar.operators.ranking import rank_rows
from tillstar.scratch import materialize


def change_log(star: Star) -> DataFrame:
    """Return one row per tracked attribute that changed between an item's consecutive versions."""
    tracked_columns = ITEM_HISTORY_SPEC.tracked
    versions = rank_rows(
        build_all_versions(star.stage_item_snapshots, ITEM_HISTORY_SPEC).drop(
            *ITEM_HISTORY_SPEC.carried
        ),
        ["opened_at", *tracked_columns],
        "version_number",
        within=["item_id"],
    )
    previous_versions = versions.select(
        "item_id",
        (col("version_number") + 1).alias("version_number"),
        struct(*tracked_columns).alias("old"),
    )
    comparisons = [
        struct(
            lit(name).alias("attribute"),
            col("valid_from").alias("changed_on"),
            col(f"old.{name}").cast("string").alias("old_value"),
            col(name).cast("string").alias("new_value"),
        )
        for name in tracked_columns
    ]
    return (
        versions.join(previous_versions, ["item_id", "version_number"])
        .select(
            "item_id", col("version_number").cast("int"), inline(array(*comparisons))
        )
        .filter(~col("old_value").eqNullSafe(col("new_value")))
    )


def assortment_changes(star: Star) -> DataFrame:
    """Return the items added, removed or relisted in each of a store's catalog exports.

    The item history does not end-date items that leave the catalog, so removals are reported here.
    """
    store = extract_store(col("ledger_key")).alias("store")
    snapshots = STAGE_SNAPSHOTS.apply(star.item_snapshots, store)
    snapshots = snapshots.select("store", "export_date", "item_id").dropna()
    day = col("export_date")
    store_window = Window.partitionBy("store").orderBy(day)
    item_window = Window.partitionBy("store", "item_id").orderBy(day)
    exports = (
        snapshots.select("store", day)
        .distinct()
        .withColumn("previous_export", lag(day).over(store_window))
        .withColumn("next_export", lead(day).over(store_window))
    )
    listings = snapshots.distinct().withColumns(
        {
            "previous_listing": lag(day).over(item_window),
            "next_listing": lead(day).over(item_window),
        }
    )
    addition_event = struct(
        day,
        col("previous_export").alias("previous_date"),
        when(col("previous_listing").isNull(), "added")
        .otherwise("returned")
        .alias("change"),
    )
    removal_event = struct(
        col("next_export").alias("export_date"),
        day.alias("previous_date"),
        lit("removed").alias("change"),
    )
    events = array(
        when(
            ~col("previous_listing").eqNullSafe(col("previous_export")), addition_event
        ),
        when(~col("next_listing").eqNullSafe(col("next_export")), removal_event),
    )
    return (
        lookup_join(listings, exports, ["store", "export_date"], keys_from=snapshots)
        .select("store", "item_id", inline(events))
        .dropna(subset="change")
        .select("store", "export_date", "item_id", "previous_date", "change")
    )


def month_end_price_lists(star: Star) -> DataFrame:
    """Return each item's effective version as of every month end in the calendar."""
    first_month = month_start(greatest("valid_from", lit(star.calendar.first_day)))
    exclusive_end_day = least("valid_to", date_add(lit(star.calendar.last_day), 1))
    last_month = add_months(month_start(exclusive_end_day), -1)
    months = sequence(first_month, last_month, expr("interval 1 month"))
    return (
        star.item_versions.filter(first_month <= last_month)
        .withColumn("month", explode(months))
        .select(
            last_day("month").alias("as_of"),
            "item_id",
            "item_history_key",
            *CATEGORY_COLUMNS,
            "supplier",
            "price",
            "cost",
            datediff(last_day("month"), "valid_from").alias("days_in_force"),
        )
    )


def vendor_spellings(star: Star) -> DataFrame:
    """Map vendor name variants (case, spacing, Unicode form) to the most frequent spelling."""
    vendor_name = col("vendor_name")
    spelling_counts = materialize(
        star.item_snapshots.groupBy(col("supplier").alias("vendor_name"))
        .agg(count("*").alias("snapshot_rows"))
        .filter(vendor_name.isNotNull())
        .select(
            vendor_name,
            normalize_name(vendor_name).alias("normal_name"),
            "snapshot_rows",
        )
    )
    preferred_names = (
        spelling_counts.groupBy("normal_name")
        .agg(
            min_by(vendor_name, struct(-col("snapshot_rows"), vendor_name)).alias(
                "preferred_name"
            ),
            count("*").alias("spellings"),
        )
        .filter(col("spellings") > 1)
        .drop("spellings")
    )
    variants = lookup_join(spelling_counts, preferred_names, ["normal_name"], "inner")
    return variants.select(surrogate_key(vendor_name).alias("vendor_key"), "*")
