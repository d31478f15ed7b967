"""Ingestion audits that detect duplicate, missing and late loads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lead,
    lit,
    max_by,
    regexp_replace,
    when,
)

from tillstar.functions.conversions import to_day, to_money
from tillstar.functions.keys import extract_store
from tillstar.functions.measures import money_sum, money_sum_or_zero, coalesce_zero
from tillstar.models.sales import DEFAULT_HIGH_WATER_MARK
from tillstar.models.staging import STAGE_LINES
from tillstar.operators.joins import lookup_join
from tillstar.operators.rows import union_all
from tillstar.sources.feeds import CATALOG, DAILY_FEEDS, FEEDS, LINES, ORDERS
from tillstar.sources.raw import RawTables

_CONTROL_AMOUNT_COLUMNS = {
    CATALOG.table: "price",
    ORDERS.table: "total",
    LINES.table: "net_price",
}
_DAILY_PATH_PATTERN = r"\A[^/]*/(\d{4})(\d\d)(\d\d)/[^/]*\z"


def compute_file_control_totals(raw: RawTables) -> DataFrame:
    """Return the row count, distinct ID count and total amount of each file in the raw tables."""
    rows = union_all(
        raw.rows(feed).select(
            lit(feed.table).alias("source_type"),
            "ledger_key",
            col(feed.id_column).alias("record_id"),
            to_money(col(_CONTROL_AMOUNT_COLUMNS[feed.table])).alias("amount"),
        )
        for feed in FEEDS
    )
    return rows.groupBy("source_type", "ledger_key").agg(
        count("*").alias("row_count"),
        count_distinct("record_id").alias("id_count"),
        money_sum("amount").alias("amount"),
    )


def reconcile_ledger(raw: RawTables) -> DataFrame:
    """Compare each file's ledger and raw row counts; mark it ok, surplus, short or unrecorded."""
    file_keys = ["source_type", "ledger_key"]
    rows = union_all(
        raw.rows(feed).select(
            lit(feed.table).alias("source_type"), "ledger_key", "loaded_at"
        )
        for feed in FEEDS
    )
    raw_counts = (
        rows.groupBy(*file_keys, "loaded_at")
        .count()
        .groupBy(*file_keys)
        .agg(
            F.sum("count").alias("raw_rows"),
            count("*").alias("load_count"),
            max_by("count", "loaded_at").alias("latest_rows"),
        )
    )
    ledger_counts = raw.ledger().select(
        *file_keys, col("row_count").cast("long").alias("ledger_rows")
    )
    status = (
        when(col("ledger_rows").isNull(), "unrecorded")
        .when(col("raw_rows") > col("ledger_rows"), "surplus")
        .when(col("raw_rows") < col("ledger_rows"), "short")
        .otherwise("ok")
    )
    return (
        ledger_counts.join(raw_counts, file_keys, "full")
        .fillna(0, ["raw_rows", "load_count", "latest_rows"])
        .withColumn("status", status)
    )


def get_daily_deliveries(ledger: DataFrame) -> DataFrame:
    """Return the ledger's header and line files, with `store` and `day` parsed from the path."""
    ledger_key = col("ledger_key")
    is_daily_file = col("source_type").isin(
        [feed.table for feed in DAILY_FEEDS]
    ) & ledger_key.rlike(_DAILY_PATH_PATTERN)
    day = to_day(regexp_replace(ledger_key, _DAILY_PATH_PATTERN, "$1-$2-$3"))
    deliveries = ledger.filter(is_daily_file).withColumns(
        {"store": extract_store(ledger_key), "day": day}
    )
    return deliveries.dropna(subset="day")


def find_missing_days(ledger: DataFrame) -> DataFrame:
    """Return the date ranges for which a store's header or line file was never loaded.

    Both files are expected daily from the store's first day through the latest day of any store.
    Ranges are derived from gaps between deliveries, which avoids generating every expected date.
    """
    deliveries = (
        get_daily_deliveries(ledger).select("store", "source_type", "day").distinct()
    )
    source_types = explode(lit([feed.table for feed in DAILY_FEEDS]))
    start_sentinels = (
        deliveries.groupBy("store")
        .agg(date_sub(F.min("day"), 1).alias("day"))
        .withColumn("source_type", source_types)
    )
    exclusive_end_day = deliveries.agg(date_add(F.max("day"), 1)).scalar()
    delivery_window = Window.partitionBy("store", "source_type").orderBy("day")
    return (
        deliveries.unionByName(start_sentinels)
        .withColumn("next_day", lead("day").over(delivery_window))
        .select(
            "store",
            "source_type",
            date_add("day", 1).alias("first_day"),
            date_sub(coalesce("next_day", exclusive_end_day), 1).alias("last_day"),
        )
        .withColumn("day_count", (datediff("last_day", "first_day") + 1).cast("long"))
        .filter(col("day_count") > 0)
    )


def compute_freshness(ledger: DataFrame) -> DataFrame:
    """Return the lag and late file count for each store and daily feed.

    Lag is measured against the latest day of any store. A file is late if it was last loaded
    more than one calendar day after its business date.
    """
    deliveries = get_daily_deliveries(ledger)
    delay_days = datediff(col("ingested_at").cast("date"), "day")
    global_latest_day = deliveries.agg(F.max("day")).scalar()
    return (
        deliveries.groupBy("store", "source_type")
        .agg(
            count("*").alias("file_count"),
            count_if(delay_days > 1).alias("late_files"),
            F.max(delay_days).alias("longest_delay"),
            F.max("day").alias("last_day"),
        )
        .withColumn("days_behind", datediff(global_latest_day, "last_day"))
    )


def diff_reexports(raw_lines: DataFrame) -> DataFrame:
    """Compare the first and last load of each line file that was loaded more than once.

    A corrected line counts as one dropped and one added. A file with no differences is a
    duplicate load, which only double-counts its revenue.
    """
    first_load = col("first_load")
    last_load = col("last_load")
    reloaded_files = (
        raw_lines.groupBy("ledger_key")
        .agg(
            F.min("loaded_at").alias("first_load"),
            F.max("loaded_at").alias("last_load"),
        )
        .filter(first_load < last_load)
    )
    sign = when(col("loaded_at") == first_load, -1).when(
        col("loaded_at") == last_load, 1
    )
    reloaded_lines = lookup_join(raw_lines, reloaded_files, ["ledger_key"], "inner")
    count_delta = col("gain")
    return (
        STAGE_LINES.apply(reloaded_lines, *reloaded_files.columns, sign.alias("sign"))
        .groupBy(*reloaded_files.columns, *STAGE_LINES.columns)
        .agg(F.sum("sign").alias("gain"))
        .groupBy(*reloaded_files.columns)
        .agg(
            F.sum(greatest(count_delta, lit(0))).alias("lines_added"),
            F.sum(greatest(-count_delta, lit(0))).alias("lines_dropped"),
            money_sum_or_zero(count_delta * col("net_price")).alias("net_change"),
        )
    )


def summarize_late_lines(raw_lines: DataFrame) -> DataFrame:
    """Summarize, per load, the late-arriving lines and revenue a strict high-water mark would skip.

    `unseen_late_lines` counts the lines that would actually be lost; the other late lines
    duplicate an ID from an earlier load.
    """
    lines = STAGE_LINES.apply(raw_lines, "loaded_at")
    line_id = col("item_selection_id")
    day = col("export_date")
    first_load = F.min("loaded_at").over(Window.partitionBy(line_id))
    daily_totals = (
        lines.groupBy(line_id, "loaded_at", day)
        .agg(count("*").alias("lines"), F.sum("net_price").alias("net"))
        .withColumn("is_unseen", line_id.isNotNull() & (col("loaded_at") == first_load))
        .groupBy("loaded_at", day, "is_unseen")
        .agg(F.sum("lines").alias("lines"), F.sum("net").alias("net"))
    )
    # The unpartitioned window is safe: it has one row per load, regardless of data volume.
    prior_loads_window = Window.orderBy("loaded_at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    high_water_mark = coalesce(
        F.max(F.max(day)).over(prior_loads_window), lit(DEFAULT_HIGH_WATER_MARK)
    )
    high_water_marks = lines.groupBy("loaded_at").agg(
        high_water_mark.alias("high_water_mark")
    )

    is_late = day <= col("high_water_mark")
    line_count = col("lines")
    return (
        daily_totals.join(high_water_marks, "loaded_at")
        .groupBy("loaded_at", "high_water_mark")
        .agg(
            F.sum(line_count).alias("line_count"),
            coalesce_zero(F.sum(when(day.isNull(), line_count))).alias("undated_lines"),
            coalesce_zero(F.sum(when(is_late, line_count))).alias("late_lines"),
            money_sum_or_zero(when(is_late, col("net"))).alias("late_net"),
            coalesce_zero(F.sum(when(is_late & col("is_unseen"), line_count))).alias(
                "unseen_late_lines"
            ),
            datediff("high_water_mark", F.min(when(is_late, day))).alias(
                "max_days_behind"
            ),
        )
    )
