"""Incremental maintenance of the sales fact table.

It is the only table that grows with every sale, so it is loaded incrementally. Use one of two
strategies per warehouse: `extend_fact` loads by business date and never reprocesses a day, while
`merge_new_lines` upserts by load time and so picks up late-arriving and corrected lines.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tillstar.functions.conversions import to_day
from tillstar.functions.keys import surrogate_key
from tillstar.models.sales import DEFAULT_HIGH_WATER_MARK, with_catalog
from tillstar.models.star import PublishedStar, Star
from tillstar.operators.joins import (
    lookup_join,
    prefilter_by_keys,
    split_by_candidate_keys,
    split_candidate_duplicates,
)
from tillstar.operators.rows import max_row_per_key, union_all
from tillstar.operators.skew import estimate_size_bytes, is_small
from tillstar.scratch import Workspace, materialize
from tillstar.sinks.progress import unseen_rows
from tillstar.sinks.table import Partition, StoredTable
from tillstar.sinks.warehouse import (
    FACT_SALES,
    UNDATED_PARTITION,
    WHOLE_MONTH_PARTITION,
    Warehouse,
    format_month_partition,
)
from tillstar.sources.feeds import LINES

BACKFILL_DAYS = 60
COMPACTED_FILE_BYTES = 64 * 2**20

# The fact columns that a catalog correction can change, and the columns derived from them.
_RESTATED_COLUMNS = ("item_history_key", "vendor_key", "category_key", "extended_cost")
_MARGIN_COLUMNS = ("margin_amount", "margin_pct")


def get_latest_business_date(warehouse: Warehouse) -> date | None:
    """Return the fact table's latest business date, read from its latest non-empty month."""
    fact = warehouse.table(FACT_SALES)
    for month in reversed(fact.top_partitions()):
        if month != UNDATED_PARTITION and (
            latest_date := fact.scan((month,)).agg(F.max("date_key")).first()[0]
        ):
            return latest_date
    return None


def get_high_water_mark(warehouse: Warehouse) -> date:
    """Return the business date after which `extend_fact` loads lines."""
    return get_latest_business_date(warehouse) or DEFAULT_HIGH_WATER_MARK


def get_latest_lines(raw_lines: DataFrame) -> DataFrame:
    """Return the most recently loaded raw line per non-null id, breaking ties by greatest row."""
    lines_with_id = raw_lines.filter(col("item_selection_id").isNotNull())
    return max_row_per_key(lines_with_id, ["item_selection_id"], by=["loaded_at"])


def extend_fact(
    warehouse: Warehouse,
    star: Star,
    *,
    full_refresh: bool = False,
    losing: set[Partition] | None = None,
) -> None:
    """Load the lines dated after the high-water mark, replacing existing rows with the same key.

    Late-arriving lines are skipped, and existing rows keep their cost and void flag.
    `full_refresh` fixes both by rebuilding the table from all lines, as the first run does.

    A reopened order reuses existing keys, so matching rows are looked up regardless of age. A
    caller that has already located them can pass their partitions as `losing`.
    """
    fact = warehouse.writable(FACT_SALES)
    with Workspace(warehouse.spark) as work:
        if full_refresh or not fact.exists():
            by_month = not is_small(star.pos_order_lines)
            fact.overwrite(
                star.sales_of(star.pos_order_lines, work, by_month), settled=by_month
            )
            return
        new_lines = work.save(
            star.raw.rows(LINES, dated_after=get_high_water_mark(warehouse))
        )
        by_month = not is_small(new_lines)
        sales = star.sales_of_batch(new_lines, work, by_month)
        fact.delete_insert(sales, ["sales_key"], search=losing, settled=by_month)


def backfill_fact(warehouse: Warehouse, star: Star, days: int = BACKFILL_DAYS) -> None:
    """Rebuild the months that overlap a lookback window of `days` before the high-water mark.

    This picks up late-arriving lines and corrections, which are mostly recent. Superseded rows are
    not restored: an id with a line in those months is kept only on its latest business date, and
    its earlier rows are deleted, even from older months. Duplicates on that date are all kept.
    """
    fact = warehouse.writable(FACT_SALES)
    start_date = (get_high_water_mark(warehouse) - timedelta(days=days)).replace(day=1)
    business_date = to_day(col("export_date"))
    with Workspace(warehouse.spark) as work:
        lines = work.save(
            star.raw.rows(LINES, dated_after=start_date - timedelta(days=1))
        )
        multi_date_ids = lines.groupBy("item_selection_id").agg(
            F.min(business_date).alias("first_day"),
            F.max(business_date).alias("last_day"),
        )
        multi_date_ids = work.save(
            multi_date_ids.filter(col("first_day") < col("last_day"))
        )
        is_superseded = col("date_key") < col("last_day")
        sales = star.sales_of_batch(lines, work)
        sales = lookup_join(
            sales,
            multi_date_ids,
            ["item_selection_id"],
            "left_anti",
            where=is_superseded,
        )
        source_partitions = fact.partitions_of(
            lines.select(business_date.alias("date_key"))
        )
        backfill_months = _list_month_partitions_since(fact, start_date) | {
            (month,) for month, _ in source_partitions
        }

        keys = lines.select(surrogate_key(col("item_selection_id")).alias("sales_key"))
        other_months = {(month,) for month in fact.top_partitions()} - backfill_months
        matched_keys, matched_partitions = fact.locate(keys, work, other_months)
        retained_rows, passthrough_rows = fact.without(matched_keys, matched_partitions)
        fact.replace_partitions(
            fact.placed(sales).unionByName(retained_rows),
            backfill_months | matched_partitions,
            passthrough_rows,
        )


def merge_new_lines(warehouse: Warehouse, star: Star) -> None:
    """Upsert the lines loaded since the last merge, regardless of date, deduplicated by line id."""
    fact = warehouse.writable(FACT_SALES)
    with (
        unseen_rows(warehouse, "merged_lines", star.raw, LINES) as new_lines,
        Workspace(warehouse.spark) as work,
    ):
        lines = new_lines if fact.exists() else star.pos_order_lines
        key_columns = ["item_selection_id"]
        candidate_duplicates, unique_lines = split_candidate_duplicates(
            lines.dropna(subset=key_columns), key_columns, work
        )
        latest_lines = work.save(
            unique_lines.unionByName(get_latest_lines(candidate_duplicates))
        )
        by_month = not is_small(latest_lines)
        sales = star.sales_of_batch(latest_lines, work, by_month)
        fact.delete_insert(sales, ["sales_key"], settled=by_month)


def restate_fact(
    warehouse: Warehouse, corrected_items: DataFrame, only: Column | None = None
) -> DataFrame:
    """Restate the sales of `corrected_items` from the stored item history.

    `only` is an optional filter on the sales to restate. Only days with a changed value are
    rewritten. Returns the changed lines, with their keys, cost and margin before and after.
    """
    fact = warehouse.writable(FACT_SALES)
    item_ids = materialize(corrected_items.select("item_id").distinct())
    versions = PublishedStar(warehouse).item_versions.join(
        item_ids, "item_id", "left_semi"
    )

    def restate_rows(df: DataFrame) -> DataFrame:
        affected_rows = lookup_join(df, item_ids, ["item_id"], "left_semi", where=only)
        old_rows = affected_rows.withColumnsRenamed(
            {name: f"old_{name}" for name in _RESTATED_COLUMNS + _MARGIN_COLUMNS}
        )
        return with_catalog(old_rows, versions, keys_from=df)

    existing_rows = fact.scan()
    old_values = struct(*[col(f"old_{name}").alias(name) for name in _RESTATED_COLUMNS])
    comparison_columns = [
        column
        for name in (*_RESTATED_COLUMNS, "margin_amount")
        for column in (col(f"old_{name}"), col(name).alias(f"new_{name}"))
    ]
    eligible_rows = existing_rows if only is None else existing_rows.filter(only)
    changes = materialize(
        restate_rows(
            eligible_rows
            if is_small(item_ids)
            else prefilter_by_keys(eligible_rows, item_ids)
        )
        .filter(old_values != struct(*_RESTATED_COLUMNS))
        .select("item_selection_id", "date_key", "item_id", *comparison_columns)
    )
    changed_partitions = fact.partitions_of(changes)
    candidate_rows, passthrough_rows = split_by_candidate_keys(
        existing_rows.filter(fact.within(changed_partitions)),
        changes.select("item_id", "date_key"),
    )
    unaffected_rows = lookup_join(
        candidate_rows, item_ids, ["item_id"], "left_anti", where=only
    )
    fact.replace_partitions(
        union_all([unaffected_rows, restate_rows(candidate_rows)]),
        changed_partitions,
        passthrough_rows,
    )
    return changes


def compact_fact(warehouse: Warehouse) -> list[str]:
    """Compact each closed month's day partitions into one partition, and return those months.

    A month is closed once the fact table has a later one. Late-arriving lines for a compacted
    month are written to new day partitions, which the next compaction merges.
    """
    fact = warehouse.writable(FACT_SALES)
    open_month = format_month_partition(get_high_water_mark(warehouse))
    months = {
        (month,)
        for month, day in fact.partition_stamps()
        if month != UNDATED_PARTITION
        and month < open_month
        and day != WHOLE_MONTH_PARTITION
    }
    if months:
        month_dfs = map(fact.scan, sorted(months))
        coalesced_dfs = (
            df.coalesce(estimate_size_bytes(df) // COMPACTED_FILE_BYTES + 1)
            for df in month_dfs
        )
        compacted_rows = union_all(coalesced_dfs).withColumn(
            "day", lit(WHOLE_MONTH_PARTITION)
        )
        fact.replace_partitions(compacted_rows.limit(0), months, settled=compacted_rows)
    return sorted(month for (month,) in months)


def _list_month_partitions_since(fact: StoredTable, start_date: date) -> set[Partition]:
    months = set(fact.top_partitions()) - {UNDATED_PARTITION}
    return {(month,) for month in months if month >= format_month_partition(start_date)}
