"""The sales fact table and its daily summary."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from tillstar import schemas
from tillstar.functions.keys import surrogate_key
from tillstar.functions.measures import money_sum, rounded_ratio
from tillstar.models.dimensions import CATEGORY_COLUMNS
from tillstar.operators.joins import (
    as_of_join,
    as_of_join_by_month,
    lookup_join,
    split_by_candidate_keys,
    is_valid_at,
    with_salt,
)
from tillstar.operators.skew import is_small
from tillstar.scratch import Workspace, materialize

SUMMARY_GRAIN = ("date_key", *CATEGORY_COLUMNS)

# High-water mark used when the fact table has no dated rows yet.
DEFAULT_HIGH_WATER_MARK = date(1900, 1, 1)

# Maps each summary amount to the fact column that it sums.
AMOUNT_COLUMNS = {
    "gross_revenue": "gross_price",
    "total_discount": "discount",
    "net_revenue": "net_price",
    "total_margin": "margin_amount",
}

# Up to this many units, no price can make a line's cost or margin overflow.
_MAX_SAFE_UNITS = 10**7


def with_order_voids(
    lines: DataFrame, orders: DataFrame, work: Workspace | None = None
) -> DataFrame:
    """Mark each line as voided if either the line or its order is voided.

    An order is voided if any of its headers is, and duplicate headers never fan out a line.
    A non-voided line with a missing header gets a null flag because its status is not yet known.

    If a workspace is given, orders with a voided or unknown status are eagerly materialized there,
    and only their lines are shuffled. This is worthwhile when all lines will be read in full.
    """
    flag = col("order_is_voided")
    order_flags = orders.groupBy("order_id").agg(
        F.max("is_voided").alias("order_is_voided")
    )
    if work is None or is_small(order_flags) or is_small(lines):
        flagged = lookup_join(lines, order_flags, ["order_id"])
    else:
        order_statuses = (
            lines.select("order_id").distinct().join(order_flags, "order_id", "left")
        )
        voided_or_unknown = work.save(order_statuses.filter(flag | flag.isNull()))
        candidates, remaining = split_by_candidate_keys(
            lines, voided_or_unknown.select("order_id")
        )
        is_voided_or_unknown = col("_listed").isNotNull() | col("order_id").isNull()
        flagged = (
            lookup_join(
                candidates,
                voided_or_unknown.withColumn("_listed", lit(True)),
                ["order_id"],
            )
            .withColumn("order_is_voided", is_voided_or_unknown & flag)
            .drop("_listed")
            .unionByName(remaining.withColumn("order_is_voided", lit(False)))
        )
    return flagged.withColumn("is_voided", col("is_voided") | flag).drop(
        "order_is_voided"
    )


def with_catalog(
    lines: DataFrame, versions: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    """Enrich each line with the item version effective on its `date_key`.

    Adds the three dimension keys, the category labels, cost and margin; all are null for a line
    without a version. Keys are computed once per version, so the lines are joined only once.
    """
    enriched = as_of_join(
        lines,
        _select_version_attributes(versions),
        ["item_id"],
        "date_key",
        keys_from=keys_from,
    )
    return _with_margins(enriched)


def _with_catalog_by_month(
    lines: DataFrame, versions: DataFrame, keys_from: DataFrame, work: Workspace | None
) -> DataFrame:
    """Like `with_catalog`, but with single-month partitions. Avoids shuffling the hex keys."""
    key = col("item_history_key")
    derived_key = surrogate_key(col("item_id"), col("valid_from"))
    is_derivable = col("_has_usual_key")
    compact = versions.withColumn("_has_usual_key", key.eqNullSafe(derived_key))
    compact = compact.withColumn("item_history_key", when(~is_derivable, key))
    if work is not None:
        compact = work.save(compact.drop("item_name", "price"))

    def restore_keys(df: DataFrame, extra_columns: Sequence[str]) -> DataFrame:
        keyed = df.withColumn(
            "item_history_key", when(is_derivable, derived_key).otherwise(key)
        )
        return _select_version_attributes(keyed, *extra_columns)

    enriched = as_of_join_by_month(
        lines, compact, ["item_id"], "date_key", keys_from=keys_from, widen=restore_keys
    )
    return _with_margins(enriched)


def summed_sales(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Return pre-aggregated sales for additive queries, with each row's line count in `lines`.

    Rows have `item_id`, `date_key`, dimension keys, category labels, and total units and amounts.
    Unless the versions can be broadcast, lines are aggregated by item, day and quantity before the
    join. This shuffles less data and reduces even the hottest item to a few rows per day.
    """
    if is_small(versions):
        return with_catalog(lines, versions).withColumn("lines", lit(1))

    # Group by a placeholder price so that margins within a group are all null or all non-null.
    net = col("net_price")
    line_count = col("lines")
    placeholder = when(
        col("qty").between(-_MAX_SAFE_UNITS, _MAX_SAFE_UNITS), net - net
    ).otherwise(net)
    aggregated = lines.groupBy(
        "item_id", "date_key", "qty", placeholder.alias("net_price")
    ).agg(
        count("*").alias("lines"),
        F.sum(net).alias("net_total"),
        *[F.sum(amount).alias(amount) for amount in ("gross_price", "discount")],
    )
    attributes = _select_version_attributes(versions).withColumnRenamed(
        "item_id", "version_of"
    )
    join_condition = (col("item_id") == col("version_of")) & is_valid_at("date_key")
    cost = col("extended_cost") * line_count
    totals = {
        "qty": col("qty") * line_count,
        "net_price": col("net_total"),
        "extended_cost": cost,
        "margin_amount": when(
            col("margin_amount").isNotNull(), col("net_total") - cost
        ),
    }
    enriched = _with_margins(aggregated.join(attributes, join_condition, "left"))
    return enriched.withColumns(totals).drop("version_of", "net_total", "margin_pct")


def _select_version_attributes(versions: DataFrame, *extra_columns: str) -> DataFrame:
    group, category = map(col, CATEGORY_COLUMNS)
    has_labels = group.isNotNull() & category.isNotNull()
    return versions.select(
        *extra_columns,
        "item_id",
        "valid_from",
        "valid_to",
        "cost",
        "item_history_key",
        surrogate_key(col("supplier")).alias("vendor_key"),
        surrogate_key(group, category).alias("category_key"),
        *[when(has_labels, col(label)).alias(label) for label in CATEGORY_COLUMNS],
    )


def _with_margins(lines: DataFrame) -> DataFrame:
    net = col("net_price")
    cost = col("cost") * col("qty")
    return (
        lines.withColumn("extended_cost", cost.try_cast(schemas.LINE_MONEY))
        .withColumn(
            "margin_amount", (net - col("extended_cost")).try_cast(schemas.LINE_MONEY)
        )
        .withColumn("margin_pct", rounded_ratio(col("margin_amount"), net))
        .drop("valid_from", "valid_to", "cost")
    )


def derive_sales(
    lines: DataFrame,
    orders: DataFrame,
    versions: DataFrame,
    work: Workspace | None = None,
    by_month: bool = False,
) -> DataFrame:
    """Build one sales row per staged line by adding the fact columns and category labels.

    Jobs that write the result should pass a workspace; see `with_order_voids`. With `by_month`,
    each partition holds sales from a single month and can be written without another shuffle.
    """
    flagged = with_order_voids(
        lines if work is None else with_salt(lines), orders, work
    )
    dated, unflagged = (
        df.withColumnRenamed("export_date", "date_key") for df in (flagged, lines)
    )
    enrich = partial(_with_catalog_by_month, work=work) if by_month else with_catalog
    enriched = enrich(dated, versions, keys_from=unflagged).drop("_salt")
    return enriched.withColumn("sales_key", surrogate_key(col("item_selection_id")))


def select_fact_columns(sales: DataFrame) -> DataFrame:
    """Select only the columns in the fact table's schema."""
    return sales.select(*schemas.FACT_SALES.names)


def with_category_labels(
    fact: DataFrame, categories: DataFrame, versions: DataFrame
) -> DataFrame:
    """Add the group and category that each stored fact row's `category_key` was derived from.

    A lookup in the small category dimension is normally enough. Labels that contain `|` can cause
    key collisions, and only then are the item versions joined to resolve them.
    """
    labels = struct(*CATEGORY_COLUMNS)
    labels_by_key = (
        categories.dropna(subset="category_group")
        .groupBy("category_key")
        .agg(F.min(labels).alias("_labels"), count("*").alias("_spellings"))
    )
    if not is_small(labels_by_key):
        # Until it is materialized, a derived dimension inherits the size estimate of its source.
        labels_by_key = materialize(labels_by_key)
    labelled = lookup_join(fact, labels_by_key.drop("_spellings"), ["category_key"])
    if not labels_by_key.filter(col("_spellings") > 1).isEmpty():
        labels_by_version = versions.select(
            "item_history_key",
            surrogate_key(*map(col, CATEGORY_COLUMNS)).alias("category_key"),
            labels.alias("_own_labels"),
        )
        labelled = lookup_join(
            labelled,
            labels_by_version,
            ["item_history_key", "category_key"],
            keys_from=fact,
        ).withColumn("_labels", coalesce("_own_labels", "_labels"))
    return labelled.select(*fact.columns, "_labels.*")


def filter_non_voided(sales: DataFrame) -> DataFrame:
    """Keep the lines that count as revenue, dropping those where `is_voided` is true or null."""
    return sales.filter(~col("is_voided"))


def sales_aggregates(*names: str, summed: bool = False) -> list[Column]:
    """Return aggregate expressions for the named summary measures, or for all by default.

    Set `summed` when the input comes from `summed_sales` rather than individual fact rows.
    """
    measures = {
        "line_item_count": F.sum("lines") if summed else count("*"),
        "units_sold": F.sum("qty"),
        **{name: money_sum(source) for name, source in AMOUNT_COLUMNS.items()},
        "blended_margin_pct": rounded_ratio(F.sum("margin_amount"), F.sum("net_price")),
    }
    return [measures[name].alias(name) for name in names or measures]


def build_daily_summary(sales: DataFrame) -> DataFrame:
    """Aggregate revenue and margin of non-voided, labelled sales by day and category.

    The blended margin is the ratio of the sums, so each line is weighted by its net revenue.
    """
    return filter_non_voided(sales).groupBy(*SUMMARY_GRAIN).agg(*sales_aggregates())


def build_summary_from_sums(summed: DataFrame) -> DataFrame:
    """Like `build_daily_summary`, but from the `summed_sales` of non-voided lines."""
    return summed.groupBy(*SUMMARY_GRAIN).agg(*sales_aggregates(summed=True))


def combine_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial summaries by day and category. They must cover disjoint sets of lines."""
    return summaries.groupBy(*SUMMARY_GRAIN).agg(
        *[F.sum(name).alias(name) for name in ("line_item_count", "units_sold")],
        *[money_sum(name).alias(name) for name in AMOUNT_COLUMNS],
        rounded_ratio(F.sum("total_margin"), F.sum("net_revenue")).alias(
            "blended_margin_pct"
        ),
    )
