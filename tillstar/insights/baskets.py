"""Market basket analysis. A basket is the set of items on an order's counted lines."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, get, lit, size

from tillstar.models.star import Star
from tillstar.operators.itemsets import find_frequent_itemsets
from tillstar.operators.joins import lookup_join
from tillstar.operators.ranking import top_per_group
from tillstar.scratch import Workspace

# Observed co-occurrence outweighs the popularity prior once an item is in this many baskets.
POPULARITY_WEIGHT = 20


def item_sets(star: Star, min_baskets: int = 20) -> DataFrame:
    """Return all itemsets of two or more items that occur in at least `min_baskets` baskets."""
    itemsets, total_baskets = _mine_frequent_itemsets(star.counted_lines, min_baskets)
    return itemsets.filter(size("items") > 1).select(
        col("items").alias("item_ids"),
        size("items").alias("set_size"),
        "basket_count",
        (col("basket_count") / total_baskets).alias("support"),
    )


def pair_affinity(star: Star, min_baskets: int = 5) -> DataFrame:
    """Compute confidence and lift for item pairs that occur in at least `min_baskets` baskets."""
    itemsets, total_baskets = _mine_frequent_itemsets(
        star.counted_lines, min_baskets, max_size=2
    )
    pairs = pair_stats = _select_item_pairs(itemsets)
    for side in "ab":
        item_counts = _select_single_items(itemsets).toDF(
            f"item_{side}", f"count_{side}"
        )
        pair_stats = lookup_join(
            pair_stats, item_counts, [f"item_{side}"], "inner", keys_from=pairs
        )
    pair_count, count_a, count_b = map(col, ("pair_count", "count_a", "count_b"))
    count_product = count_a.cast("double") * count_b
    return pair_stats.withColumns(
        {
            "confidence_a_b": pair_count / count_a,
            "confidence_b_a": pair_count / count_b,
            "lift": pair_count.cast("double") * total_baskets / count_product,
        }
    )


def suggestions(
    star: Star, before: date = date.max, count: int = 5, min_baskets: int = 5
) -> DataFrame:
    """Return the top `count` recommendations per item, trained on baskets earlier than `before`.

    Only items in at least `min_baskets` training baskets are eligible. The score estimates the
    probability that a basket with the item also contains the suggested item: the observed
    confidence, smoothed towards the suggested item's overall popularity. A single co-occurrence
    is insufficient evidence, so items with no frequent pairs fall back to the best sellers.
    """
    with Workspace(star.spark) as workspace:
        lines = workspace.save(
            star.counted_lines.select("order_id", "item_id", "date_key")
        )
        training_orders = (
            lines.filter(col("date_key") < before).select("order_id").distinct()
        )
        training_lines = lookup_join(lines, training_orders, ["order_id"], "left_semi")
        itemsets, total_baskets = _mine_frequent_itemsets(
            training_lines, min(2, min_baskets), max_size=2
        )

    item_counts = (
        _select_single_items(itemsets)
        .filter(col("basket_count") >= min_baskets)
        .toDF("item_id", "baskets")
    )
    suggested_counts = item_counts.toDF("suggested_item_id", "suggested_baskets")
    candidates = _pair_candidates(itemsets).unionByName(
        _popular_item_candidates(item_counts, count + 1)
    )
    candidate_stats = (
        candidates.filter(col("item_id") != col("suggested_item_id"))
        .groupBy("item_id", "suggested_item_id")
        .agg(F.max("together").alias("together"))
    )
    for counts in (suggested_counts, item_counts):
        candidate_stats = lookup_join(
            candidate_stats, counts, counts.columns[:1], "inner", keys_from=candidates
        )

    prior_count = POPULARITY_WEIGHT * col("suggested_baskets") / total_baskets
    score = (col("together") + prior_count) / (col("baskets") + POPULARITY_WEIGHT)
    sort_keys = [desc("score"), "suggested_item_id"]
    top_suggestions = top_per_group(
        candidate_stats.withColumn("score", score), ["item_id"], sort_keys, count
    )
    return top_suggestions.select("item_id", "position", "suggested_item_id", "score")


def _pair_candidates(itemsets: DataFrame) -> DataFrame:
    """Expand each item pair into two candidates, one in each direction."""
    pairs = _select_item_pairs(itemsets).toDF(
        "item_id", "suggested_item_id", "together"
    )
    return pairs.unionByName(pairs.toDF("suggested_item_id", "item_id", "together"))


def _popular_item_candidates(item_counts: DataFrame, count: int) -> DataFrame:
    """Return the `count` most popular items as candidates for every item."""
    top_item_ids = [
        row.item_id
        for row in item_counts.orderBy(desc("baskets"), "item_id").take(count)
    ]
    suggested_id = explode(lit(top_item_ids).cast("array<string>"))
    return item_counts.select(
        "item_id", suggested_id.alias("suggested_item_id"), lit(0).alias("together")
    )


def _mine_frequent_itemsets(
    lines: DataFrame, min_baskets: int, max_size: int | None = None
) -> tuple[DataFrame, int]:
    """Return the frequent itemsets and the total basket count for the given order lines."""
    basket_items = (
        lines.select("order_id", "item_id").toDF("basket", "item").dropna().distinct()
    )
    with Workspace(lines.sparkSession) as workspace:
        basket_items = workspace.save(basket_items)
        total_baskets = basket_items.select("basket").distinct().count()
        return (
            find_frequent_itemsets(basket_items, min_baskets, max_size),
            total_baskets,
        )


def _select_single_items(itemsets: DataFrame) -> DataFrame:
    return itemsets.filter(size("items") == 1).select(
        get("items", 0).alias("item"), "basket_count"
    )


def _select_item_pairs(itemsets: DataFrame) -> DataFrame:
    return itemsets.filter(size("items") == 2).select(
        get("items", 0).alias("item_a"),
        get("items", 1).alias("item_b"),
        col("basket_count").alias("pair_count"),
    )
