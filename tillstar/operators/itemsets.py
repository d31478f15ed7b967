"""Frequent itemset mining with exact support counts.

Itemsets grow one item at a time, and only within a basket that contains two frequent itemsets with
the same prefix (the AprioriTid algorithm of Agrawal and Srikant, 1994). Infrequent items, pairs and
itemsets are therefore never combined, and no basket is ever collected into one row or one task.

Bulk baskets, such as a house account that stays open all year, would still generate a quadratic
number of pairs. But a frequent itemset occurs in `min_count` baskets, and only the smallest needs
to generate it. So the `min_count - 1` largest bulk baskets of each itemset are *inactive*: they
generate no candidates from it, and are checked afterwards against the other baskets' candidates.
Each bulk basket's remaining self-join is split into blocks across tasks, however many bulk baskets
there are.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    concat,
    count,
    create_map,
    desc,
    element_at,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tillstar.operators.bloom import possibly_in
from tillstar.operators.joins import lookup_join
from tillstar.operators.ranking import top_per_group
from tillstar.operators.rows import union_all
from tillstar.scratch import Workspace, materialize
from tillstar.session import get_task_count

# These only affect how the work is distributed, never which itemsets are found.
BULK_SIZE = 50
BLOCK_ITEMS = 256


def find_frequent_itemsets(
    basket_items: DataFrame, min_count: int, max_size: int | None = None
) -> DataFrame:
    """Return itemsets in at least `min_count` baskets, as sorted `items` with a `basket_count`.

    `basket_items` has one row per `basket` and `item`, both non-null. It is read several times, so
    it should be materialized. The result includes single-item itemsets.
    """
    levels = []
    with Workspace(basket_items.sparkSession) as work:
        basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("bulk_size"))
        bulk_baskets = work.save(basket_sizes.filter(col("bulk_size") > BULK_SIZE))
        items_with_size = lookup_join(basket_items, bulk_baskets, ["basket"])
        occurrences = items_with_size.select(
            "basket", "bulk_size", array("item").alias("items")
        )
        while True:
            support_counts = occurrences.groupBy("items").agg(
                count("*").alias("basket_count")
            )
            frequent = materialize(
                support_counts.filter(col("basket_count") >= min_count)
            )
            levels.append(frequent)
            # An itemset of size n + 1 has n + 1 subsets of size n, and all must be frequent.
            if len(levels) == max_size or frequent.count() <= len(levels):
                return union_all(levels)
            frequent_occurrences = work.save(
                lookup_join(
                    occurrences, frequent.select("items"), ["items"], "left_semi"
                )
            )
            pairs = levels[1].select("items") if len(levels) > 1 else None
            occurrences = _extend_itemsets(frequent_occurrences, pairs, min_count, work)


def _extend_itemsets(
    occurrences: DataFrame, pairs: DataFrame | None, min_count: int, work: Workspace
) -> DataFrame:
    """Return all occurrences of candidate itemsets one item larger than the input itemsets."""
    bulk_occurrences = occurrences.filter(col("bulk_size").isNotNull())
    largest_baskets = top_per_group(
        bulk_occurrences, ["items"], [desc("bulk_size"), "basket"], min_count - 1
    )
    inactive = work.save(largest_baskets.drop("position"))
    active = lookup_join(
        occurrences, inactive.drop("bulk_size"), ["basket", "items"], "left_anti"
    )
    candidates = work.save(_extend(active, pairs))
    return candidates.unionByName(
        work.save(_match_inactive_baskets(candidates, inactive, bulk_occurrences))
    )


def _extend(proposers: DataFrame, pairs: DataFrame | None) -> DataFrame:
    """Self-join itemsets on basket and prefix, pruning their last two items by frequent `pairs`."""
    prefix = F.slice("items", 1, size("items") - 1).alias("stem")
    last_item = element_at("items", -1)
    num_blocks = coalesce(ceil(col("bulk_size") / BLOCK_ITEMS), lit(1))
    block_id = pmod(xxhash64(last_item), num_blocks).alias("block")
    all_block_ids = explode(sequence(lit(0), num_blocks - 1)).alias("block")
    join_keys = ["basket", "stem", "block"]
    num_tasks = get_task_count(proposers.sparkSession)
    left = proposers.select(
        "basket", "bulk_size", prefix, last_item.alias("last"), block_id
    )
    right = proposers.select("basket", prefix, last_item.alias("next"), all_block_ids)
    is_ascending = col("last") < col("next")
    joined = (
        left.repartition(num_tasks, *join_keys)
        .join(right, join_keys)
        .filter(is_ascending)
    )
    suffix = array("last", "next")
    if pairs is not None:
        joined = possibly_in(joined, suffix, pairs)
    return joined.select("basket", "bulk_size", concat("stem", suffix).alias("items"))


def _match_inactive_baskets(
    candidates: DataFrame, inactive: DataFrame, bulk_occurrences: DataFrame
) -> DataFrame:
    """Find occurrences of candidates in baskets that are inactive for either parent itemset."""
    parents = [array_remove("items", element_at("items", index)) for index in (-1, -2)]
    parent_pairs = explode(create_map(*parents, *reversed(parents))).alias(
        "half", "other_half"
    )
    probes = candidates.select("items").distinct().select("items", parent_pairs)
    probes = lookup_join(
        probes, inactive.withColumnRenamed("items", "half"), ["half"], "inner"
    )
    other_parents = bulk_occurrences.select("basket", col("items").alias("other_half"))
    matched = probes.join(other_parents, other_parents.columns, "left_semi")
    return matched.select("basket", "bulk_size", "items").distinct()
