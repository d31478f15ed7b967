"""Fuzzy matching of discontinued items to their replacements when no barcode links them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_intersect,
    asc,
    coalesce,
    col,
    create_map,
    desc,
    explode,
    greatest,
    lag,
    last,
    lead,
    lit,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tillstar.functions.keys import extract_store
from tillstar.functions.measures import coalesce_zero, ratio
from tillstar.functions.text import normalize_name, distinct_words
from tillstar.models.staging import STAGE_SNAPSHOTS
from tillstar.models.star import Star
from tillstar.operators.joins import lookup_join
from tillstar.operators.ranking import top_per_group
from tillstar.operators.rows import union_all
from tillstar.scratch import Workspace, materialize

# Weight of each similarity feature in the match score, and the minimum score to report a match.
MATCH_WEIGHTS = {
    "name_similarity": 0.55,
    "same_supplier": 0.25,
    "price_similarity": 0.2,
}
MIN_MATCH_SCORE = 0.75

# When many similarly named items share the same best candidate, a pass matches only one pair. After
# this many passes, every other pass matches such blocks in bulk, from the closest prices outwards.
PLAIN_PASSES = 3


def likely_successors(star: Star, exports_to_wait: int = 2) -> DataFrame:
    """Match discontinued items to the new items that most likely replaced them.

    A successor must first appear in the same store's catalog within `exports_to_wait` exports after
    the old item was last seen, with a name that differs by at most one word. Items already linked
    by barcode are excluded. Each item has at most one successor and one predecessor; `score`
    measures their similarity, up to 1. Each pass selects the mutual best matches, and matching
    repeats on the remaining items until no more pairs are found.
    """
    store = extract_store(col("ledger_key")).alias("store")
    snapshots = STAGE_SNAPSHOTS.apply(star.item_snapshots, store)
    unmatched = _find_unmatched_items(
        snapshots.dropna(subset=["item_id", "export_date"]), exports_to_wait
    )
    matches_by_pass = []
    with Workspace(star.spark) as work:
        while True:
            unmatched = work.save(unmatched)
            bulk_match = (
                len(matches_by_pass) >= PLAIN_PASSES and len(matches_by_pass) % 2 == 1
            )
            pairs = work.save(
                _score_and_filter_pairs(_find_candidate_pairs(unmatched, bulk_match))
            )
            matches_by_pass.append(materialize(_select_mutual_best_matches(pairs)))
            if not bulk_match and matches_by_pass[-1].isEmpty():
                return union_all(matches_by_pass)
            pair_members = explode(
                create_map(lit(False), "old_item_id", lit(True), "new_item_id")
            )
            matched_keys = matches_by_pass[-1].select(
                pair_members.alias("is_new", "item_id")
            )
            unmatched = unmatched.join(matched_keys, matched_keys.columns, "left_anti")


def _select_mutual_best_matches(pairs: DataFrame) -> DataFrame:
    order_by = [desc("score"), "replaced_on", "old_item_id", "new_item_id", "store"]
    pair_keys = ["old_item_id", "new_item_id"]
    best_per_old, best_per_new = (
        top_per_group(pairs, [key], order_by, 1) for key in pair_keys
    )
    return best_per_old.join(best_per_new, pair_keys, "left_semi").select(
        *pairs.columns
    )


def _score_and_filter_pairs(pairs: DataFrame) -> DataFrame:
    """Score candidate pairs and keep those that reach `MIN_MATCH_SCORE`."""
    old, new = col("old"), col("new")
    shared_word_count = size(array_intersect(old["words"], new["words"]))
    prices = F.abs(old["price"]), F.abs(new["price"])
    similarities = {
        "name_similarity": 2
        * shared_word_count
        / (size(old["words"]) + size(new["words"])),
        "same_supplier": coalesce(old["supplier"] == new["supplier"], lit(False)),
        "price_similarity": coalesce_zero(
            1 - ratio(F.abs(prices[0] - prices[1]), greatest(*prices))
        ),
    }
    score = sum(
        col(name).cast("double") * weight for name, weight in MATCH_WEIGHTS.items()
    )
    return (
        pairs.select(
            "store",
            "replaced_on",
            old["item_id"].alias("old_item_id"),
            new["item_id"].alias("new_item_id"),
            old["item_name"].alias("old_name"),
            new["item_name"].alias("new_name"),
            *[value.alias(name) for name, value in similarities.items()],
        )
        .withColumn("score", F.round(score, 4))
        .filter(col("score") >= MIN_MATCH_SCORE)
    )


def _find_unmatched_items(snapshots: DataFrame, exports_to_wait: int) -> DataFrame:
    """Return snapshots of items entering or leaving a store's catalog with no barcode match.

    Each has one row per candidate replacement date, in `replaced_on`.
    """
    day = col("export_date")
    is_new = col("is_new")
    state = struct(day, "export_ts", "item_name", "supplier", "price", "barcode")
    boundary_snapshots = materialize(
        snapshots.groupBy("store", "item_id")
        .agg(
            create_map(lit(True), F.min(state), lit(False), F.max(state)).alias("ends")
        )
        .select("store", "item_id", explode("ends").alias("is_new", "state"))
        .select("store", "item_id", is_new, "state.*")
    )
    barcodes = (
        boundary_snapshots.filter(col("barcode") != "")
        .groupBy("store", "barcode")
        .agg(
            F.min(when(~is_new, day)).alias("first_left"),
            F.max(when(is_new, day)).alias("last_entered"),
        )
    )
    has_barcode_match = when(is_new, col("first_left") < day).otherwise(
        col("last_entered") > day
    )
    unmatched = lookup_join(boundary_snapshots, barcodes, ["store", "barcode"]).filter(
        ~has_barcode_match.eqNullSafe(True)
    )

    store_window = Window.partitionBy("store").orderBy(day)
    next_dates = [
        lead(day, offset).over(store_window) for offset in range(1, exports_to_wait + 1)
    ]
    exports = (
        snapshots.select("store", day)
        .distinct()
        .withColumns(
            {"previous": lag(day).over(store_window), "following": array(*next_dates)}
        )
    )
    candidate_dates = when(is_new, array(day)).otherwise(array_compact("following"))
    return (
        lookup_join(
            unmatched, exports, ["store", "export_date"], keys_from=boundary_snapshots
        )
        .filter(~is_new | col("previous").isNotNull())
        .withColumn("replaced_on", explode(candidate_dates))
        .select(
            "store",
            "replaced_on",
            is_new,
            "item_id",
            "item_name",
            distinct_words(normalize_name(col("item_name"))).alias("words"),
            normalize_name(col("supplier")).alias("supplier"),
            "price",
        )
    )


def _find_candidate_pairs(unmatched: DataFrame, bulk_match: bool) -> DataFrame:
    """Pair `old` and `new` items by blocking on name and taking the nearest neighbours in price.

    Within a name block, price and supplier determine the score, so the best match is a price
    neighbour, either in the whole block or among items from the same supplier. This avoids a cross
    join within each block. With `bulk_match`, old and new items are sorted by price and treated as
    opening and closing brackets, and only items at the same nesting depth are paired.
    """
    item = struct("item_id", "item_name", "words", "supplier", "price")
    blocks = (
        unmatched.filter(size("words") > 0)
        .withColumn("signature", explode(_name_signatures(col("words"))))
        .withColumn("scope", explode(array(lit(None), "supplier")))
    )
    blocking_keys = ["store", "replaced_on", "signature", "scope"]
    is_new = col("is_new")
    partner = col("partner")
    if bulk_match:
        price_window = Window.partitionBy(*blocking_keys).orderBy("price", "item_id")
        depth = F.sum(when(is_new, -1).otherwise(1)).over(price_window) + is_new.cast(
            "int"
        )
        blocks = blocks.withColumn("depth", depth)
        blocking_keys = [*blocking_keys, "depth"]
    block_window = Window.partitionBy(*blocking_keys)

    def find_nearest(condition: Column) -> Column:
        windows = [
            block_window.orderBy(order("price"), order("item_id"))
            for order in (asc, desc)
        ]
        return array(
            *[last(when(condition, item), True).over(window) for window in windows]
        )

    return (
        blocks.withColumn(
            "partners",
            when(is_new, find_nearest(~is_new)).otherwise(find_nearest(is_new)),
        )
        .withColumn("partner", explode(array_compact("partners")))
        .select(
            "store",
            "replaced_on",
            when(is_new, partner).otherwise(item).alias("old"),
            when(is_new, item).otherwise(partner).alias("new"),
        )
    )


def _name_signatures(name_words: Column) -> Column:
    """Return hashes of the full word set and of each leave-one-out subset.

    Two names share a signature if they differ by at most one inserted, deleted or replaced word.
    """
    hashes = transform(name_words, lambda word: xxhash64(word))
    zero = lit(0).cast("long")
    removable_hashes = when(size(hashes) > 1, hashes).otherwise(array())
    return aggregate(
        hashes,
        zero,
        lambda acc, word_hash: acc.bitwiseXOR(word_hash),
        lambda name_hash: transform(
            array_append(removable_hashes, zero),
            lambda word_hash: name_hash.bitwiseXOR(word_hash),
        ),
    )
