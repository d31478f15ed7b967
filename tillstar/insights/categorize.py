"""Category prediction for uncategorized items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    ceil,
    col,
    concat,
    count,
    explode,
    flatten,
    floor,
    lit,
    log2,
    md5,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tillstar.functions.text import normalize_name, distinct_words
from tillstar.models.star import Star
from tillstar.operators.joins import lookup_join
from tillstar.scratch import materialize

# Higher values favor features specific to one category over features shared by many.
VOTE_EXPONENT = 3


def suggest_categories(star: Star) -> DataFrame:
    """Predict a `suggested_category` for every uncategorized item and for a held-out test set.

    An item's features are its name tokens, supplier and price band, individually and crossed.
    Each feature votes for the categories of the training items that have it, weighted by how
    specific it is to each category. `confidence` is the predicted category's share of the votes.
    Training is count-based, so the model is a table that grows with the vocabulary and is never
    collected to the driver.
    """
    is_holdout = substring(md5("item_id"), 1, 1).isin("0", "1", "2")
    role = when(col("category").isNull(), "unlabelled").when(is_holdout, "test")
    items = star.current_versions.select(
        "item_id",
        role.alias("role"),
        "category",
        "price",
        distinct_words(normalize_name(col("item_name"))).alias("words"),
        normalize_name(col("supplier")).alias("supplier"),
    )
    features = materialize(
        items.select(
            "item_id", "role", "category", explode(_hashed_features()).alias("clue")
        )
    )
    votes = materialize(_compute_feature_votes(features.filter(col("role").isNull())))
    item_cols = ["item_id", "role", "category"]
    return (
        lookup_join(features.filter(col("role").isNotNull()), votes, ["clue"], "inner")
        .groupBy(*item_cols, "suggested_category")
        .agg(F.sum("votes").alias("votes"))
        .groupBy(*item_cols)
        .agg(
            F.max(struct("votes", "suggested_category")).alias("winner"),
            (F.max("votes") / F.sum("votes")).alias("confidence"),
        )
        .select(*item_cols, "winner.suggested_category", "confidence")
    )


def _hashed_features() -> Column:
    """Return an item's hashed features. The first is constant, so every item gets a prediction."""
    supplier = concat(lit("supplier "), "supplier")
    price_band = concat(lit("band "), floor(log2("price")))
    contexts = [lit("any"), supplier, price_band]
    return array_distinct(
        flatten(
            transform(
                array_prepend("words", ""),
                lambda word: array(*[xxhash64(word, context) for context in contexts]),
            )
        )
    )


def _compute_feature_votes(training_features: DataFrame) -> DataFrame:
    """Compute votes per feature and category, as integers so sums do not depend on row order."""
    category_counts = training_features.groupBy(
        "clue", col("category").alias("suggested_category")
    ).count()
    feature_totals = training_features.groupBy("clue").agg(count("*").alias("total"))
    category_share = col("count") / (col("total") + 1)
    votes = ceil(F.pow(category_share, VOTE_EXPONENT) * 1e9)
    feature_stats = lookup_join(
        category_counts, feature_totals, ["clue"], "inner", keys_from=training_features
    )
    return feature_stats.select("clue", "suggested_category", votes.alias("votes"))
