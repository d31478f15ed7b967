"""Query entry points that run the data mining and ML jobs on a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstar.insights import (
    baskets,
    categorize,
    forecast,
    lineage,
    segments,
    successors,
    voids,
)
from tillstar.models.star import Star

# Models train on data before this date; the rest is held out for evaluation.
HOLDOUT_START_DATE = date(2026, 10, 1)


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return itemsets of any size that appear in at least 20 orders."""
    return baskets.item_sets(Star.over(spark, data_dir))


def item_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence and lift for item pairs that appear in at least 5 orders."""
    return baskets.pair_affinity(Star.over(spark, data_dir))


def basket_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five recommended items for each item."""
    return baskets.suggestions(Star.over(spark, data_dir), HOLDOUT_START_DATE)


def recreated_item_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group items into products based on shared barcodes."""
    return lineage.product_lineage(Star.over(spark, data_dir))


def match_recreated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match discontinued items to their likely successors when no barcode links them."""
    return successors.likely_successors(Star.over(spark, data_dir))


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a four-week forecast of daily units per category against actual sales."""
    return forecast.backtest_demand(Star.over(spark, data_dir))


def category_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest categories for uncategorized and held-out items."""
    return categorize.suggest_categories(Star.over(spark, data_dir))


def void_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the void probability of each order in the holdout period."""
    return voids.score_void_risk(Star.over(spark, data_dir), HOLDOUT_START_DATE)


def item_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster items into six segments by sales profile."""
    return segments.segment_items(
        segments.build_sales_profiles(Star.over(spark, data_dir))
    )
