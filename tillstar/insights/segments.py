"""Grouping items by how they sell."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count_if, lit, log, stddev_pop

from tillstar.functions.dates import is_weekend
from tillstar.functions.measures import ratio
from tillstar.models.star import Star
from tillstar.scratch import materialize
from tillstar.session import concurrently

FEATURES = ("log_units", "log_price", "discounted_share", "weekend_share")
ITEMS_PER_PARTITION = 250_000
RESTARTS = 4


def build_sales_profiles(star: Star, min_lines: int = 10) -> DataFrame:
    """Volume, price level, discounting and weekend demand of the items with enough sales."""
    lines = F.count("*")
    return (
        star.counted_lines.dropna(subset=["item_id", "date_key"])
        .filter((col("qty") > 0) & (col("gross_price") > 0))
        .groupBy("item_id")
        .agg(
            log(F.sum("qty")).alias("log_units"),
            log(ratio(F.sum("gross_price"), F.sum("qty"))).alias("log_price"),
            (count_if(col("discount") > 0) / lines).alias("discounted_share"),
            (count_if(is_weekend("date_key")) / lines).alias("weekend_share"),
            lines.alias("lines"),
        )
        .filter(col("lines") >= min_lines)
        .drop("lines")
    )


def segment_items(profiles: DataFrame, segments: int = 6) -> DataFrame:
    """The profiles with a `segment`, by k-means on the standardized features.

    The best of a few starts is kept. Segments are numbered by falling volume.
    """
    profiles = materialize(profiles)
    count = profiles.count()
    if count == 0:
        return profiles.withColumn("segment", lit(0))
    # K-means draws its starting points partition by partition, so the layout must follow from the
    # items alone for the same items to give the same segments on any cluster.
    points = (
        profiles.repartition(math.ceil(count / ITEMS_PER_PARTITION), "item_id")
        .sortWithinPartitions("item_id")
        .withColumn("features", _standardize_features(profiles))
    )
    models = concurrently(
        profiles.sparkSession,
        lambda seed: KMeans(k=segments, seed=seed, tol=0.01).fit(points),
        range(RESTARTS),
    )
    best = min(models, key=lambda model: round(model.summary.trainingCost / count, 6))
    centres = [tuple(centre) for centre in best.clusterCenters()]
    numbers = lit([sorted(centres, reverse=True).index(centre) for centre in centres])
    segment = numbers[col("prediction")]
    return best.transform(points).select(*profiles.columns, segment.alias("segment"))


def _standardize_features(profiles: DataFrame) -> Column:
    """The features as a vector with mean 0 and variance 1; a constant feature is 0."""
    # Rounded, because the last digits of a distributed sum depend on the order of its terms.
    moments = [
        array(F.round(avg(name), 9), F.round(stddev_pop(name), 9)) for name in FEATURES
    ]
    scores = [
        (col(name) - mean) / deviation if deviation else lit(0.0)
        for name, (mean, deviation) in zip(FEATURES, profiles.agg(*moments).first())
    ]
    return array_to_vector(array(*scores))
