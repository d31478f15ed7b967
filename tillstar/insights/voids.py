"""Void risk scoring for orders."""

import math
from collections import defaultdict
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    floor,
    greatest,
    hour,
    least,
    lit,
    log2,
    map_from_arrays,
    try_element_at,
    when,
)

from tillstar.functions.measures import coalesce_zero, ratio
from tillstar.models.star import Star

# Smoothing prior: a bin's observed void rate outweighs the base rate once it has this many orders.
PRIOR_ORDERS = 100

_UNKNOWN = -1


def score_void_risk(star: Star, first_scored_day: date | None = None) -> DataFrame:
    """Predict void probability for orders from `first_scored_day` on, training on earlier orders.

    By default the latest business day is scored.

    The model is a scorecard: each feature is binned, and each bin adds its weight of evidence to
    the log-odds. Training is a single count aggregation, so it is deterministic, and a high score
    can be attributed to individual features.
    """
    if first_scored_day is None:
        first_scored_day = star.stage_orders.agg(F.max("export_date")).first()[0]
    features = _binned_features()
    orders = (
        star.stage_orders.dropna(subset=["order_id", "export_date", "is_voided"])
        .groupBy("order_id")
        .agg(
            F.min("export_date").alias("order_date"),
            F.max("is_voided").alias("is_voided"),
            *[F.max(bin_expr).alias(name) for name, bin_expr in features.items()],
        )
    )
    in_scoring_period = col("order_date") >= first_scored_day
    log_odds = _fit_scorecard(orders.filter(~in_scoring_period), list(features))
    return orders.filter(in_scoring_period).select(
        "order_id",
        "order_date",
        "is_voided",
        (1 / (1 + exp(-log_odds))).alias("void_score"),
    )


def _binned_features() -> dict[str, Column]:
    total = col("order_total")
    discount = col("discount_amount")
    return {
        "hour": _to_bin(hour("opened_at"), 23),
        "guests": _to_bin(col("guest_count"), 4),
        "size": _to_bin(log2(F.abs(total) + 1), 9),
        "discount": _to_bin(F.round(10 * ratio(discount, total + discount)), 5),
    }


def _to_bin(value: Column, max_bin: int) -> Column:
    clamped = least(greatest(floor(value), lit(0)), lit(max_bin))
    return when(value.isNull(), _UNKNOWN).otherwise(clamped).cast("int")


def _fit_scorecard(orders: DataFrame, features: list[str]) -> Column:
    """Fit the scorecard and return a log-odds expression.

    Only a few dozen bins are collected to the driver, regardless of the number of orders.
    """
    counts = (
        orders.unpivot("is_voided", features, "trait", "band")
        .groupBy("trait", "band")
        .agg(count_if("is_voided").alias("voids"), count("*").alias("orders"))
        .collect()
    )
    first_feature_bins = [row for row in counts if row.trait == features[0]]
    base_rate = (sum(row.voids for row in first_feature_bins) + 1) / (
        sum(row.orders for row in first_feature_bins) + 2
    )

    weights = defaultdict(dict)
    for feature, bin_id, void_count, order_count in counts:
        rate = (void_count + PRIOR_ORDERS * base_rate) / (order_count + PRIOR_ORDERS)
        weights[feature][bin_id] = _logit(rate) - _logit(base_rate)

    log_odds = lit(_logit(base_rate))
    for feature, bin_weights in sorted(weights.items()):
        weight_map = map_from_arrays(
            lit(list(bin_weights)), lit(list(bin_weights.values()))
        )
        log_odds += coalesce_zero(try_element_at(weight_map, feature))
    return log_odds


def _logit(rate: float) -> float:
    return math.log(rate / (1 - rate))
