"""Inferred item versions for sales whose catalog entry is late-arriving or missing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from tillstar import schemas
from tillstar.functions.keys import surrogate_key
from tillstar.functions.measures import money_sum
from tillstar.models.dimensions import ITEM_HISTORY_SPEC, get_versions_from_history
from tillstar.operators.joins import filter_by_keys
from tillstar.plans.fact import restate_fact
from tillstar.sinks.warehouse import (
    DIM_ITEM_HISTORY,
    EXPORTED,
    FACT_SALES,
    INFERRED,
    Warehouse,
)


def infer_missing_versions(warehouse: Warehouse) -> DataFrame:
    """Write a version for each item sold before any export listed it, and restate those sales.

    The version is valid from the item's first sale until its first exported version, whose
    attributes it copies. If the item was never exported, it is open-ended with null attributes.
    Inferred versions are stored in the history's `origin=inferred` partition. They depend only on
    the sales and exported versions, so the job is idempotent. Rerun it after a history rebuild.

    Returns each inferred version with its `line_count` and the `recovered_margin` of its
    non-voided lines.
    """
    history = warehouse.writable(DIM_ITEM_HISTORY)
    fact = warehouse.writable(FACT_SALES)
    versions = _build_inferred_versions(
        fact.read(), get_versions_from_history(history.scan((EXPORTED,)))
    )
    history.replace_partitions(
        versions.withColumn("origin", lit(INFERRED)), {(INFERRED,)}
    )
    inferred_versions = history.scan((INFERRED,))
    restate_fact(warehouse, inferred_versions, only=col("item_history_key").isNull())

    join_keys = ["item_id", "item_history_key"]
    margin = money_sum(when(~col("is_voided"), col("margin_amount")))
    restated_totals = (
        filter_by_keys(fact.read(), inferred_versions.select(*join_keys))
        .groupBy(*join_keys)
        .agg(count("*").alias("line_count"), margin.alias("recovered_margin"))
    )
    version_attributes = inferred_versions.select(
        *join_keys, "valid_from", "valid_to", *ITEM_HISTORY_SPEC.tracked
    )
    return version_attributes.join(restated_totals, join_keys)


def _build_inferred_versions(
    sales: DataFrame, exported_versions: DataFrame
) -> DataFrame:
    valid_from = col("valid_from")
    valid_to = col("valid_to")
    first_sales = (
        sales.groupBy("item_id").agg(F.min("date_key").alias("valid_from")).dropna()
    )
    first_version_expr = F.min(
        struct(valid_from.alias("valid_to"), *ITEM_HISTORY_SPEC.tracked)
    )
    first_versions = exported_versions.groupBy("item_id").agg(
        first_version_expr.alias("first")
    )
    derived_columns = {
        "item_history_key": surrogate_key(col("item_id"), valid_from),
        "is_current": valid_to.isNull(),
        "gross_margin": lit(None).cast(schemas.FRACTION),
        "barcode": lit(None).cast(schemas.TEXT),
    }
    return (
        first_sales.join(first_versions.select("item_id", "first.*"), "item_id", "left")
        .filter(valid_to.isNull() | (valid_from < valid_to))
        .withColumns(derived_columns)
    )
