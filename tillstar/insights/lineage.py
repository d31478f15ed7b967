"""Product lineage across item ID changes.

Stores often delete and recreate an item instead of editing it, which splits its history across IDs.
The barcode usually stays the same and can be used to link them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by

from tillstar.models.star import Star
from tillstar.operators.components import connected_components
from tillstar.operators.joins import lookup_join
from tillstar.operators.ranking import rank_rows


def product_lineage(star: Star) -> DataFrame:
    """Map each item to a product using connected components over shared barcodes.

    `product_id` is the ID of the product's oldest item. `generation` ranks its items, oldest first.
    """
    snapshots = star.stage_item_snapshots.dropna(subset=["item_id", "export_date"])
    components = connected_components(
        _build_barcode_edges(snapshots)
    ).withColumnRenamed("node", "item_id")
    members = (
        snapshots.groupBy("item_id")
        .agg(
            F.min("export_date").alias("first_seen"),
            F.max("export_date").alias("last_seen"),
        )
        .join(components, "item_id", "left")
        .withColumn("root", coalesce("root", "item_id"))
    )
    items = rank_rows(members, ["first_seen", "item_id"], "generation", within=["root"])
    products = items.groupBy("root").agg(
        min_by("item_id", "generation").alias("product_id"),
        count("*").alias("member_count"),
    )
    return lookup_join(items, products, ["root"], "inner").select(
        "item_id", "product_id", "generation", "member_count", "first_seen", "last_seen"
    )


def _build_barcode_edges(snapshots: DataFrame) -> DataFrame:
    """Build an edge from each item to the minimum item ID of each barcode it has shared.

    This gives the same components as all-pairs edges, but a widely used placeholder barcode
    costs only one edge per item.
    """
    item_barcodes = snapshots.filter(col("barcode") != "").select("item_id", "barcode")
    shared_barcodes = (
        item_barcodes.groupBy("barcode")
        .agg(F.min("item_id").alias("least"), F.max("item_id").alias("greatest"))
        .filter(col("least") != col("greatest"))
    )
    return lookup_join(item_barcodes, shared_barcodes, ["barcode"], "inner").select(
        "item_id", "least"
    )
