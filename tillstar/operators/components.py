"""Connected components of a graph given as a table of edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tillstar.operators.joins import lookup_join
from tillstar.scratch import Workspace, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component.

    `edges` must have two columns of the same type. Roots, including isolated nodes, get no row.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). Path lengths shrink geometrically, and the number of edges
    never grows.
    """
    endpoints = edges.columns
    graph = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    with Workspace(edges.sparkSession) as work:
        graph = work.save(graph.filter(col("node") != col("root")).distinct())
        while not _is_star_forest(graph):
            graph = work.save(_small_star(work.save(_large_star(graph))))
        return materialize(graph)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = lookup_join(edges, min_neighbours, ["root"])
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = lookup_join(edges, _get_min_neighbours(edges), ["node"], "inner")
    return joined.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every non-root node appears in exactly one edge."""
    roles = edges.select(posexplode(array("node", "root")).alias("role", "member"))
    degrees = roles.groupBy("member").agg(
        F.min("role").alias("role"), count("*").alias("links")
    )
    return degrees.filter((col("role") == 0) & (col("links") > 1)).isEmpty()
