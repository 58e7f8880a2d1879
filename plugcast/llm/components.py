"""Distributed connected components for graphs too large for a single machine.

Implements large-star and small-star from Kiveris et al., "Connected Components in MapReduce and Beyond"
(2014), using min aggregations and joins so that no single task collects a high-degree node's neighbours.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugcast.cluster import materialize, hint_shuffle_join
from plugcast.llm.frames import join_aggregate


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has two node columns and is undirected. Each iteration is materialized to truncate lineage.
    """
    endpoints = [edges[col_name] for col_name in edges.columns]
    edges = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    ).filter("node != root")
    while True:
        edges = materialize(edges.distinct(), "links")
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return hint_shuffle_join(edges.groupBy("node").agg(F.min("root").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it is smaller."""
    min_neighbours_df = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined_df = join_aggregate(edges, min_neighbours_df, ["root"], "left")
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = join_aggregate(edges, _min_neighbours(edges), ["node"])
    return joined_df.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every non-root node appears in exactly one edge."""
    endpoints_df = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    node_status_df = endpoints_df.groupBy("node").agg(
        (F.bool_or("has_root") & (F.count("*") > 1)).alias("unsettled")
    )
    return node_status_df.filter("unsettled").count() == 0
