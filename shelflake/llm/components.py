"""Connected components: a distributed version for graphs of any size, and an in-memory one for a single task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from shelflake.sources.scratch import materialise, materialise_with_metrics


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` to the `root` (smallest node) of its component. Roots themselves are omitted.

    `edges_df` has two node columns. Large-star and small-star steps (Kiveris et al., 2014) alternate until
    every component is a star, which takes a logarithmic number of iterations in practice and never adds edges.
    Neighbours are only aggregated to their minimum, so a high-degree node's edges are not collected in one task.
    """
    endpoint_cols = edges_df.columns
    edges_df = edges_df.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    ).filter("node != root")
    while True:
        edges_df = materialise(edges_df.distinct())
        neighbours_df = edges_df.union(edges_df.select("root", "node")).toDF(
            "centre", "neighbour"
        )
        node_stats_df = neighbours_df.groupBy("centre").agg(
            least(F.min("neighbour"), "centre").alias("least"),
            count("*").alias("degree"),
        )
        # Convergence check: once every component is a star, any node with a smaller neighbour has degree 1.
        node_stats_df, metrics = materialise_with_metrics(
            node_stats_df, unsettled="count_if(least < centre AND degree > 1)"
        )
        if not metrics["unsettled"]:
            return edges_df
        large_star_df = edges_df.join(
            node_stats_df, col("root") == col("centre")
        ).selectExpr("node", "least AS root")
        edges_df = _small_star(materialise(large_star_df))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Link each node and all its smaller neighbours to the smallest of them."""
    min_neighbour_df = materialise(
        edges_df.groupBy("node").agg(F.min("root").alias("least"))
    )
    return edges_df.join(min_neighbour_df, "node").selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    )


def local_connected_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute connected components in memory, returning a spanning forest as arrays of non-root nodes and roots."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        endpoints = roots[endpoints]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]
