"""Connected components via alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, posexplode, when

from ledgerloom.operators.relational import join_skewed
from ledgerloom.session import checkpointed, scratch_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` with its ``root``, the smallest node in its component.

    Each edge goes from a ``high`` node to a ``low`` node. No step increases the edge count, and a
    node's neighbours are combined only in partial aggregates and in joins that Spark can split.
    """
    spark = edges.sparkSession
    with scratch_folder(spark) as temp_dir:
        for iteration in count():
            # Round-trip through Parquet: a checkpoint keeps the size estimate, which each join squares.
            edges.distinct().write.parquet(f"{temp_dir}/{iteration}")
            edges = spark.read.schema(edges.schema).parquet(f"{temp_dir}/{iteration}")
            if _is_star_forest(edges):
                break
            edges = _small_star(_large_star(edges))
        endpoints = explode(array("high", "low")).alias("node")
        return checkpointed(
            edges.select(endpoints, col("low").alias("root")).distinct()
        )


def reduce_to_spanning_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a task's 2 x N edge array to one edge per non-root node, to its component minimum."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    nodes = edges.select(posexplode(array("high", "low")).alias("end", "node")).groupBy(
        "node"
    )
    is_unconverged = (F.min("end") == 0) & (F.count("*") > 1)
    return nodes.agg(is_unconverged.alias("tangled")).where("tangled").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("high").alias("node")).agg(
        F.min("low").alias("least")
    )
    joined = join_skewed(
        edges.withColumnRenamed("low", "node"), min_neighbours, ["node"], "left"
    )
    return joined.select("high", coalesce("least", "node").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return join_skewed(edges, min_neighbours, ["high"]).select(
        new_high.alias("high"), col("least").alias("low")
    )
