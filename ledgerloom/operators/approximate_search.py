"""Approximate nearest neighbour search: each request is scored only against the cells it probes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from ledgerloom.functions.matrices import as_matrix
from ledgerloom.operators.vector_cells import (
    COARSE_TOLERANCE,
    cluster_vectors,
    map_vectors,
)
from ledgerloom.operators.vector_search import (
    VectorSearch,
    find_nearest_entries,
    find_nearest_in_cells,
)
from ledgerloom.session import checkpointed

REACH = 4.0


def index_rows(vectors: DataFrame) -> DataFrame:
    """Build the rows of a vector index, with ``kind`` set to ``centre`` or ``member``.

    Members are sorted by cell so that searches of a persisted index can skip row groups.
    """
    centroids, members = cluster_vectors(vectors, None, False, COARSE_TOLERANCE)
    index = centroids.withColumn("kind", lit("centre")).unionByName(
        members.drop("distance").withColumn("kind", lit("member")),
        allowMissingColumns=True,
    )
    return index.hint("rebalance", "cell_id").sortWithinPartitions("kind", "cell_id")


def get_index_centroids(index: DataFrame) -> DataFrame:
    return index.where(col("kind") == "centre").select(
        "cell_id", "centre", "entries", "spread"
    )


def search_vector_index(
    index: DataFrame,
    requests: DataFrame,
    search: VectorSearch = VectorSearch(),
    spread_factor: float = REACH,
) -> DataFrame:
    """Return each request's top entries by inner product, probing only the candidate cells.

    Cells are probed in descending order of centroid score until they cover ``2 * k`` entries, and
    the last of those scores becomes the threshold. Any other cell is probed if a member scoring
    ``spread_factor`` spreads above its centroid would exceed the threshold. As a result, few cells
    are read when they are well separated, and many when they overlap.
    """
    requests = search.usable_requests(requests)
    members = index.where(col("kind") == "member").select(
        "entry_id", "embedding", "cell_id"
    )
    cells = get_index_centroids(index).toArrow().sort_by("cell_id")
    if not len(cells):
        return find_nearest_entries(members, requests, search)
    broadcast_cells = index.sparkSession.sparkContext.broadcast(
        (
            as_matrix(cells["centre"]),
            cells["entries"].to_numpy(),
            cells["spread"].to_numpy(),
        )
    )

    def select_probe_cells(queries: np.ndarray) -> pa.Array:
        centroids, sizes, spreads = broadcast_cells.value
        centroid_scores = queries @ centroids.T
        order = np.argsort(-centroid_scores, axis=1)
        is_top_cell = np.empty(centroid_scores.shape, bool)
        preceding_entries = sizes[order].cumsum(axis=1) - sizes[order]
        np.put_along_axis(is_top_cell, order, preceding_entries < 2 * search.k, axis=1)
        threshold = centroid_scores.min(
            axis=1, where=is_top_cell, initial=np.inf, keepdims=True
        )
        optimistic_scores = centroid_scores + spread_factor * np.outer(
            np.linalg.norm(queries, axis=1), spreads
        )
        return pa.array(
            map(np.flatnonzero, is_top_cell | (optimistic_scores > threshold)),
            pa.list_(pa.int32()),
        )

    probe_cells = map_vectors(select_probe_cells, "array<int>", False, len(cells))
    probes = checkpointed(requests.withColumn("cell_id", explode(probe_cells)))
    probed_cell_ids = [
        row.cell_id for row in probes.select("cell_id").distinct().collect()
    ]
    return find_nearest_in_cells(
        members.where(col("cell_id").isin(probed_cell_ids)), probes, search
    )
