"""Grouping of similar vectors by a random-hyperplane LSH similarity join (Charikar, 2002).

In each hash table, a vector's bucket encodes which side of each hyperplane it lies on. Vectors
that share a bucket are compared exactly, so there are no false positives. Pairs are never
materialized as rows: each task emits only the edges needed to span the components it finds.

An oversized bucket is first split into random slices. These differ between tables, so they connect
a dense cluster at linear cost. Only the vectors outside the bucket's largest component are then
compared with the rest of the bucket, in tiles. Slicing thus drops no edge that affects a group.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode_outer,
    max_by,
    pmod,
    struct,
    xxhash64,
)

from ledgerloom.conventions import INDEX_DIMENSION
from ledgerloom.functions.matrices import as_lists, as_matrix, normalize_rows
from ledgerloom.functions.vectors import is_valid_vector
from ledgerloom.operators.components import (
    connected_components,
    reduce_to_spanning_edges,
)
from ledgerloom.operators.relational import join_skewed, checkpoint_with_metrics
from ledgerloom.operators.vector_cells import map_vectors
from ledgerloom.operators.vector_search import compare_in_tiles
from ledgerloom.session import checkpointed

MIN_COSINE = 0.95
RECALL = 0.99
SLICE_ROWS = 4_000

# Maximum number of vectors sampled to tune the LSH parameters from pairwise angles.
VECTOR_SAMPLE_SIZE = 500

# Approximate cost, in comparisons, of shuffling a vector to one more bucket.
_COMPARISONS_PER_SHUFFLED_ROW = 500
_HYPERPLANES = range(4, 63)
_SCORES_PER_BLOCK = 500_000
_EDGE_SCHEMA = "high bigint, low bigint"


def assign_similarity_groups(
    entries: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
    dimension: int = INDEX_DIMENSION,
) -> DataFrame:
    """Return entries with a valid vector, adding ``group_id`` (min entry id) and ``group_size``.

    A group is a connected component of pairs with cosine similarity of at least ``min_cosine``.
    Each such pair is found with probability ``recall`` or higher; identical vectors always match.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError(
            "The cosine must be above 0 and at most 1, and the recall between those."
        )
    valid_df = entries.where(
        is_valid_vector(col("embedding"), dimension, allow_zero=False)
    )
    distinct_df = valid_df.groupBy("embedding").agg(F.min("entry_id").alias("node"))
    vectors, _, count = checkpoint_with_metrics(distinct_df, F.count("*"))
    groups = vectors.withColumn("group_id", col("node"))
    if count > 1:
        roots = _find_components(
            vectors, _lsh_buckets(vectors, count, min_cosine, recall), min_cosine
        )
        groups = vectors.join(roots, "node", "left")
        groups = groups.withColumn("group_id", coalesce("root", "node"))
    members = join_skewed(
        valid_df, groups.select("embedding", "group_id"), ["embedding"]
    )
    members = checkpointed(members.drop("embedding"))
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return join_skewed(members, group_sizes, ["group_id"]).select(
        *members.columns, "group_size"
    )


def choose_lsh_parameters(
    sample: np.ndarray, count: int, min_cosine: float, recall: float
) -> tuple[int, int]:
    """Return the lowest-cost (tables, hyperplanes per table) that meets the target recall.

    A hyperplane separates two vectors with probability angle / pi, so a ``sample`` of unit
    vectors is used to estimate false-positive bucket collisions among all ``count`` vectors.
    """
    cosines = (sample @ sample.T)[np.triu_indices(len(sample), 1)]
    p_dissimilar = 1 - np.arccos(cosines[cosines < min_cosine].clip(-1)) / np.pi
    p_similar = min(1 - math.acos(min_cosine) / math.pi, 1 - 1e-9)

    def count_required_tables(num_planes: int) -> int:
        return math.ceil(math.log1p(-recall) / math.log1p(-(p_similar**num_planes)))

    def estimate_cost(num_planes: int) -> float:
        false_positives = count * (p_dissimilar**num_planes).sum() / len(cosines)
        return count_required_tables(num_planes) * (
            _COMPARISONS_PER_SHUFFLED_ROW + false_positives
        )

    best_num_planes = min(_HYPERPLANES, key=estimate_cost)
    return count_required_tables(best_num_planes), best_num_planes


def find_similarity_edges(
    left: pa.Table, right: pa.Table, min_cosine: float
) -> pa.Table:
    """Return spanning edges for the similar pairs of two (id, vector) tables, within a task."""
    ids = np.concatenate([left[0].to_numpy(), right[0].to_numpy()])
    nodes, node_indices = np.unique(ids, return_inverse=True)
    left_nodes = node_indices[: len(left)]
    right_nodes = node_indices[len(left) :]
    left_vectors, right_vectors = (
        normalize_rows(as_matrix(t["embedding"])) for t in (left, right)
    )
    roots = np.arange(len(nodes))
    edges = np.empty((2, 0), np.int64)
    batch_size = max(_SCORES_PER_BLOCK // len(right), 1)
    for start in range(0, len(left), batch_size):
        batch = left_nodes[start : start + batch_size]
        is_similar = (
            left_vectors[start : start + batch_size] @ right_vectors.T >= min_cosine
        )
        row, column = np.nonzero(
            is_similar & (roots[batch, None] != roots[right_nodes])
        )
        if len(row):
            edges = reduce_to_spanning_edges(
                np.hstack([edges, [batch[row], right_nodes[column]]])
            )
            roots[edges[0]] = edges[1]
    return pa.table({"high": nodes[edges[0]], "low": nodes[edges[1]]})


def _lsh_buckets(
    vectors: DataFrame, count: int, min_cosine: float, recall: float
) -> Column:
    """Return an array column with the vector's bucket id in each hash table."""
    sample_table = vectors.orderBy(xxhash64("node")).limit(VECTOR_SAMPLE_SIZE).toArrow()
    sample = normalize_rows(as_matrix(sample_table["embedding"]))
    num_tables, num_planes = choose_lsh_parameters(sample, count, min_cosine, recall)
    rng = np.random.default_rng(0)
    normals = rng.normal(size=(sample.shape[1], num_tables * num_planes))
    table_salts = rng.integers(2**62, size=num_tables)

    def hash_vectors(points: np.ndarray) -> pa.Array:
        sign_bits = (points @ normals > 0).reshape(len(points), num_tables, num_planes)
        return as_lists(sign_bits @ (1 << np.arange(num_planes)) ^ table_salts)

    return map_vectors(hash_vectors, "array<bigint>", True, num_tables * num_planes)


def _find_components(
    vectors: DataFrame, buckets: Column, min_cosine: float
) -> DataFrame:
    """Return the component ``root`` of each ``node`` that shares a bucket with a similar vector."""
    bucketed_df = vectors.select(
        "node", "embedding", explode_outer(buckets).alias("cell_id")
    )
    num_slices = ceil(F.count("*") / SLICE_ROWS).alias("slices")
    oversized_buckets, is_small, oversized_count = checkpoint_with_metrics(
        bucketed_df.groupBy("cell_id").agg(num_slices).where(col("slices") > 1),
        F.count("*"),
    )
    oversized_buckets = broadcast(oversized_buckets) if is_small else oversized_buckets
    bucketed_df = join_skewed(bucketed_df, oversized_buckets, ["cell_id"], "left")
    roots = connected_components(
        bucketed_df.withColumn("slice", pmod(xxhash64("node", "cell_id"), "slices"))
        .groupBy("cell_id", "slice")
        .applyInArrow(
            lambda rows: find_similarity_edges(
                *[_select_node_vectors(rows)] * 2, min_cosine
            ),
            _EDGE_SCHEMA,
        )
    )
    if not oversized_count:
        return roots

    oversized_df = bucketed_df.where(col("slices").isNotNull()).join(
        roots, "node", "left"
    )
    oversized_df = checkpointed(
        oversized_df.withColumn("root", coalesce("root", "node"))
    )
    largest_components = (
        oversized_df.groupBy("cell_id", "root")
        .count()
        .groupBy("cell_id")
        .agg(max_by("root", struct("count", "root")).alias("root"))
    )
    remaining_df = join_skewed(
        oversized_df, largest_components, ["cell_id", "root"], "left_anti"
    )
    extra_edges = compare_in_tiles(
        oversized_df.select(col("node").alias("entry_id"), "embedding", "cell_id"),
        remaining_df.select(col("node").alias("request_id"), "embedding", "cell_id"),
        lambda left, right: find_similarity_edges(left, right, min_cosine),
        _EDGE_SCHEMA,
    )
    return connected_components(
        extra_edges.union(roots.where(col("node") != col("root")))
    )


def _select_node_vectors(rows: pa.Table) -> pa.Table:
    return rows.select(["node", "embedding"])
