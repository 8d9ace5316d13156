"""Integer k-means using equal-average equal-variance nearest neighbour search.

The differences between two vectors' means and standard deviations give a lower bound on their
distance (Guan and Kamel, 1992; Baek, Jeon and Sung, 1997). Centroids are sorted by mean and scanned
outwards from each vector's mean. The scan stops once the mean bound alone exceeds the best distance
so far. Other centroids are pruned by the combined bound, and only the rest need an exact distance.

All sums use integers, so results do not depend on partitioning. The rare vectors that could
overflow 64 bits fall back to Python integers without affecting the rest of the batch. Vectors are
never shuffled: each iteration emits one partial sum per centroid and task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    count,
    lit,
    sha2,
    try_sum,
    when,
)

from ledgerloom.functions.matrices import as_lists, as_matrix
from ledgerloom.functions.vectors import is_valid_vector
from ledgerloom.session import checkpointed

NUM_CLUSTERS = 16
NUM_ITERATIONS = 3
DIMENSION = 64
SCALE = 64

# If a vector's components could sum to more than this, squared terms may overflow 64 bits.
_MAX_SAFE_SUM = 2**30
# Upper bound on the relative error of a few floating-point operations.
_ROUNDING_TOLERANCE = 1e-14
_LONG = np.iinfo(np.int64)


class Clustering(NamedTuple):
    """K-means result: ``members`` has one row per vector, and ``clusters`` one per centroid.

    A member has its ``vec_id``, ``cluster``, squared ``distance``, and the number of exact distance
    computations (``compared``). A cluster has its ``centroid``, ``size`` and ``inertia``.
    A distance or inertia that overflows 64 bits is null.
    """

    members: DataFrame
    clusters: DataFrame


def cluster_vectors(
    vectors: DataFrame,
    k: int = NUM_CLUSTERS,
    n_iterations: int = NUM_ITERATIONS,
    dimension: int = DIMENSION,
    scale: int = SCALE,
    seed: int = 1,
) -> Clustering:
    """Cluster ``vec_id``, ``embedding`` rows, quantizing each component x to floor(``scale`` * x).

    The initial centroids are the ``k`` vectors with the lowest SHA-256 of ``seed:vec_id``, or all
    vectors if there are fewer. Each iteration moves a centroid to the floor of its cluster's mean;
    centroids of empty clusters are unchanged. Ties go to the lowest centroid index.

    Vectors without exactly ``dimension`` finite components are dropped. Duplicate rows each count,
    rows with a null id are sampled last, and empty input produces empty tables. Scaled components
    are clamped to the int64 range; everything else is exact.
    """
    if k < 1:
        raise ValueError("There must be at least one cluster.")
    spark = vectors.sparkSession
    valid_df = vectors.select(col("vec_id").cast("long"), "embedding")
    valid_df = valid_df.where(is_valid_vector(col("embedding"), dimension))
    sample_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    sample = valid_df.orderBy(sample_key.asc_nulls_last(), "embedding").take(k)
    centroids = _quantize(
        np.array([row.embedding for row in sample]).reshape(-1, dimension), scale
    )
    for _ in range(n_iterations):
        centroids = _update_centroids(valid_df, centroids, scale)

    members = checkpointed(assign_vectors(valid_df, centroids, scale))
    centroid_data = {
        "cluster": np.arange(len(centroids), dtype=np.int32),
        "centroid": as_lists(centroids),
    }
    cluster_stats = members.groupBy("cluster").agg(
        count("*").alias("size"), total_distance("distance").alias("inertia")
    )
    clusters = (
        spark.createDataFrame(pa.table(centroid_data))
        .join(cluster_stats, "cluster", "left")
        .withColumn("inertia", when(col("size").isNull(), 0).otherwise(col("inertia")))
        .fillna(0, ["size"])
    )
    return Clustering(members, clusters)


def total_distance(distance_col: str) -> Column:
    """Sum the distances, returning null if the sum or any distance overflows 64 bits."""
    return when(count(distance_col) == count("*"), try_sum(distance_col))


def assign_vectors(
    vectors: DataFrame, centroids: np.ndarray, scale: int = SCALE
) -> DataFrame:
    """Assign vectors to their nearest centroids, returning ``members``. Dimensions must match."""
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(centroids)

    @arrow_udf("cluster int, distance long, compared int")
    def find_nearest(embeddings: pa.Array) -> pa.Array:
        points = _quantize(as_matrix(embeddings), scale)
        cluster, min_dist, n_compared = nearest_centroids(points, centroids_bc.value)
        distance = pa.array(
            np.minimum(min_dist, _LONG.max).astype(np.int64), mask=min_dist > _LONG.max
        )
        fields = [pa.array(cluster), distance, pa.array(n_compared)]
        return pa.StructArray.from_arrays(fields, ["cluster", "distance", "compared"])

    return vectors.select("vec_id", find_nearest("embedding").alias("found")).select(
        "vec_id", "found.*"
    )


def nearest_centroids(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each point's nearest centroid, squared distance, and number of exact comparisons.

    The scan is vectorized over points, each advancing on the side with the closer mean. A centroid
    is pruned only if its lower bound strictly exceeds the best distance, so all ties are evaluated.
    """
    n_points, dimension = points.shape
    is_large_point = _may_overflow(points)
    is_large_centroid = _may_overflow(centroids)
    point_sums, point_stds = _compute_moments(points, is_large_point)
    centroid_sums, centroid_stds = _compute_moments(centroids, is_large_centroid)
    mean_order = np.argsort(centroid_sums, kind="stable")
    next_upper = np.searchsorted(centroid_sums[mean_order], point_sums)
    next_lower = next_upper - 1
    nearest = np.zeros(n_points, np.int32)
    n_compared = np.zeros(n_points, np.int32)
    may_overflow = is_large_point.any() or is_large_centroid.any()
    min_dist = (
        np.full(n_points, np.inf, object)
        if may_overflow
        else np.full(n_points, _LONG.max)
    )
    active = np.arange(n_points)
    for _ in centroids:
        lower = next_lower[active]
        upper = next_upper[active]
        neighbours = mean_order.take([lower, upper], mode="clip")
        gaps = _gap_lower_bound(centroid_sums[neighbours], point_sums[active])
        use_upper = (lower < 0) | (upper < len(centroids)) & (gaps[1] < gaps[0])
        next_lower[active], next_upper[active] = lower - ~use_upper, upper + use_upper

        slack = (
            dimension * min_dist[active].astype(float) - np.choose(use_upper, gaps) ** 2
        )
        in_range = slack >= 0
        active = active[in_range]
        candidates = np.choose(use_upper, neighbours)[in_range]
        slack = slack[in_range]
        if not len(active):
            break
        may_improve = (
            _gap_lower_bound(centroid_stds[candidates], point_stds[active]) ** 2
            <= slack
        )
        point_idx = active[may_improve]
        candidates = candidates[may_improve]

        is_large = is_large_point[point_idx] | is_large_centroid[candidates]
        dist = _compute_without_overflow(
            lambda a, b: _squared_norms(a - b),
            is_large,
            points[point_idx],
            centroids[candidates],
        )
        is_better = (dist < min_dist[point_idx]) | (dist == min_dist[point_idx]) & (
            candidates < nearest[point_idx]
        )
        min_dist[point_idx[is_better]], nearest[point_idx[is_better]] = (
            dist[is_better],
            candidates[is_better],
        )
        n_compared[point_idx] += 1
    return nearest, min_dist, n_compared


def _compute_moments(
    points: np.ndarray, is_large: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's mean and standard deviation, scaled by the dimension and rounded last."""
    sums = _compute_without_overflow(lambda rows: rows.sum(axis=1), is_large, points)
    scaled_variance = (
        points.shape[1] * _compute_without_overflow(_squared_norms, is_large, points)
        - sums**2
    )
    return sums.astype(float), np.sqrt(scaled_variance.astype(float))


def _gap_lower_bound(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a lower bound on the absolute difference, allowing for rounding error."""
    return np.maximum(
        np.abs(left - right) - _ROUNDING_TOLERANCE * (np.abs(left) + np.abs(right)), 0
    )


def _compute_without_overflow(
    row_fn: Callable, is_large: np.ndarray, *matrices: np.ndarray
) -> np.ndarray:
    """Apply ``row_fn`` in int64, then recompute the ``is_large`` rows with arbitrary precision."""
    values = row_fn(*matrices)
    if is_large.any():
        values = values.astype(object)
        values[is_large] = row_fn(*(rows[is_large].astype(object) for rows in matrices))
    return values


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)


def _may_overflow(points: np.ndarray) -> np.ndarray:
    limit = _MAX_SAFE_SUM // points.shape[1]
    return ((points > limit) | (points < -limit)).any(axis=1)


def _quantize(points: np.ndarray, scale: int) -> np.ndarray:
    scaled = np.floor(points * scale).clip(min=float(_LONG.min))
    overflows = scaled >= -float(_LONG.min)
    return np.where(
        overflows, _LONG.max, np.where(overflows, 0, scaled).astype(np.int64)
    )


def _update_centroids(
    vectors: DataFrame, centroids: np.ndarray, scale: int
) -> np.ndarray:
    """Run one k-means iteration. A 1 is appended to each vector so the sums include the count."""
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(centroids)
    shape = len(centroids), centroids.shape[1] + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.int64)
        large_sums = np.zeros(shape, object)
        for batch in batches:
            points = _quantize(as_matrix(batch["embedding"]), scale)
            nearest, _, _ = nearest_centroids(points, centroids_bc.value)
            augmented = np.pad(points, [(0, 0), (0, 1)], constant_values=1)
            is_large = _may_overflow(points)
            np.add.at(sums, nearest[~is_large], augmented[~is_large])
            np.add.at(large_sums, nearest[is_large], augmented[is_large].astype(object))
        combined = (large_sums + sums).ravel()
        cells = np.flatnonzero(combined)
        yield pa.record_batch(
            {"cell": cells, "total": pa.array(combined[cells], pa.decimal128(38))}
        )

    merged = (
        vectors.select("embedding")
        .mapInArrow(sum_partition, "cell long, total decimal(38, 0)")
        .groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    totals = np.zeros(shape, object)
    totals.flat[merged["cell"].to_numpy()] = [
        int(total) for total in merged["total"].to_pylist()
    ]
    sums, counts = totals[:, :-1], totals[:, -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), centroids).astype(
        np.int64
    )
