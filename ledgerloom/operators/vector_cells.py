"""Cluster vectors into cells with k-means (Lloyd's algorithm).

Each iteration is one scan in which every task computes partial sums per cell. Only those sums are
shuffled, and only the centroids are ever collected or broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, desc, inline, lit, xxhash64

from ledgerloom.functions.matrices import as_lists, as_matrix, normalize_rows

# Centroids are broadcast, so their total size (count times dimension) is capped.
MAX_CENTROID_VALUES = 2**24
REASSIGNMENT_MARGIN = 1e-6

# Cells used for search only need to be compact, not fully converged.
COARSE_TOLERANCE = 0.15

_CENTROID_SCHEMA = "cell_id int, centre array<double>, entries bigint, spread double"
_DISTANCES_PER_BLOCK = 2_000_000
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class CellModel:
    """A k-means clustering of vectors, which are L2-normalized if ``scaled`` is set.

    Each vector is assigned to the cell of the nearest point in ``anchors``. ``centres`` holds the
    mean of each cell's members, and ``spreads`` their per-axis RMS deviation from that mean.
    """

    anchors: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray
    spreads: np.ndarray
    scaled: bool


def cluster_vectors(
    vectors: DataFrame, k: int | None, normalize: bool, tolerance: float
) -> tuple[DataFrame, DataFrame]:
    """Run ``fit_cells`` and return the centroid table and the vectors with their assigned cells."""
    spark = vectors.sparkSession
    vector_count = vectors.count()
    if not vector_count:
        empty_assignments = vectors.withColumns(
            {"cell_id": lit(0), "distance": lit(0.0)}
        )
        return spark.createDataFrame([], _CENTROID_SCHEMA), empty_assignments
    model = fit_cells(vectors, vector_count, k, normalize, tolerance)
    centroids = {
        "cell_id": np.arange(len(model.sizes), dtype=np.int32),
        "centre": as_lists(model.centres),
        "entries": model.sizes,
        "spread": model.spreads,
    }
    return spark.createDataFrame(pa.table(centroids), _CENTROID_SCHEMA), with_cell(
        vectors, model
    )


def fit_cells(
    vectors: DataFrame,
    vector_count: int,
    k: int | None,
    normalize: bool,
    tolerance: float,
) -> CellModel:
    """Cluster a non-empty ``embedding`` column into ``k`` cells, at most one per distinct vector.

    Iterates until no cell is empty and the fraction of vectors closer to another centroid than to
    their own is at most ``tolerance``. Every iteration scans all vectors.

    ``k`` defaults to the square root of the vector count, which balances the cost of selecting a
    cell against the cost of searching it.
    """
    max_cells = MAX_CENTROID_VALUES // len(vectors.first().embedding)
    k = min(max_cells, math.isqrt(vector_count)) if k is None else k
    if not 0 < k <= max_cells:
        raise ValueError(f"The number of cells must be from 1 to {max_cells}.")
    return _refine(vectors, _select_seeds(vectors, k, normalize), normalize, tolerance)


def with_cell(vectors: DataFrame, model: CellModel) -> DataFrame:
    """Add each vector's ``cell_id`` and its ``distance`` from that cell's centroid."""
    broadcast_model = vectors.sparkSession.sparkContext.broadcast(
        (model.anchors, model.centres)
    )

    def assign_cells(points: np.ndarray) -> pa.Array:
        anchors, centroids = broadcast_model.value
        cell_ids = nearest_anchor(points, anchors)
        distances = np.linalg.norm(points - centroids[cell_ids], axis=1)
        return pa.StructArray.from_arrays(
            [cell_ids.astype(np.int32), distances], ["cell_id", "distance"]
        )

    assignment_schema = "struct<cell_id: int, distance: double>"
    assignment = map_vectors(
        assign_cells, assignment_schema, model.scaled, len(model.anchors)
    )
    return vectors.select("*", inline(array(assignment)))


def map_vectors(
    function: Callable[[np.ndarray], pa.Array],
    result_type: str,
    normalize: bool,
    cell_count: int,
) -> Column:
    """Apply ``function`` to ``embedding`` as an Arrow UDF, in blocks sized for ``cell_count``."""

    @arrow_udf(result_type)
    def map_blocks(embeddings: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            list(map(function, _iter_blocks(embeddings, normalize, cell_count)))
        )

    return map_blocks("embedding")


def relative_distances(points: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Return scores that rank the anchors in order of Euclidean distance from each point."""
    return 0.5 * np.einsum("ij,ij->i", anchors, anchors) - points @ anchors.T


def nearest_anchor(points: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Find each point's nearest anchor, rechecking near-ties exactly so duplicates always agree."""
    approx_distances = relative_distances(points, anchors)
    nearest = approx_distances.argmin(axis=1)
    margin = _TIE_TOLERANCE * np.einsum("ij,ij->i", points, points)
    candidate_mask = (
        approx_distances <= (approx_distances.min(axis=1) + margin)[:, None]
    )
    for row in np.flatnonzero(candidate_mask.sum(axis=1) > 1):
        candidates = np.flatnonzero(candidate_mask[row])
        nearest[row] = candidates[
            np.linalg.norm(anchors[candidates] - points[row], axis=1).argmin()
        ]
    return nearest


def _refine(
    vectors: DataFrame, anchors: np.ndarray, normalize: bool, tolerance: float
) -> CellModel:
    """Iterate to convergence, which is guaranteed as each pass lowers the total squared error."""
    previous_model: CellModel | None = None
    while True:
        model, reassigned_count = _compute_cell_stats(
            vectors, anchors, previous_model, normalize
        )
        if previous_model and reassigned_count <= tolerance * model.sizes.sum():
            return previous_model
        is_empty = model.sizes == 0
        previous_model = None if is_empty.any() else model
        anchors = model.centres
        if is_empty.any():
            outliers = _find_farthest_points(vectors, model, int(is_empty.sum()))
            anchors = np.vstack([anchors[~is_empty], outliers])


def _compute_cell_stats(
    vectors: DataFrame,
    anchors: np.ndarray,
    previous_model: CellModel | None,
    normalize: bool,
) -> tuple[CellModel, int]:
    """Return the model for ``anchors`` and the number of reassigned vectors, ignoring near-ties."""
    broadcast_anchors = vectors.sparkSession.sparkContext.broadcast(
        (anchors, previous_model and previous_model.anchors)
    )
    cell_count, dimension = anchors.shape
    width = dimension + 3

    def sum_per_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, previous = broadcast_anchors.value
        totals = np.zeros((cell_count, width))
        for batch in batches:
            for points in _iter_blocks(batch["embedding"], normalize, cell_count):
                cell_ids = nearest_anchor(points, current)
                old_cell_ids = (
                    cell_ids if previous is None else nearest_anchor(points, previous)
                )
                new_dist, old_dist = (
                    np.linalg.norm(points - current[ids], axis=1)
                    for ids in (cell_ids, old_cell_ids)
                )
                point_stats = [
                    np.ones(len(points)),
                    (points**2).sum(axis=1),
                    old_dist - new_dist > REASSIGNMENT_MARGIN / 2,
                ]
                np.add.at(totals, cell_ids, np.column_stack([*point_stats, points]))
        slots = np.flatnonzero(totals)
        yield pa.record_batch({"slot": slots, "total": totals.ravel()[slots]})

    merged = (
        vectors.select("embedding")
        .mapInArrow(sum_per_cell, "slot bigint, total double")
        .groupBy("slot")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    totals = np.zeros((cell_count, width))
    totals.flat[merged["slot"].to_numpy()] = merged["total"].to_numpy()
    sizes, sum_squares, reassigned_counts = totals[:, :3].T
    centroids = totals[:, 3:] / np.maximum(sizes, 1)[:, None]
    variances = np.maximum(
        sum_squares / np.maximum(sizes, 1) - (centroids**2).sum(axis=1), 0
    )
    model = CellModel(
        anchors,
        centroids,
        sizes.astype(np.int64),
        np.sqrt(variances / dimension),
        normalize,
    )
    return model, int(reassigned_counts.sum())


def _select_seeds(vectors: DataFrame, k: int, normalize: bool) -> np.ndarray:
    """Select up to ``k`` distinct points, ordered by hash for deterministic initialization."""
    points = vectors.select(_point_column(normalize)).distinct()
    return _collect_points(points.orderBy(xxhash64("point")).limit(k))


def _find_farthest_points(
    vectors: DataFrame, model: CellModel, count: int
) -> np.ndarray:
    """Return up to ``count`` distinct points that are farthest from their centroids."""
    points = (
        with_cell(vectors, model)
        .select(_point_column(model.scaled), "distance")
        .distinct()
    )
    return _collect_points(
        points.orderBy(desc("distance"), xxhash64("point")).limit(count)
    )


def _collect_points(points: DataFrame) -> np.ndarray:
    return np.array([row.point for row in points.collect()])


def _point_column(normalize: bool) -> Column:
    return map_vectors(as_lists, "array<double>", normalize, cell_count=1).alias(
        "point"
    )


def _to_points(embeddings: pa.Array, normalize: bool) -> np.ndarray:
    """Convert to a matrix, rounding normalized vectors so that scalar multiples compare equal."""
    matrix = as_matrix(embeddings)
    return normalize_rows(matrix).round(12) if normalize else matrix


def _iter_blocks(
    embeddings: pa.Array, normalize: bool, cell_count: int
) -> Iterator[np.ndarray]:
    block_size = max(1, _DISTANCES_PER_BLOCK // cell_count)
    for start in range(0, len(embeddings), block_size):
        yield _to_points(embeddings.slice(start, block_size), normalize)
