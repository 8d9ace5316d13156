"""Build an approximate k-nearest-neighbor graph with NN-Descent (Dong, Charikar and Li, 2011).

Each entry is initialized with the best matches from its few nearest cells. An entry's neighborhood
consists of its forward and reverse neighbors. Each iteration compares the members of every
neighborhood pairwise and keeps each entry's best matches so far. The cost per iteration is linear
in the table size rather than quadratic.

Recall is measured after every iteration against an exact search on a bounded sample. If it improves
too slowly, as with vectors scattered over many dimensions, the neighbor lists are widened.
"""

from __future__ import annotations

import math
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    broadcast,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lit,
    log,
    pmod,
    size,
    when,
    xxhash64,
)

from ledgerloom.conventions import INDEX_DIMENSION
from ledgerloom.functions.matrices import as_matrix, normalize_rows
from ledgerloom.operators.relational import (
    join_skewed,
    checkpoint_with_metrics,
    top_per_group,
)
from ledgerloom.operators.vector_cells import (
    COARSE_TOLERANCE,
    fit_cells,
    nearest_anchor,
    map_vectors,
)
from ledgerloom.operators.vector_search import (
    HIT_SCHEMA,
    VectorSearch,
    top_k_per_request,
    find_nearest_entries,
    find_nearest_in_cells,
    score_pairs,
)
from ledgerloom.session import checkpointed, run_concurrently, scratch_folder

NUM_NEIGHBORS = 24
TARGET_RECALL = 0.93
INITIAL_PROBES = 4
RECALL_SAMPLE_SIZE = 400
NEIGHBORHOODS_PER_BLOCK = 2_000

# Widen lists by this factor when an iteration closes less than _MIN_PROGRESS of the recall gap.
_WIDTH_GROWTH_FACTOR = 1.5
_MIN_PROGRESS = 0.5
_MAX_WIDTH_PER_NEIGHBOR = 12
_SCORE_BATCH_SIZE = 1_000_000
_ROUNDING_TOLERANCE = 1e-6


class NeighborGraph(NamedTuple):
    """The graph's edges (``links``), their sampled ``recall`` and the number of pairs scored."""

    links: DataFrame
    recall: float
    scored_pairs: int


def build_neighbor_graph(
    entries: DataFrame,
    k: int = NUM_NEIGHBORS,
    target_recall: float = TARGET_RECALL,
    dimension: int = INDEX_DIMENSION,
) -> NeighborGraph:
    """Build a ``k``-nearest-neighbor graph by cosine similarity that reaches ``target_recall``.

    Falls back to a tiled exact search if the target is 1 or even the widest lists do not reach it.
    """
    search = VectorSearch(k, cosine=True, skip_own_id=True, dimension=dimension)
    vectors, _, num_vectors = checkpoint_with_metrics(
        search.usable_entries(entries), F.count("*")
    )
    graph = (
        _run_nn_descent(vectors, num_vectors, search, target_recall)
        if target_recall < 1 < num_vectors
        else None
    )
    if graph is None:
        exact_links = find_nearest_entries(
            _limit_duplicate_vectors(vectors, k), _as_requests(vectors), search
        )
        graph = NeighborGraph(exact_links, 1.0, num_vectors * num_vectors)
    links = graph.links.select("request_id", "hit_rank", "entry_id", "score")
    return graph._replace(
        links=links.toDF("entry_id", "hit_rank", "neighbor_id", "score")
    )


def propose_neighbors(
    neighborhoods: pa.Table, members: pa.Table, width: int
) -> pa.Table:
    """Return each member's top ``width`` new links to members of the same neighborhoods.

    This is the NN-Descent local join, run within one task. A pair is compared only if at least one
    side is ``fresh`` in the neighborhood, and linked only above the source's threshold (``bar``).
    """
    members = members.sort_by("entry_id")
    ids = members["entry_id"].to_numpy()
    thresholds = members["bar"].to_numpy() + _ROUNDING_TOLERANCE
    vectors = normalize_rows(as_matrix(members["embedding"]))
    vectors_f32 = vectors.astype(np.float32)
    parent_idx, neighbor_ids = _flatten_lists(members["known"])
    is_local = np.isin(neighbor_ids, ids)
    existing_pairs = parent_idx[is_local] * len(ids) + ids.searchsorted(
        neighbor_ids[is_local]
    )

    neighborhood_idx, member_ids = _flatten_lists(neighborhoods["members"])
    positions = np.arange(len(neighborhood_idx)) - neighborhood_idx.searchsorted(
        neighborhood_idx
    )
    member_idx = np.full((len(neighborhoods), positions.max() + 1), -1)
    member_idx[neighborhood_idx, positions] = ids.searchsorted(member_ids)
    is_new = np.arange(member_idx.shape[1]) < neighborhoods["fresh"].to_numpy()[:, None]

    pairs = []
    batch_size = max(
        _SCORE_BATCH_SIZE // member_idx.shape[1] // vectors_f32.shape[1], 1
    )
    for start in range(0, len(member_idx), batch_size):
        batch = member_idx[start : start + batch_size]
        batch_is_new = is_new[start : start + batch_size]
        points = vectors_f32[batch]
        is_candidate = (
            points @ points.mT
            > np.where(batch < 0, np.inf, thresholds[batch])[:, :, None]
        )
        is_candidate &= (batch_is_new[:, :, None] | batch_is_new[:, None]) & (
            batch >= 0
        )[:, None]
        row_idx, src_idx, dst_idx = np.nonzero(
            is_candidate & ~np.eye(batch.shape[1], dtype=bool)
        )
        pairs.append(
            np.unique(batch[row_idx, src_idx] * len(ids) + batch[row_idx, dst_idx])
        )
    src_idx, dst_idx = np.divmod(
        np.setdiff1d(np.concatenate(pairs), existing_pairs), len(ids)
    )
    scores = score_pairs(vectors, src_idx, vectors, dst_idx)
    hits = pa.table(
        {"request_id": ids[src_idx], "entry_id": ids[dst_idx], "score": scores}
    )
    return top_k_per_request(hits, width)


def _run_nn_descent(
    vectors: DataFrame, num_vectors: int, search: VectorSearch, target_recall: float
) -> NeighborGraph | None:
    spark, k = vectors.sparkSession, search.k
    sample = (
        _as_requests(vectors).orderBy(xxhash64("request_id")).limit(RECALL_SAMPLE_SIZE)
    )
    (assigned, scored_pairs), ground_truth = run_concurrently(
        spark,
        lambda: _assign_cells_and_blocks(vectors, num_vectors, k),
        lambda: checkpointed(find_nearest_entries(vectors, sample, search)),
    )
    kth_scores = broadcast(
        ground_truth.groupBy("request_id").agg(F.min("score").alias("last"))
    )
    is_correct = (col("hit_rank") <= k) & (
        col("score") >= col("last") - _ROUNDING_TOLERANCE**2
    )
    num_expected = min(num_vectors, RECALL_SAMPLE_SIZE) * min(k, num_vectors - 1)

    members = _limit_duplicate_vectors(assigned, k).select(
        "entry_id", "embedding", "cell_id"
    )
    probed_cells = explode("visits").alias("cell_id")
    requests = _as_requests(assigned).select("request_id", "embedding", probed_cells)
    links = find_nearest_in_cells(members, requests, search).withColumn(
        "is_new", lit(True)
    )
    width, recall = k, 0.0
    with scratch_folder(spark) as scratch_dir:
        for iteration in count():
            # Use Parquet: a checkpoint keeps the plan's size estimate, which every join multiplies.
            links.write.parquet(f"{scratch_dir}/{iteration}")
            links = spark.read.schema(links.schema).parquet(
                f"{scratch_dir}/{iteration}"
            )
            num_correct = links.join(kth_scores, "request_id").where(is_correct).count()
            previous_recall, recall = recall, num_correct / num_expected
            if recall >= target_recall:
                top_links = checkpointed(links.where(col("hit_rank") <= k))
                return NeighborGraph(top_links, recall, scored_pairs)
            if iteration and recall - previous_recall < _MIN_PROGRESS * (
                target_recall - previous_recall
            ):
                width, links = math.ceil(
                    _WIDTH_GROWTH_FACTOR * width
                ), links.withColumn("is_new", lit(True))
            if width > _MAX_WIDTH_PER_NEIGHBOR * max(k, NUM_NEIGHBORS):
                return None
            links, num_compared = _refine_neighbors(links, assigned, width)
            scored_pairs += num_compared


def _assign_cells_and_blocks(
    vectors: DataFrame, num_vectors: int, k: int
) -> tuple[DataFrame, int]:
    """Add ``cell_id``, initial probes (``visits``) and ``block``, and count the pairs to score.

    Blocks are evenly sized ranges of vectors ordered by cell, so the neighborhoods in a block
    share many vectors.
    """
    cells = fit_cells(vectors, num_vectors, None, True, COARSE_TOLERANCE)
    sc = vectors.sparkSession.sparkContext
    broadcast_cells = sc.broadcast((cells.anchors, cells.centres, cells.sizes))

    def assign_cells(points: np.ndarray) -> pa.Array:
        anchors, centroids, sizes = broadcast_cells.value
        cell_ids = nearest_anchor(points, anchors)
        similarities = points @ centroids.T
        similarities[np.arange(len(cell_ids)), cell_ids] = np.inf
        order = np.argsort(-similarities, axis=1)
        probe_mask = sizes[order].cumsum(axis=1) - sizes[order] <= 2 * k
        probe_mask[:, :INITIAL_PROBES] = True
        probed_cells = pa.array(
            map(np.extract, probe_mask, order), pa.list_(pa.int32())
        )
        candidate_counts = (sizes[order] * probe_mask).sum(axis=1)
        cell_offsets = sizes.cumsum() - sizes
        fields = [
            cell_ids.astype(np.int32),
            probed_cells,
            candidate_counts,
            cell_offsets[cell_ids],
            sizes[cell_ids],
        ]
        return pa.StructArray.from_arrays(
            fields, ["cell_id", "visits", "seen", "ahead", "size"]
        )

    schema = "struct<cell_id: int, visits: array<int>, seen: bigint, ahead: bigint, size: bigint>"
    rank = col("ahead") + pmod(xxhash64("entry_id"), greatest("size", lit(1)))
    block = floor(
        rank / min(NEIGHBORHOODS_PER_BLOCK, num_vectors / sc.defaultParallelism)
    )
    assigned = vectors.select(
        "*", inline(array(map_vectors(assign_cells, schema, True, len(cells.sizes))))
    )
    assigned, _, num_pairs = checkpoint_with_metrics(
        assigned.withColumn("block", block), F.sum("seen")
    )
    return assigned, num_pairs


def _refine_neighbors(
    links: DataFrame, assigned: DataFrame, width: int
) -> tuple[DataFrame, int]:
    """Run one iteration and return the refined request-to-entry links and the comparison count."""
    score = col("score")
    score_order = [desc("score"), "entry_id"]
    # Keep only the closest reverse neighbors to bound the neighborhoods of high in-degree entries.
    reverse_links = top_per_group(
        links, ["entry_id"], [score.desc(), "request_id"], width
    )
    new_members = collect_set(when(col("is_new"), col("member")))
    neighborhoods, _, num_compared = checkpoint_with_metrics(
        links.select("request_id", "entry_id", "is_new")
        .union(reverse_links.select("entry_id", "request_id", "is_new"))
        .toDF("entry_id", "member", "is_new")
        .groupBy("entry_id")
        .agg(array_union(new_members, collect_set("member")), size(new_members))
        .toDF("entry_id", "members", "fresh")
        .where(col("fresh") > 0)
        .join(assigned.select("entry_id", "block"), "entry_id"),
        expr("sum(fresh * (2 * size(members) - fresh - 1) div 2)"),
    )
    # Top scores have a roughly exponential tail, so extrapolate the threshold for a wider list.
    threshold = F.min(score) - log(width / F.count("*")) * (avg(score) - F.min(score))
    neighbor_lists = links.groupBy("request_id").agg(
        collect_list("entry_id"), threshold
    )
    member_details = assigned.select("entry_id", "embedding").join(
        neighbor_lists.toDF("entry_id", "known", "bar"), "entry_id"
    )
    block_members = (
        neighborhoods.select("block", explode("members"))
        .toDF("needed_in", "entry_id")
        .distinct()
    )
    new_links = (
        neighborhoods.groupBy("block")
        .cogroup(
            join_skewed(block_members, member_details, ["entry_id"]).groupBy(
                "needed_in"
            )
        )
        .applyInArrow(
            lambda block_neighborhoods, members: propose_neighbors(
                block_neighborhoods, members, width
            ),
            HIT_SCHEMA,
        )
        .dropDuplicates(["request_id", "entry_id"])
    )
    candidates = links.select(*new_links.columns, lit(False).alias("is_new"))
    candidates = candidates.union(new_links.withColumn("is_new", lit(True)))
    return (
        top_per_group(candidates, ["request_id"], score_order, width),
        num_compared or 0,
    )


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep at most ``k + 1`` duplicates of each vector.

    Duplicates tie on score and ties go to the smallest ids, so the rest can never be neighbors.
    """
    hashed = vectors.withColumn("digest", xxhash64("embedding"))
    return top_per_group(hashed, ["digest", "embedding"], ["entry_id"], k + 1)


def _as_requests(vectors: DataFrame) -> DataFrame:
    return vectors.withColumnRenamed("entry_id", "request_id")


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the parent row index and value of every list element."""
    lists = lists.combine_chunks()
    return pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists).to_numpy()
