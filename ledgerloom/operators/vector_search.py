"""Exact k-nearest-neighbour search.

Request-entry pairs are never materialized as rows. Each task multiplies a block of requests by a
block of entries and emits only the top ``k`` hits per request, which Spark then merges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from ledgerloom.conventions import INDEX_DIMENSION
from ledgerloom.functions.matrices import as_matrix, normalize_rows
from ledgerloom.functions.vectors import is_valid_vector
from ledgerloom.operators.relational import checkpoint_lookup
from ledgerloom.operators.scopes import ENTRY_SCOPE, REQUEST_SCOPE, scope_mask
from ledgerloom.operators.text_search import DEFAULT_TOP_K, rank_hits

MOST_BROADCAST_REQUESTS = 20_000
TILE_ROWS = 20_000
HIT_SCHEMA = "request_id bigint, entry_id bigint, score double"

_SCORES_PER_BLOCK = 2_000_000
_PAIRS_PER_BLOCK = 8_192
_ROUNDING_MARGIN = 1e-12


@dataclass(frozen=True)
class VectorSearch:
    """A top-``k`` search by inner product or cosine similarity, optionally filtered by scope.

    Set ``skip_own_id`` to exclude self-matches when the requests are themselves entries.
    """

    k: int = DEFAULT_TOP_K
    cosine: bool = False
    scoped: bool = False
    skip_own_id: bool = False
    dimension: int = INDEX_DIMENSION

    def usable_requests(self, requests: DataFrame) -> DataFrame:
        return self._usable(requests, "request_id", REQUEST_SCOPE)

    def usable_entries(self, entries: DataFrame) -> DataFrame:
        return self._usable(entries, "entry_id", ENTRY_SCOPE)

    def best_matches(self, requests: pa.Table, entries: pa.Table) -> pa.Table:
        """Return each request's top ``k`` hits in a batch of entries. Runs on an executor."""
        vectors = self._matrix(entries)
        block_size = max(1, _SCORES_PER_BLOCK // len(vectors))
        return pa.concat_tables(
            self._best_in_block(requests.slice(start, block_size), entries, vectors)
            for start in range(0, len(requests), block_size)
        )

    def _best_in_block(
        self, requests: pa.Table, entries: pa.Table, vectors: np.ndarray
    ) -> pa.Table:
        """Select candidates by matrix multiplication, then rescore them pairwise.

        The product's rounding error depends on a vector's position in the matrix, but duplicate
        vectors must get identical scores.
        """
        queries = self._matrix(requests)
        request_ids = requests["request_id"].to_numpy()
        entry_ids = entries["entry_id"].to_numpy()
        approx_scores = queries @ vectors.T
        if self.scoped:
            approx_scores[~scope_mask(requests, entries)] = -np.inf
        if self.skip_own_id:
            approx_scores[request_ids[:, None] == entry_ids] = -np.inf
        kth = -min(self.k, len(vectors))
        margin = _ROUNDING_MARGIN * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
        threshold = np.partition(approx_scores, kth, axis=1)[:, kth] - margin
        query_idx, entry_idx = np.nonzero(
            approx_scores >= np.nan_to_num(threshold)[:, None]
        )
        scores = score_pairs(queries, query_idx, vectors, entry_idx)
        hits = {
            "request_id": request_ids[query_idx],
            "entry_id": entry_ids[entry_idx],
            "score": scores,
        }
        return top_k_per_request(pa.table(hits), self.k)

    def _matrix(self, rows: pa.Table) -> np.ndarray:
        matrix = as_matrix(rows["embedding"])
        return normalize_rows(matrix) if self.cosine else matrix

    def _usable(self, rows: DataFrame, key: str, scope: list[str]) -> DataFrame:
        is_valid = is_valid_vector(
            col("embedding"), self.dimension, allow_zero=not self.cosine
        )
        return rows.where(is_valid).select(
            key, "embedding", *(scope if self.scoped else [])
        )


def find_nearest_entries(
    entries: DataFrame, requests: DataFrame, search: VectorSearch
) -> DataFrame:
    """Return each request's exact nearest entries, ignoring rows with invalid vectors.

    A small set of requests is broadcast, and the index is scanned once without a shuffle. A
    larger set is searched in tiles.
    """
    entries = search.usable_entries(entries)
    requests = search.usable_requests(requests)
    collected_requests = requests.limit(MOST_BROADCAST_REQUESTS + 1).toArrow()
    if not 0 < len(collected_requests) <= MOST_BROADCAST_REQUESTS:
        single_cell = lit(0).alias("cell_id")
        return find_nearest_in_cells(
            entries.select("*", single_cell), requests.select("*", single_cell), search
        )
    broadcast_requests = entries.sparkSession.sparkContext.broadcast(collected_requests)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_hits: list[pa.Table] = []
        for batch in batches:
            batch_hits = search.best_matches(broadcast_requests.value, pa.table(batch))
            top_hits = [
                top_k_per_request(pa.concat_tables([*top_hits, batch_hits]), search.k)
            ]
        for hits in top_hits:
            yield from hits.to_batches()

    return rank_hits(
        entries.mapInArrow(search_partition, HIT_SCHEMA), [desc("score")], search.k
    )


def find_nearest_in_cells(
    entries: DataFrame, requests: DataFrame, search: VectorSearch
) -> DataFrame:
    """Return each request's nearest entries within the cells that it probes."""
    hits = compare_in_tiles(entries, requests, search.best_matches, HIT_SCHEMA)
    return rank_hits(hits, [desc("score")], search.k)


def compare_in_tiles(
    entries: DataFrame,
    requests: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to each cell's requests and entries, one tile at a time.

    Both inputs must have valid vectors and a ``cell_id``; a request has one row per probed cell.
    Large cells are hash-partitioned into slices on both sides, and each pair of slices forms a
    tile, so no task holds more than about ``TILE_ROWS`` rows from either side.
    """
    slice_counts = checkpoint_lookup(
        entries.select("cell_id", lit(True).alias("is_member"))
        .union(requests.select("cell_id", lit(False)))
        .groupBy("cell_id")
        .agg(
            ceil(count_if("is_member") / TILE_ROWS).alias("member_slices"),
            ceil(count_if(~col("is_member")) / TILE_ROWS).alias("visitor_slices"),
        )
        .where((col("member_slices") > 0) & (col("visitor_slices") > 0))
    )

    def hash_to_slice(key: str, count_col: str) -> Column:
        return pmod(xxhash64(key), count_col)

    def explode_slices(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    def group_by_tile(
        rows: DataFrame, entry_slice: Column, request_slice: Column
    ) -> GroupedData:
        return (
            rows.join(slice_counts, "cell_id")
            .select(*rows.columns, entry_slice, request_slice)
            .toDF(*rows.columns, "across", "down")
            .groupBy("cell_id", "across", "down")
        )

    request_tiles = group_by_tile(
        requests,
        explode_slices("member_slices"),
        hash_to_slice("request_id", "visitor_slices"),
    )
    entry_tiles = group_by_tile(
        entries,
        hash_to_slice("entry_id", "member_slices"),
        explode_slices("visitor_slices"),
    )
    return request_tiles.cogroup(entry_tiles).applyInArrow(
        lambda left, right: compare(left, right), schema
    )


def score_pairs(
    queries: np.ndarray,
    query_idx: np.ndarray,
    vectors: np.ndarray,
    entry_idx: np.ndarray,
) -> np.ndarray:
    """Compute inner products of the indexed row pairs, bitwise identical at any row position."""
    scores = np.empty(len(query_idx))
    for start in range(0, len(query_idx), _PAIRS_PER_BLOCK):
        block = slice(start, start + _PAIRS_PER_BLOCK)
        scores[block] = np.einsum(
            "ij,ij->i", queries[query_idx[block]], vectors[entry_idx[block]]
        )
    return scores


def top_k_per_request(hits: pa.Table, k: int) -> pa.Table:
    request_ids, entry_ids, scores = (column.to_numpy() for column in hits.columns)
    order = np.lexsort((entry_ids, -scores, request_ids))
    sorted_ids = request_ids[order]
    return hits.take(
        order[np.arange(len(order)) - np.searchsorted(sorted_ids, sorted_ids) < k]
    )
