"""SimHash near-duplicate detection using a grid index over per-segment bit counts.

Each of a fingerprint's 32 two-bit segments has 0, 1 or 2 set bits, which maps it to a point in 32
dimensions. Flipping one bit moves the point one step, so the Manhattan distance between two points
is a lower bound on their Hamming distance. The axes are split across enough grids that points
within the threshold are at most one step apart on some grid: in the same cell or adjacent cells.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    lower,
    lpad,
    pmod,
    posexplode,
    posexplode_outer,
    sequence,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from ledgerloom.llm.corpus import nest_rows, doc_key
from ledgerloom.llm.texts import as_bytes, apply_per_row, shingles, word_slices
from ledgerloom.operators.components import (
    connected_components,
    reduce_to_spanning_edges,
)
from ledgerloom.operators.relational import join_skewed
from ledgerloom.session import checkpointed

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
TILE_SIDE = 1024

_SEED = 42
_AXES = 32
_LOW_BITS = 0x5555555555555555


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``is_first`` and ``doc_key`` per row.

    Fingerprints that differ in at most ``distance`` bits share an edge. Each group is a connected
    component, identified by its smallest id, or null if all its ids are null. Null texts and texts
    without words have a zero fingerprint and are matched like any other. Long texts are not
    truncated.
    """
    fingerprint = apply_per_row(
        partial(_fingerprint, length=shingle_words), "long", as_bytes()
    )
    rows = checkpointed(docs.select(doc_key(), fingerprint.alias("node")))
    # Collapse identical fingerprints into one node so duplicate counts don't affect later stages.
    nodes = checkpointed(rows.groupBy("node").agg(F.min("doc_key").alias("first")))
    roots = connected_components(link_similar_fingerprints(nodes, distance))
    labeled_nodes = nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    representatives = labeled_nodes.groupBy("root").agg(F.min("first").alias("first"))
    groups = join_skewed(labeled_nodes.drop("first"), representatives, ["root"])
    return join_skewed(rows, groups, ["node"]).select(
        "doc_key.doc_id",
        lower(lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
        (col("doc_key") == col("first")).alias("is_first"),
        "doc_key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return the full row with the smallest id in each group, once even if it is duplicated."""
    representatives = find_near_duplicate_groups(docs, shingle_words, distance).where(
        "is_first"
    )
    unique_docs = nest_rows(docs).dropDuplicates(["doc_key"])
    return unique_docs.join(
        representatives.select("doc_key").distinct(), "doc_key"
    ).select("row.*")


def link_similar_fingerprints(
    nodes: DataFrame, distance: int, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Return edges that connect distinct ``node`` fingerprints as all pairs within ``distance`` would."""
    tiles = _split_cells_into_tiles(_assign_grid_cells(nodes, distance), tile_side)
    return tiles.mapInArrow(
        partial(_verify_candidate_edges, distance=distance), "high long, low long"
    )


def _fingerprint(text: bytes, length: int) -> int:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for _, words in word_slices(text.lower(), length):
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles(words, length), repeat(_SEED)), ">u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    if words and not num_shingles:
        return int(np.uint64(xxh64_intdigest(b" ".join(words), _SEED)).view(np.int64))
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def _assign_grid_cells(nodes: DataFrame, distance: int) -> DataFrame:
    """On each grid, assign points to their home cell (``resides``) and its +1 neighbor per axis."""
    num_grids = max(distance // 2 + 1, 2)
    axes_per_grid = _AXES // num_grids
    low_bits = _LOW_BITS >> 2 * (_AXES - axes_per_grid)

    def get_home_cell(grid: int) -> Column:
        bits = shiftrightunsigned("node", 2 * axes_per_grid * grid)
        return (
            bits.bitwiseAND(low_bits)
            + shiftright(bits, 1).bitwiseAND(low_bits)
            + (grid << 32)
        )

    neighbor_cells = [
        when(col("home").bitwiseAND(2 << 2 * axis) == 0, col("home") + (1 << 2 * axis))
        for axis in range(axes_per_grid)
    ]
    return (
        nodes.select(
            "node", explode(array(*map(get_home_cell, range(num_grids)))).alias("home")
        )
        .select(
            "node",
            posexplode_outer(array("home", *neighbor_cells)).alias("step", "cell"),
        )
        .where(col("cell").isNotNull())
        .select("cell", "node", (col("step") == 0).alias("resides"))
    )


def _split_cells_into_tiles(entries: DataFrame, tile_side: int) -> DataFrame:
    """Collect home points (``residents``) and all points (``entrants``) of cells with candidate pairs.

    Dense cells are split into tiles of about ``tile_side`` by ``tile_side``, spread across tasks.
    """
    cell_counts = (
        entries.groupBy("cell")
        .agg(count_if("resides").alias("residents"), count("*").alias("entrants"))
        .where("residents > 0 AND entrants > 1")
    )
    num_rows = ceil(col("residents") / tile_side)
    num_columns = ceil(col("entrants") / tile_side)
    row = pmod(xxhash64("node"), num_rows)
    column = pmod(xxhash64("node"), num_columns)
    column_tiles = sequence(column, num_rows * num_columns - 1, num_columns)
    row_tiles = sequence(row * num_columns, (row + 1) * num_columns - 1)
    tiles = when(col("resides"), concat(column_tiles, row_tiles)).otherwise(
        column_tiles
    )
    return (
        join_skewed(entries, cell_counts, ["cell"])
        .select(
            "cell",
            "node",
            num_rows.alias("rows"),
            posexplode(tiles).alias("place", "tile"),
        )
        .groupBy("cell", "tile")
        .agg(
            collect_list(when(expr("place >= rows"), col("node"))).alias("residents"),
            collect_list(when(expr("place < rows"), col("node"))).alias("entrants"),
        )
        .select("residents", "entrants")
    )


def _verify_candidate_edges(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [
            _find_edges_in_tile(
                home_nodes.values.to_numpy(), candidates.values.to_numpy(), distance
            )
            for home_nodes, candidates in zip(*batch.columns)
        ]
        yield pa.record_batch(
            list(reduce_to_spanning_edges(np.hstack(edges))), ["high", "low"]
        )


def _find_edges_in_tile(
    home_nodes: np.ndarray, candidates: np.ndarray, distance: int
) -> np.ndarray:
    manhattan = np.bitwise_count(
        _encode_unary_counts(home_nodes)[:, None] ^ _encode_unary_counts(candidates)
    )
    home_indices, candidate_indices = np.nonzero(manhattan <= distance)
    pairs = np.array([home_nodes[home_indices], candidates[candidate_indices]])
    edges = pairs[
        :, np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64)) <= distance
    ]
    return (
        reduce_to_spanning_edges(edges)
        if edges.shape[1] > len(home_nodes) + len(candidates)
        else edges
    )


def _encode_unary_counts(fingerprints: np.ndarray) -> np.ndarray:
    """Encode segment bit counts as 00, 01 or 11, so Hamming distance equals Manhattan distance."""
    low = fingerprints & _LOW_BITS
    high = fingerprints >> 1 & _LOW_BITS
    return ((low & high) << 1 | low | high).view(np.uint64)
