"""Count labels by hashed feature with bounded memory and a small shuffle.

Most feature-label pairs occur only once per task. A row-level aggregation would hold them all in
memory and shuffle many times the size of the input text. Instead, each block of words is
pre-aggregated and its counts are shuffled in compressed form, one row per label and page (a
fixed-size range of feature IDs).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

BLOCK_WORDS = 500_000

_FEATURES_PER_PAGE = 2**16
_PARTIAL_COUNTS_SCHEMA = pa.schema(
    {
        "label": "string",
        "follows": "string",
        "page": "int32",
        "size": "int32",
        "packed": "binary",
    }
)


def count_cooccurrences(words: DataFrame) -> DataFrame:
    """Count how often each non-null ``label`` occurs with a ``feature`` or after another label.

    Each row of ``words`` has a ``label``, the previous label in ``follows``, and a list of
    non-negative IDs in ``features``. Counts are returned in ``uses``.
    """
    block_words = BLOCK_WORDS

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches, block_words):
            rows = [*_count_features(block), *_count_transitions(block)]
            yield pa.RecordBatch.from_pylist(rows, _PARTIAL_COUNTS_SCHEMA)

    return (
        words.mapInArrow(count_partition, from_arrow_schema(_PARTIAL_COUNTS_SCHEMA))
        .groupBy("label", "follows", "page")
        .applyInArrow(
            _merge_counts, "feature int, follows string, label string, uses long"
        )
    )


def _iter_blocks(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    block, num_rows = [], 0
    for batch in batches:
        block.append(batch)
        num_rows += len(batch)
        if num_rows >= size:
            yield pa.Table.from_batches(block)
            block, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(block)


def _count_features(block: pa.Table) -> Iterator[dict]:
    indexed = pa.table({"label": block["label"], "place": np.arange(len(block))})
    by_label = indexed.group_by("label", use_threads=False).aggregate(
        [("place", "list")]
    )
    feature_lists = block["features"].combine_chunks()
    for label, indices in zip(by_label["label"].to_pylist(), by_label["place_list"]):
        features, counts = np.unique(
            feature_lists.take(indices.values).flatten(), return_counts=True
        )
        pages, offsets = np.divmod(features, _FEATURES_PER_PAGE)
        for page in np.unique(pages):
            in_page = pages == page
            yield {
                "label": label,
                "page": page,
                **_pack_counts(offsets[in_page], counts[in_page]),
            }


def _count_transitions(block: pa.Table) -> Iterator[dict]:
    """Yield one row per label transition, with a single packed count and no page."""
    pairs = block.select(["label", "follows"]).drop_null()
    counts = pairs.group_by(pairs.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    for row in counts.to_pylist():
        yield row | _pack_counts(np.array([0]), np.array([row["count_all"]]))


def _pack_counts(offsets: np.ndarray, uses: np.ndarray) -> dict:
    """Delta-encode the offsets and compress them together with the counts.

    Most values are small, so grouping their bytes by significance improves compression.
    """
    values = np.append(np.diff(offsets, prepend=0), uses).astype("<u4")
    byte_planes = values.view(np.uint8).reshape(-1, 4).T.tobytes()
    return {
        "size": len(byte_planes),
        "packed": pa.compress(byte_planes, "zstd", asbytes=True),
    }


def _unpack_counts(size: int, packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    byte_planes = np.frombuffer(pa.decompress(packed, size, "zstd"), np.uint8).reshape(
        4, -1
    )
    deltas, counts = np.frombuffer(byte_planes.T.tobytes(), "<u4").reshape(2, -1)
    return deltas.cumsum(), counts


def _merge_counts(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(_FEATURES_PER_PAGE, np.int64)
    for batch in batches:
        for row in batch.select(["size", "packed"]).to_pylist():
            offsets, counts = _unpack_counts(**row)
            totals[offsets] += counts
    nonzero_offsets = np.flatnonzero(totals)
    labels, prev_labels, pages = (
        pa.repeat(value, len(nonzero_offsets)) for value in key
    )
    features = pc.add(pc.multiply(pages, _FEATURES_PER_PAGE), nonzero_offsets).cast(
        pa.int32()
    )
    yield pa.record_batch(
        {
            "feature": features,
            "follows": prev_labels,
            "label": labels,
            "uses": totals[nonzero_offsets],
        }
    )
