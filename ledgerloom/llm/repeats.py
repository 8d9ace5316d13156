"""Cross-document exact substring deduplication using a depth-limited suffix sort.

Suffixes that share their first ``window`` bytes are exactly the duplicate windows, so there is no
need to sort beyond that depth. The most significant digits of the sort key come from a window's
anchor and are used to shuffle it to a bucket. Each bucket is then sorted locally by window bytes.
Hashes are only used for bucketing: window equality is always checked on the bytes themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    length,
    pmod,
    when,
    xxhash64,
)

from ledgerloom.functions.columns import null_to_empty_array
from ledgerloom.llm.arrays import mix_bits
from ledgerloom.llm.bitmaps import build_bitmap
from ledgerloom.llm.pieces import WindowLengths, Pieces, merge_spans
from ledgerloom.llm.texts import (
    SLICE_BYTES,
    as_bytes,
    byte_slices,
    batch_by_size,
    apply_per_row,
    iter_rows,
)
from ledgerloom.operators.relational import (
    checkpoint_lookup,
    join_skewed,
    with_row_numbers,
)
from ledgerloom.session import checkpointed, get_shuffle_partitions

WINDOW_BYTES = 50

_PACKED_PIECES_SCHEMA = "bucket long, about binary, text binary"
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_HOT_ANCHOR_SAMPLE_COUNT = 32


@dataclass(frozen=True)
class BucketingConfig:
    """Tuning options for partitioning the sort across tasks. They do not affect the result.

    ``anchor_bytes``: anchor length; longer anchors reduce skew but produce shorter pieces.
    ``crowd``: piece count at which an anchor is hot and its windows are bucketed individually.
    ``bucket_bytes``: approximate number of bytes a task holds at a time.
    ``fan_out``: maximum buckets per block in one shuffle; more buckets need additional shuffles.
    """

    anchor_bytes: int = 16
    crowd: int = 1 << 15
    bucket_bytes: int = 32 << 20
    fan_out: int = 4096


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    bucketing: BucketingConfig = BucketingConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    A byte of the UTF-8 text is removed if it is part of a ``window``-byte substring that also
    occurs in a document with a smaller id. Repeats within a document and texts shorter than the
    window are preserved. A span may split a multi-byte character, so ``kept`` is binary. Rows with
    a null id are unchanged and do not affect other rows. Rows with the same id and text count as
    one document and have the same spans removed; different texts that share an id are separate
    documents, ordered by hash. Long texts are not truncated.
    """
    texts = docs.select(col("doc_id").cast("long"), as_bytes().alias("text"))
    texts, documents = _assign_doc_numbers(texts)
    spans = _find_duplicate_spans(documents.toDF("doc_id", "text"), window, bucketing)
    deduplicated_text = apply_per_row(
        _remove_spans, "binary", when(isnotnull("spans"), col("text")), "spans"
    )
    return texts.join(spans.toDF("number", "spans"), "number", "left").select(
        "doc_id",
        length("text").cast("long").alias("n_bytes"),
        null_to_empty_array("spans").alias("spans"),
        coalesce(deduplicated_text, "text").alias("kept"),
    )


def _assign_doc_numbers(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return all rows with a document ``number``, and one (number, text) row per document.

    Numbers are assigned in id order. If the ids are already unique, they are used directly.
    """
    id_counts = texts.select("doc_id").dropna().groupBy("doc_id").count()
    if id_counts.where(col("count") > 1).isEmpty():
        rows = texts.withColumn("number", col("doc_id"))
        return rows, rows.where("number IS NOT NULL").select("number", "text")
    join_keys = ["doc_id", "text_hash"]
    hashed = texts.withColumn("text_hash", xxhash64("text"))
    doc_numbers = with_row_numbers(
        hashed.select(*join_keys).dropna().distinct(), [], join_keys, "number"
    )
    rows = join_skewed(hashed, checkpoint_lookup(doc_numbers), join_keys, "left")
    documents = rows.where("number IS NOT NULL").select("number", "text")
    return rows, documents.dropDuplicates(["number"])


def _find_duplicate_spans(
    texts: DataFrame, window: int, bucketing: BucketingConfig
) -> DataFrame:
    spark = texts.sparkSession
    lengths = WindowLengths(window, min(bucketing.anchor_bytes, window))
    hot_anchors, shuffle_bytes = _estimate_skew_and_size(
        texts, lengths, bucketing.crowd
    )
    hot_anchors_broadcast = spark.sparkContext.broadcast(hot_anchors)
    num_partitions = get_shuffle_partitions(spark)
    num_buckets = max(shuffle_bytes / bucketing.bucket_bytes, num_partitions, 2)
    num_shuffles = math.ceil(math.log(num_buckets, bucketing.fan_out))
    radix = math.ceil(num_buckets ** (1 / num_shuffles))

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _split_into_pieces(batches, lengths, hot_anchors_broadcast.value)
        for block in batch_by_size(pieces, Pieces.weight, bucketing.bucket_bytes):
            yield _pack_pieces(Pieces.joined(block), radix)

    def find_spans_in_bucket(packed_pieces: pa.Table) -> pa.Table:
        doc_ids, starts, ends = np.hstack(
            list(_unpack_pieces(packed_pieces, lengths).repeats())
        )
        return pa.table({"doc_id": doc_ids, "span": starts << 32 | ends})

    packed_pieces = texts.mapInArrow(assign_buckets, _PACKED_PIECES_SCHEMA)
    for level in range(1, num_shuffles):
        packed_pieces = _split_buckets(
            packed_pieces,
            lengths,
            radix ** (num_shuffles - level),
            radix ** (level + 1),
        )
    # Buckets are evenly sized, so assign them round-robin instead of hash partitioning them.
    spans = (
        packed_pieces.withColumn("task", (col("bucket") % num_partitions).cast("int"))
        .repartitionById(num_partitions, "task")
        .groupBy("task", "bucket")
        .applyInArrow(find_spans_in_bucket, "doc_id long, span long")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list("span").alias("spans"))
        .select("doc_id", apply_per_row(_merged, _SPANS_TYPE, "spans").alias("spans"))
    )
    checkpointed_spans = checkpointed(spans)
    # The shuffle files are several times the corpus size. Delete them before joining the texts.
    spans.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_spans


def _estimate_skew_and_size(
    texts: DataFrame, lengths: WindowLengths, skew_threshold: int
) -> tuple[np.ndarray, float]:
    """Sample pieces for bucket sizing; return a hot-anchor bitmap and estimated shuffle bytes."""
    sample_interval = max(skew_threshold // _HOT_ANCHOR_SAMPLE_COUNT, 1)

    def sample_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in batch_by_size(
            _split_into_pieces(batches, lengths, None), Pieces.weight, 64 * SLICE_BYTES
        ):
            pieces = Pieces.joined(block)
            doc_ids, starts = (
                pieces.about[name].astype(np.uint64) for name in ("doc_id", "start")
            )
            is_sampled = mix_bits(mix_bits(doc_ids) + starts) % sample_interval == 0
            pieces = Pieces(
                lengths, pieces.data, pieces.at[is_sampled], pieces.about[is_sampled]
            )
            sizes = pieces.about["size"].astype(np.int64)
            yield pa.record_batch(
                {"anchor": pieces.keys().view(np.int64), "size": sizes}
            )

    anchor_stats = checkpointed(
        texts.mapInArrow(sample_anchors, "anchor long, size long")
        .groupBy("anchor")
        .agg(
            (count("*") * sample_interval >= skew_threshold).alias("is_crowded"),
            F.sum("size").alias("in_pieces"),
            F.sum((col("size") - lengths.window + 1) * lengths.window).alias("singly"),
        )
    )
    (sampled_bytes,) = anchor_stats.agg(
        F.sum(expr("if(is_crowded, singly, in_pieces)"))
    ).first()
    return (
        build_bitmap(anchor_stats.where("is_crowded"), "anchor"),
        (sampled_bytes or 0) * sample_interval,
    )


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch],
    lengths: WindowLengths,
    hot_anchors: np.ndarray | None,
) -> Iterator[Pieces]:
    slices = (
        (doc_id, start, chunk)
        for doc_id, text in iter_rows(batches)
        for start, chunk in byte_slices(text, lengths.window)
    )
    for slice_batch in batch_by_size(
        slices, lambda text_slice: len(text_slice[-1]), SLICE_BYTES // 2
    ):
        yield Pieces.cut(slice_batch, lengths, hot_anchors)


def _split_buckets(
    packed_pieces: DataFrame, lengths: WindowLengths, num_salts: int, num_buckets: int
) -> DataFrame:
    """Split each bucket by the next radix digit, salting it as it is too large to read at once."""

    def reassign_buckets(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [_pack_pieces(_unpack_pieces(group, lengths), num_buckets)]
        )

    salted = packed_pieces.withColumn("share", pmod(xxhash64("about"), num_salts))
    return salted.groupBy("bucket", "share").applyInArrow(
        reassign_buckets, _PACKED_PIECES_SCHEMA
    )


def _pack_pieces(pieces: Pieces, num_buckets: int) -> pa.RecordBatch:
    columns = zip(*pieces.combined().packed(num_buckets))
    return pa.record_batch(list(map(pa.array, columns)), ["bucket", "about", "text"])


def _unpack_pieces(packed_pieces: pa.Table, lengths: WindowLengths) -> Pieces:
    metadata, texts = (
        (value.as_py() for value in packed_pieces[name]) for name in ("about", "text")
    )
    return Pieces.unpacked(metadata, texts, lengths)


def _merged(spans: list[int]) -> list[tuple[int, int]]:
    starts, ends = np.divmod(np.sort(spans), 1 << 32)
    first_indices, ends = merge_spans(starts, ends)
    return list(zip(starts[first_indices].tolist(), ends.tolist()))


def _remove_spans(text: bytes | None, spans: list[dict] | None) -> bytes | None:
    if spans is None:
        return None
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(text)]
    return b"".join(text[start:end] for start, end in zip(starts, ends))
