"""Binary shards of token ids, encoded so that the most frequent tokens use the fewest bytes.

``ranks/`` is a Parquet table mapping each used ``token_id`` to its frequency ``rank``. The files in
``shards/``, ordered by name, store the ranks in Stream VByte. Each file is a sequence of blocks:

    header      ``HEADER_FORMAT``, including the token count of all preceding blocks and files
    documents   one ``DOCUMENT_DTYPE`` record per document
    control     the control bytes; each document starts a new one so it can be decoded on its own
    data        the data bytes
    0x0A

Blocks are written with Spark's text writer, which appends that newline and names files ``.txt``.
This lets them use Spark's normal commit protocol, on any file system and safely under task retries.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, monotonically_increasing_id, xxhash64

from ledgerloom.llm import stream_vbyte
from ledgerloom.llm.ranges import with_range_partition_id
from ledgerloom.llm.texts import batch_by_size, apply_per_row, iter_rows
from ledgerloom.llm.tokenizing import Vocabulary
from ledgerloom.session import scratch_folder, get_shuffle_partitions

END_ID = 1
BLOCK_BYTES = 1 << 20
BLOCKS_PER_FILE = 32

MAGIC = b"SVB1"
HEADER_FORMAT = (
    "<4sQIII"  # magic, token offset, document count, control length, data length
)
DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("lacks_id", "?"), ("n_tokens", "<u4"), ("n_data", "<u4")]
)


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer: str | None = None,
    order: Column | str = "doc_id",
    end_id: int = END_ID,
    block_bytes: int = BLOCK_BYTES,
) -> None:
    """Tokenize each row's text, append ``end_id``, and write the token ids to a new folder.

    Rows are sorted by the numeric ``order``, nulls first, with ties broken by id and then by token
    hash. Tied rows are spread across tasks to avoid skew. Null or empty texts produce only the end
    id, long texts are not truncated, and duplicate rows are all written.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary(spark, tokenizer, end_id)
    id_type = vocabulary.id_type
    num_partitions = get_shuffle_partitions(spark)
    tokenized = (
        docs.select(order, col("doc_id").cast("long"), vocabulary.ids("text"))
        .toDF("order", "doc_id", "ids")
        .withColumn("n_tokens", (length("ids") / id_type.itemsize).cast("long"))
        .withColumns(
            {"content": xxhash64("ids"), "copy": monotonically_increasing_id()}
        )
    )
    with scratch_folder(spark) as scratch_dir:
        # Ranks depend on the whole corpus, so stage the ids on disk to avoid tokenizing twice.
        tokenized.write.parquet(scratch_dir, compression="zstd")
        tokenized = spark.read.schema(tokenized.schema).parquet(scratch_dir)
        tokenized = with_range_partition_id(
            tokenized, "order", num_partitions, ties=["doc_id", "content", "copy"]
        )

        ranks = _rank_tokens_by_frequency(tokenized, id_type, vocabulary.size)
        spark.createDataFrame(ranks).coalesce(1).write.parquet(f"{folder}/ranks")
        id_to_rank = np.zeros(vocabulary.size, np.uint32)
        id_to_rank[ranks["token_id"].to_numpy()] = ranks["rank"].to_numpy()
        encoded_ranks = apply_per_row(
            lambda ids: stream_vbyte.encode(
                id_to_rank.take(np.frombuffer(ids, id_type))
            ),
            "control binary, data binary",
            "ids",
        )
        pack = partial(
            _pack_blocks,
            starts=_compute_range_offsets(tokenized),
            block_bytes=block_bytes,
        )
        (
            tokenized.select(
                "range",
                "order",
                "doc_id",
                "content",
                "n_tokens",
                encoded_ranks.alias("coded"),
            )
            .repartitionById(num_partitions, "range")
            .sortWithinPartitions("range", "order", "doc_id", "content")
            .select("range", "doc_id", "n_tokens", "coded.*")
            .mapInArrow(pack, "block binary")
            .select(col("block").cast("string"))
            .write.option("maxRecordsPerFile", BLOCKS_PER_FILE)
            .text(f"{folder}/shards", compression="none")
        )


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` per written row.

    ``ids`` holds the original tokenizer ids, packed as little-endian unsigned 32-bit integers.
    """
    ranks = spark.read.parquet(f"{folder}/ranks").toArrow().sort_by("rank")
    rank_to_id = ranks["token_id"].to_numpy().astype("<u4")

    def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                yield from decode_shard(memoryview(content.as_buffer()), rank_to_id)

    files = spark.read.format("binaryFile").load(f"{folder}/shards").select("content")
    return files.mapInArrow(
        decode_files, "doc_id long, start long, n_tokens long, ids binary"
    )


def decode_shard(
    content: bytes | memoryview, rank_to_id: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield one batch of documents per block of a shard. ``rank_to_id`` maps ranks to token ids."""
    offset = 0
    while offset < len(content):
        magic, token_offset, num_documents, control_size, data_size = (
            struct.unpack_from(HEADER_FORMAT, content, offset)
        )
        sizes = [
            offset + struct.calcsize(HEADER_FORMAT),
            num_documents * DOCUMENT_DTYPE.itemsize,
            control_size,
            data_size,
        ]
        documents_start, control_start, data_start, end = accumulate(sizes)
        if magic != MAGIC or end >= len(content):
            raise ValueError(f"No whole block of token ids starts at byte {offset}.")
        documents = np.frombuffer(
            content[documents_start:control_start], DOCUMENT_DTYPE
        )
        ids = rank_to_id.take(
            stream_vbyte.decode(
                content[control_start:data_start], content[data_start:end]
            )
        )
        counts = documents["n_tokens"].astype(np.int64)
        padded_counts = -(-counts // 4) * 4
        starts = np.cumsum(padded_counts) - padded_counts
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=documents["lacks_id"].copy()
                ),
                "start": token_offset + np.cumsum(counts) - counts,
                "n_tokens": counts,
                "ids": [
                    ids[start : start + n].tobytes() for start, n in zip(starts, counts)
                ],
            }
        )
        offset = end + 1


def _rank_tokens_by_frequency(
    tokenized: DataFrame, id_type: np.dtype, vocab_size: int
) -> pa.Table:
    """Rank tokens by descending frequency, then by id. Collects at most ``vocab_size`` rows."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for block in batch_by_size(
            (ids for (ids,) in iter_rows(batches)), len, BLOCK_BYTES
        ):
            counts += np.bincount(
                np.frombuffer(b"".join(block), id_type), minlength=vocab_size
            )
        yield pa.record_batch(
            {"token_id": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    totals = (
        tokenized.select("ids")
        .mapInArrow(count_tokens, "token_id long, n long")
        .groupBy("token_id")
        .agg(F.sum("n").alias("occurrences"))
        .toArrow()
        .sort_by([("occurrences", "descending"), ("token_id", "ascending")])
    )
    return totals.append_column("rank", pa.array(np.arange(len(totals))))


def _compute_range_offsets(tokenized: DataFrame) -> dict[int, int]:
    """Return the starting token offset of each range partition, one entry per write task."""
    totals = dict(sorted(tokenized.groupBy("range").agg(F.sum("n_tokens")).collect()))
    return dict(zip(totals, accumulate(totals.values(), initial=0)))


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], starts: Mapping[int, int], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for range_id, rows in groupby(iter_rows(batches), itemgetter(0)):
        token_offset = starts[range_id]
        for block in batch_by_size(
            rows, lambda row: DOCUMENT_DTYPE.itemsize + len(row[-1]), block_bytes
        ):
            _, doc_ids, counts, control_chunks, data_chunks = zip(*block)
            documents = [
                (doc_id or 0, doc_id is None, count, len(data))
                for doc_id, count, data in zip(doc_ids, counts, data_chunks)
            ]
            control, data = b"".join(control_chunks), b"".join(data_chunks)
            header = struct.pack(
                HEADER_FORMAT, MAGIC, token_offset, len(block), len(control), len(data)
            )
            packed = (
                header + np.array(documents, DOCUMENT_DTYPE).tobytes() + control + data
            )
            yield pa.record_batch({"block": [packed]})
            token_offset += sum(counts)
