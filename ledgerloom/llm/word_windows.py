"""Deduplicate word sequences across a corpus, using a count-min sketch as a prefilter.

Documents are hash-partitioned into blocks of a few megabytes, and each block is read three times:

1. Sketch the block's window counts. The sketches are merged, and can only overestimate.
2. Shuffle the windows with an estimated count of at least two and group them by their exact words.
   All but the first in a group are duplicates, so an overestimate costs time but not correctness.
3. Remove the duplicate spans from the block's texts.

Identical windows are co-located by their anchor, the minimum hash of their short n-grams. Adjacent
windows usually share an anchor too, and are then shuffled as a single run of words. A window
already seen in its own block is a known duplicate, so its words are not shuffled, which shrinks
large duplicate groups. The sketch also counts anchors: to limit skew, windows with a hot anchor are
partitioned by their own hash instead.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import compress, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, pmod
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from ledgerloom.llm.arrays import mix_bits, find_runs, sliding_min
from ledgerloom.llm.corpus import doc_key
from ledgerloom.llm.count_min import PARTIAL_SKETCH_SCHEMA, CountMinSketch
from ledgerloom.llm.texts import (
    as_bytes,
    batch_by_size,
    iter_rows,
    shingles,
    word_slices,
)
from ledgerloom.session import get_shuffle_partitions

WINDOW_WORDS = 20
BLOCK_BYTES = 8 * 1024 * 1024
HOT_ANCHOR_RUNS = 10_000

_ANCHOR_WORDS = 6
_MAX_TRACKED_WINDOWS = 400_000
_ROWS_PER_BATCH = 8_192

_KEY_SCHEMA = pa.schema(
    {"lacks_id": pa.bool_(), "doc_id": pa.int64(), "text_hash": pa.int64()}
)
_OFFSETS_SCHEMA = pa.schema({"start": pa.int64(), "end": pa.int64()})
# A span of words in a document. The document is identified by its index within its block.
_SPAN_SCHEMA = pa.schema([("block", pa.int32()), ("doc", pa.int32()), *_OFFSETS_SCHEMA])
# ``words`` is null if every window in the run is a known duplicate.
_RUN_SCHEMA = pa.schema(
    [("anchor", pa.int64()), ("words", pa.binary()), *_SPAN_SCHEMA, *_KEY_SCHEMA]
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "spans": pa.list_(pa.struct(_OFFSETS_SCHEMA)),
        "kept": pa.binary(),
    }
)


def remove_repeated_windows(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    crowded_runs: int = HOT_ANCHOR_RUNS,
) -> DataFrame:
    """Remove duplicate word windows, keeping the first occurrence of each.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` and ``kept`` per document.

    A word is removed if it is part of ``window`` consecutive words that also start earlier in the
    input: in a document with a smaller id, or earlier in the same document. Words are split on
    ASCII whitespace and compared exactly. Spans are zero-based, end-exclusive word offsets;
    ``kept`` is the remaining words joined by single spaces.

    A null text has no words, and nothing is removed from a text shorter than the window. Long texts
    are processed in slices, which does not affect the result. Rows with the same id and text yield
    one output row. Different texts with the same id are ordered by hash, and null ids sort last.
    ``block_bytes`` and ``crowded_runs`` affect only performance.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    cores = docs.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(math.ceil(total_bytes / block_bytes), cores)
    n_partitions = min(n_blocks, get_shuffle_partitions(docs.sparkSession))
    # One counter per byte of text gives a load factor of about one sixth.
    sketch = CountMinSketch(n_blocks, total_bytes // n_blocks + 1)
    deduplicator = _WindowDeduplicator(window, crowded_runs, sketch)

    def group_by_block(df: DataFrame) -> GroupedData:
        return df.repartitionById(n_partitions, "block").groupBy("block")

    # All three passes run in one query, so they reuse this single shuffle of the texts.
    blocks = (
        docs.select(doc_key(), as_bytes().alias("text"))
        .select(pmod(F.hash("doc_key"), n_blocks).alias("block"), "doc_key.*", "text")
        .repartitionById(n_partitions, "block")
        .dropDuplicates(["block", *_KEY_SCHEMA.names])
        .groupBy("block")
    )
    estimates = sketch.merged(
        blocks.applyInArrow(
            lambda block: deduplicator.sketch(block), PARTIAL_SKETCH_SCHEMA
        )
    )
    candidates = blocks.cogroup(group_by_block(estimates)).applyInArrow(
        lambda block, merged_sketch: deduplicator.suspects(block, merged_sketch),
        from_arrow_schema(_RUN_SCHEMA),
    )
    repeats = (
        candidates.repartition("anchor")
        .sortWithinPartitions("anchor", *_KEY_SCHEMA.names, "start")
        .drop(*_KEY_SCHEMA.names)
        .mapInArrow(deduplicator.repeats, from_arrow_schema(_SPAN_SCHEMA))
    )
    deduplicated = blocks.cogroup(group_by_block(repeats)).applyInArrow(
        _remove_spans_from_block, from_arrow_schema(_RESULT_SCHEMA)
    )
    return deduplicated.withColumn("kept", col("kept").cast("string"))


@dataclass(frozen=True)
class _WindowDeduplicator:
    """Executor-side logic for finding duplicate windows."""

    window: int
    crowded_runs: int
    counts: CountMinSketch

    def sketch(self, block: pa.Table) -> pa.Table:
        """Sketch the counts of a block's windows and of its runs of windows sharing an anchor."""
        items = [np.empty(0, np.uint64)]
        for *_, hashes, anchors in self._slices(block):
            items += [hashes, anchors[find_runs(anchors)[0]]]
        return self.counts.sketch(block["block"][0].as_py(), np.concatenate(items))

    def suspects(self, block: pa.Table, merged_sketch: pa.Table) -> pa.Table:
        """Return a block's runs of windows that the merged sketch flags as candidate duplicates."""
        return pa.Table.from_batches(
            _to_record_batches(self._suspect_runs(block, merged_sketch), _RUN_SCHEMA),
            _RUN_SCHEMA,
        )

    def repeats(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Return the duplicate spans in runs that are sorted by anchor, then by corpus position."""
        groups = groupby(iter_rows(batches), itemgetter(0))
        return _to_record_batches(
            (span for _, group in groups for span in self._repeats_among(group)),
            _SPAN_SCHEMA,
        )

    def _slices(self, block: pa.Table) -> Iterator[tuple]:
        """Yield (document index, key, offset, words, window hashes, anchors) in corpus order."""
        multipliers = mix_bits(np.arange(1, self.window + 1, dtype=np.uint64)) | 1
        ngram_multipliers = multipliers[:_ANCHOR_WORDS]
        for doc_index, (*key, text) in enumerate(_iter_sorted_documents(block)):
            for offset, words in word_slices(text, self.window):
                if len(words) >= self.window:
                    word_hashes = np.fromiter(
                        map(xxh3_64_intdigest, words), np.uint64, len(words)
                    )
                    min_hashes = sliding_min(
                        np.correlate(word_hashes, ngram_multipliers),
                        self.window - len(ngram_multipliers) + 1,
                    )
                    yield doc_index, key, offset, words, np.correlate(
                        word_hashes, multipliers
                    ), mix_bits(min_hashes)

    def _suspect_runs(
        self, block: pa.Table, merged_sketch: pa.Table
    ) -> Iterator[tuple]:
        block_id = block["block"][0].as_py()
        estimate = self.counts.estimator(merged_sketch)
        seen = set()
        for doc_index, key, offset, words, hashes, anchors in self._slices(block):
            positions = np.flatnonzero(estimate(hashes) > 1)
            if not len(positions):
                continue
            if len(seen) > _MAX_TRACKED_WINDOWS:
                seen.clear()
            windows = (
                b" ".join(words[pos : pos + self.window]) for pos in positions.tolist()
            )
            is_seen = np.array(_check_and_mark_seen(windows, seen))
            use_window_hash = is_seen | (
                estimate(anchors[positions]) >= self.crowded_runs
            )
            shuffle_keys = np.where(
                use_window_hash, hashes[positions], anchors[positions]
            ).view(np.int64)
            is_boundary = (np.diff(positions) > 1) | np.diff(is_seen)
            is_boundary |= (shuffle_keys[1:] != shuffle_keys[:-1]) & ~is_seen[1:]
            is_start = np.append(True, is_boundary)
            is_end = np.append(is_boundary, True)
            columns = (
                shuffle_keys[is_start],
                is_seen[is_start],
                positions[is_start],
                positions[is_end] + self.window,
            )
            for shuffle_key, already_seen, start, end in zip(
                *(column.tolist() for column in columns)
            ):
                payload = None if already_seen else b" ".join(words[start:end])
                yield shuffle_key, payload, block_id, doc_index, offset + start, offset + end, *key

    def _repeats_among(self, group: Iterable[tuple]) -> Iterator[tuple]:
        seen: set[bytes] = set()
        for _, words, block_id, doc_index, start, end in group:
            if words is None or words in seen:
                yield block_id, doc_index, start, end
                continue
            duplicate_flags = _check_and_mark_seen(
                shingles(words.split(), self.window), seen
            )
            seen.add(words)
            for is_duplicate, run in groupby(duplicate_flags):
                next_start = start + len(list(run))
                if is_duplicate:
                    yield block_id, doc_index, start, next_start + self.window - 1
                start = next_start


def _check_and_mark_seen(windows: Iterable[bytes], seen: set[bytes]) -> list[bool]:
    """Return whether each window is already in ``seen``, adding it if not."""
    return [window in seen or bool(seen.add(window)) for window in windows]


def _remove_spans_from_block(block: pa.Table, repeats: pa.Table) -> pa.Table:
    """Merge overlapping or adjacent duplicate spans and remove them from a block's documents."""
    spans: list[list[tuple[int, int]]] = [[] for _ in range(len(block))]
    sorted_repeats = repeats.drop_columns("block").sort_by(
        [("doc", "ascending"), ("start", "ascending")]
    )
    for doc_index, start, end in zip(
        *(column.to_numpy().tolist() for column in sorted_repeats.columns)
    ):
        if spans[doc_index] and start <= spans[doc_index][-1][1]:
            start = spans[doc_index].pop()[0]
        spans[doc_index].append((start, end))
    docs = zip(_iter_sorted_documents(block), spans)
    rows = (
        _remove_spans_from_document(doc_id, text, doc_spans)
        for (_, doc_id, _, text), doc_spans in docs
    )
    return pa.Table.from_batches(
        _to_record_batches(rows, _RESULT_SCHEMA), _RESULT_SCHEMA
    )


def _remove_spans_from_document(
    doc_id: int | None, text: bytes, spans: list[tuple[int, int]]
) -> tuple:
    kept_slices = []
    boundaries = np.array(spans).ravel()
    for offset, words in word_slices(text):
        n_words = offset + len(words)
        if spans:
            keep_mask = (
                boundaries.searchsorted(np.arange(offset, n_words), "right") % 2 == 0
            )
            words = compress(words, keep_mask.tolist())
        kept_slices.append(b" ".join(words))
    n_removed = sum(end - start for start, end in spans)
    return doc_id, n_words, n_removed, spans, b" ".join(filter(None, kept_slices))


def _iter_sorted_documents(block: pa.Table) -> Iterator[tuple]:
    """Iterate over the key and text of each document in a block, in corpus order."""
    sorted_block = block.sort_by([(name, "ascending") for name in _KEY_SCHEMA.names])
    return iter_rows(sorted_block.select([*_KEY_SCHEMA.names, "text"]).to_batches())


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batch_by_size(rows, lambda _: 1, _ROWS_PER_BATCH):
        yield pa.record_batch(list(zip(*batch)), schema)
