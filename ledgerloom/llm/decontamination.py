"""Benchmark contamination detection using winnowing fingerprints (Schleimer et al., 2003).

Documents and benchmark items both keep the minimum k-gram hash of each word window, so a shared
window yields the same fingerprint at the same word. Each fingerprint carries its context words.
After the join, candidates are expanded to full windows, which must equal an item's window. Results
are therefore exact, full texts are never shuffled, and phrases common on both sides add no pairs.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial
from string import ascii_letters, digits

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    get,
    inline,
    inline_outer,
    least,
    lit,
    posexplode_outer,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from ledgerloom.functions.columns import null_to_empty_array
from ledgerloom.llm.arrays import extend_hashes
from ledgerloom.llm.bitmaps import build_bitmap, might_contain
from ledgerloom.llm.corpus import doc_key, exclude_documents
from ledgerloom.llm.texts import as_bytes, apply_per_row, word_slices
from ledgerloom.operators.relational import join_skewed
from ledgerloom.session import checkpointed

WINDOW_WORDS = 13
NGRAM_WORDS = 7
CONTAMINATION_DENOMINATOR = 20

# Word characters are ASCII letters (lowercased), digits and all non-ASCII bytes.
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte) in ascii_letters + digits else ord(" ")
    for byte in range(256)
).lower()

# A fingerprint, the context ``words`` covering every window around it, and their start position.
_FINGERPRINT_SCHEMA = "struct<fingerprint: long, place: long, words: array<binary>>"
_WINNOWED_SCHEMA = f"n_words long, marks array<{_FINGERPRINT_SCHEMA}>"


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = NGRAM_WORDS,
    contamination_denominator: int = CONTAMINATION_DENOMINATOR,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``spans``, ``contaminated`` per row.

    A word is a hit if it is part of ``window`` consecutive words shared with a benchmark item, or
    of a full match of a shorter item. ``spans`` are zero-based, end-exclusive ranges of hits. A
    document is contaminated if at least ``1 / contamination_denominator`` of its words are hits.

    Texts without words never match. Items with a null id match but are omitted from ``item_ids``,
    which is deduplicated. Long texts and items are not truncated. ``gram``, the number of words per
    fingerprint, affects only performance.
    """
    gram = min(gram, window)
    item_fingerprints = checkpointed(_fingerprint_items(benchmark, window, gram))
    match_lengths = [
        row.needs for row in item_fingerprints.select("needs").distinct().collect()
    ]
    thresholds = sorted(
        {_guarantee_threshold(length, window, gram) for length in match_lengths}
    )
    # This bitmap filters out nearly all corpus fingerprints before the shuffle.
    bitmap = docs.sparkSession.sparkContext.broadcast(
        build_bitmap(item_fingerprints, "fingerprint")
    )
    winnowed = apply_per_row(
        lambda text: _winnow(text, thresholds, gram, window, bitmap.value),
        _WINNOWED_SCHEMA,
        as_bytes(),
    )
    winnowed_docs = checkpointed(
        docs.select(doc_key(), winnowed.alias("doc")).select("doc_key", "doc.*")
    )
    doc_fingerprints = winnowed_docs.select("doc_key", inline("marks"))
    positions = col("places")
    n_hit = size(positions).cast("long")
    return (
        join_skewed(
            winnowed_docs,
            _find_hits(doc_fingerprints, item_fingerprints),
            ["doc_key"],
            "left",
        )
        .withColumn("places", null_to_empty_array("places"))
        .select(
            "doc_key.doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            null_to_empty_array("item_ids").alias("item_ids"),
            _positions_to_spans(positions).alias("spans"),
            ((n_hit > 0) & (contamination_denominator * n_hit >= col("n_words"))).alias(
                "contaminated"
            ),
            "doc_key",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **settings: int
) -> DataFrame:
    """Drop rows that ``compute_benchmark_overlap`` flags as contaminated, keeping all columns."""
    return exclude_documents(
        docs,
        compute_benchmark_overlap(docs, benchmark, **settings).where("contaminated"),
    )


def _guarantee_threshold(n_words: int, window: int, gram: int) -> int:
    """Return the span length guaranteed to contain a fingerprint in an item of ``n_words``."""
    return window if n_words >= window else min(n_words, gram)


def _winnow(
    text: bytes,
    thresholds: Iterable[int],
    gram: int,
    window: int,
    bitmap: np.ndarray | None,
) -> tuple[int, list[tuple]]:
    fingerprints = []
    for offset, words in word_slices(text.translate(_WORD_BYTES), window):
        ngram_hashes = [
            np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        ]
        for length in range(1, gram):
            ngram_hashes.append(
                extend_hashes(ngram_hashes[-1][:-1], ngram_hashes[0][length:])
            )
        for threshold in (length for length in thresholds if 0 < length <= len(words)):
            length = min(threshold, gram)
            hashes = ngram_hashes[length - 1]
            windows = np.lib.stride_tricks.sliding_window_view(
                hashes, threshold - length + 1
            )
            min_positions = windows.argmin(axis=1) + np.arange(len(windows))
            if bitmap is not None:
                min_positions = min_positions[
                    might_contain(bitmap, hashes[min_positions])
                ]
            max_match_length = window if threshold >= gram else threshold
            for pos in dict.fromkeys(min_positions.tolist()):
                start = max(pos + length - max_match_length, 0)
                context = words[start : pos + max_match_length]
                fingerprints.append(
                    (hashes.view(np.int64)[pos], offset + start, context)
                )
    return offset + len(words), fingerprints


def _winnow_item(text: bytes, window: int, gram: int) -> tuple[int, list[tuple]]:
    n_words = len(text.translate(_WORD_BYTES).split(maxsplit=window))
    return _winnow(
        text, [_guarantee_threshold(n_words, window, gram)], gram, window, None
    )


def _fingerprint_items(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    winnowed = apply_per_row(
        partial(_winnow_item, window=window, gram=gram), _WINNOWED_SCHEMA, as_bytes()
    )
    return (
        benchmark.select("item_id", winnowed.alias("item"))
        .select("item_id", "item.n_words", inline_outer("item.marks"))
        .where(col("fingerprint").isNotNull())
        .select(
            "item_id",
            "fingerprint",
            "words",
            least("n_words", lit(window)).alias("needs"),
        )
        .distinct()
    )


def _find_hits(doc_fingerprints: DataFrame, item_fingerprints: DataFrame) -> DataFrame:
    """Return the sorted hit positions (``places``) and item ids for each document with a match.

    Each window references its item list by digest. A window shared by thousands of items, such as
    an instruction, still yields one row per occurrence, and a document looks up each list once.
    """
    candidates = join_skewed(
        doc_fingerprints,
        item_fingerprints.select("fingerprint", "needs").distinct(),
        ["fingerprint"],
    )
    items_by_window = checkpointed(
        _explode_windows(item_fingerprints)
        .groupBy("window")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        .withColumn("list_id", sha2(to_json("item_ids"), 256))
    )
    start = col("place") + col("skipped")
    spans = collect_set(array(start, start + col("needs") - 1))
    hit_positions = flatten(transform(spans, lambda span: sequence(span[0], span[1])))
    hits = (
        join_skewed(
            _explode_windows(candidates), items_by_window.drop("item_ids"), ["window"]
        )
        .groupBy("doc_key")
        .agg(sort_array(array_distinct(hit_positions)), collect_set("list_id"))
        .toDF("doc_key", "places", "lists")
        .select("doc_key", "places", posexplode_outer("lists").alias("nth", "list_id"))
        .withColumn("places", when(col("nth") == 0, col("places")))
    )
    all_item_ids = array_distinct(flatten(collect_list("item_ids")))
    return (
        join_skewed(
            hits,
            items_by_window.drop("window").dropDuplicates(["list_id"]),
            ["list_id"],
        )
        .groupBy("doc_key")
        .agg(
            F.max("places").alias("places"), sort_array(all_item_ids).alias("item_ids")
        )
    )


def _explode_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint's context into one row per sliding ``window`` of ``needs`` words."""
    max_offset = size("words") - col("needs")
    return (
        fingerprints.where(max_offset >= 0)
        .withColumn("skipped", explode(sequence(lit(0), max_offset)))
        .withColumn("window", F.slice("words", col("skipped") + 1, "needs"))
    )


def _positions_to_spans(positions: Column) -> Column:
    starts = F.filter(
        positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
    )
    inclusive_ends = F.filter(
        positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return zip_with(
        starts,
        inclusive_ends,
        lambda start, last: struct(start.alias("start"), (last + 1).alias("end")),
    )
