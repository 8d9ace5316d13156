"""Language identification using bit-sliced Bloom filters of n-grams, one per language.

The filters share their slots, and each slot holds one bit per language. The AND of an n-gram's
slots is therefore a bitmask of the languages that contain it. A text's hits are counted per
language and corrected for each filter's false positive rate, and the highest count is selected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count_if,
    desc,
    explode,
    expr,
    shiftright,
)

from ledgerloom.functions.columns import constant_map
from ledgerloom.llm.arrays import mix_bits, uint64_windows
from ledgerloom.llm.texts import (
    SLICE_BYTES,
    as_string,
    batch_by_size,
    apply_per_row,
    iter_rows,
)
from ledgerloom.operators.relational import checkpoint_with_metrics
from ledgerloom.session import checkpointed

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Size cap for the broadcast filters. At the cap, false positives increase but no n-gram is lost.
MAX_FILTER_BYTES = 32 * 1024 * 1024

_SLOTS_PER_NGRAM = 32
_NGRAM_BYTES = (3, 5)
_PROBE_SHIFTS = (0, 32)
_FOREIGN_NGRAM_RATIO = 4
_NGRAM_BATCH_SIZE = 1 << 21
_LETTER_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_SPACES = re.compile(rb"  +")
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


class LanguageFilters(NamedTuple):
    """Languages (most frequent first), a language bitmask per slot, and false positive rates."""

    languages: list[str]
    masks: np.ndarray
    false_positive_rates: np.ndarray


def fit_language_filters(
    docs: DataFrame, slots: int | None = None, most_languages: int = MAX_LANGUAGES
) -> LanguageFilters:
    """Build the Bloom filters from all texts whose ``lang`` is not null.

    A language's filter contains all its n-grams except those several times more frequent in another
    language. Otherwise, quotations would eventually add every n-gram to every filter. ``slots``
    must be a power of two and by default is sized for the language with the most n-grams. Exceeding
    ``most_languages`` raises ``ValueError`` instead of dropping languages.
    """
    if slots is not None and slots.bit_count() != 1:
        raise ValueError("The number of slots must be a power of two.")
    counts = checkpointed(
        docs.where(col("lang").isNotNull())
        .select(as_string("lang").alias("lang"), as_string().alias("text"))
        .mapInArrow(_count_ngrams, "lang string, ngram long, n long")
        .groupBy("lang", "ngram")
        .agg(F.sum("n").alias("n"))
    )
    totals_df = (
        counts.groupBy("lang").agg(F.sum("n").alias("n")).orderBy(desc("n"), "lang")
    )
    totals = dict(totals_df.take(most_languages + 1))
    if len(totals) > most_languages:
        raise ValueError(f"There are more than {most_languages} languages.")

    lang, share = col("lang"), col("share")
    lang_index = constant_map({name: i for i, name in enumerate(totals)}, "int")[lang]
    selected_ngrams, _, *vocab_sizes = checkpoint_with_metrics(
        counts.withColumn("share", col("n") / constant_map(totals, "long")[lang])
        .withColumn("greatest", F.max(share).over(Window.partitionBy("ngram")))
        .where(share * _FOREIGN_NGRAM_RATIO >= col("greatest"))
        .select(lang_index.alias("number"), "ngram"),
        *(count_if(col("number") == i) for i in range(len(totals))),
    )
    mask_bytes = max(-(-len(totals) // 8), 1)
    target_slots = min(
        _SLOTS_PER_NGRAM * max([1, *vocab_sizes]), MAX_FILTER_BYTES // mask_bytes
    )
    slots = slots or 1 << target_slots.bit_length() - 1
    probes = [
        shiftright("ngram", shift).bitwiseAND(slots - 1) for shift in _PROBE_SHIFTS
    ]
    bit_positions = array(*(slot * 8 * mask_bytes + col("number") for slot in probes))
    nonzero_words = (
        selected_ngrams.select(explode(bit_positions).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("word"))
        .agg(bit_or(expr("shiftleft(1L, int(bit % 64))")).alias("bits"))
        .toArrow()
    )
    words = np.zeros(-(-slots * mask_bytes // 8), "<i8")
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    masks = words.view(np.uint8)[: slots * mask_bytes].reshape(slots, mask_bytes)
    fill_ratios = _count_language_hits(masks, len(totals)) / slots
    return LanguageFilters(list(totals), masks, fill_ratios ** len(_PROBE_SHIFTS))


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Predict each row's language, returning ``doc_id``, ``lang_pred`` and ``score``.

    ``score`` is the predicted language's share of the corrected hit counts. The result is ``und``
    with a score of 0 if the text has no letters or no languages were fitted. Ties are broken by the
    larger amount of training text, then by name. Long texts are not truncated.
    """
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(tuple(filters))
    prediction = apply_per_row(
        lambda text: _predict_language(text, *broadcast_filters.value),
        "lang_pred string, score double",
        as_string(),
    )
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def _ngram_hashes(text: str) -> Iterator[np.ndarray]:
    """Yield byte n-gram hashes of the lowercased text, with a single space around each word."""
    windows = uint64_windows(
        _SPACES.sub(b" ", f" {text.lower()} ".encode().translate(_LETTER_BYTES))
    )
    for length in _NGRAM_BYTES:
        valid_windows = windows[: max(len(windows) - length + 1, 0)]
        for start in range(0, len(valid_windows), SLICE_BYTES):
            yield mix_bits(
                valid_windows[start : start + SLICE_BYTES] >> 64 - 8 * length
            ).view(np.int64)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, rows in groupby(iter_rows([batch.sort_by("lang")]), itemgetter(0)):
            hashes = (chunk for _, text in rows for chunk in _ngram_hashes(text))
            for hash_batch in batch_by_size(hashes, len, _NGRAM_BATCH_SIZE):
                ngrams, counts = np.unique(
                    np.concatenate(hash_batch), return_counts=True
                )
                langs = pa.repeat(lang, len(ngrams))
                yield pa.record_batch({"lang": langs, "ngram": ngrams, "n": counts})


def _count_language_hits(masks: np.ndarray, n_languages: int) -> np.ndarray:
    """Count the masks in which each language's bit is set."""
    histograms = np.array(
        [np.bincount(column, minlength=256) for column in masks.T], float
    )
    return (histograms.reshape(-1, 256) @ _BITS_OF_BYTE).ravel()[:n_languages]


def _predict_language(
    text: str, languages: list[str], masks: np.ndarray, false_positive_rates: np.ndarray
) -> tuple[str, float]:
    if not languages or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    hits, n_ngrams = np.zeros(len(languages)), 0
    for hashes in _ngram_hashes(text):
        probed_masks = [
            masks.take(hashes >> shift & len(masks) - 1, axis=0)
            for shift in _PROBE_SHIFTS
        ]
        hits += _count_language_hits(np.bitwise_and(*probed_masks), len(languages))
        n_ngrams += len(hashes)
    excess_hits = np.maximum(hits - n_ngrams * false_positive_rates, 0)
    corrected_hits = excess_hits / np.maximum(1 - false_positive_rates, 1e-9)
    best_index = corrected_hits.argmax()
    return languages[best_index], corrected_hits[best_index] / (
        corrected_hits.sum() or 1
    )
