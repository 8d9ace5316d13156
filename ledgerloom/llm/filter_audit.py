"""Overlap audit of five document filters, maintained by a stateful stream with retractions.

Each document has a bitmask of the filters it fails, and the audit is derived from document counts
per part and mask. Four bits depend only on the text. The fifth flags a duplicate: a smaller id has
the same text. That id may arrive in any later file, so Spark's state store tracks the minimum id
seen for each text digest and the mask it was counted under. When a smaller id arrives, the old
counts are retracted from their part's counters and added back with the duplicate bit set.

No text is shuffled, and each task pre-aggregates its duplicates before the stateful operator.
"""

from __future__ import annotations

import math
import posixpath
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations
from string import ascii_uppercase

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_min,
    coalesce,
    col,
    explode,
    getbit,
    lit,
    pmod,
    position,
    sequence,
    sha2,
    size,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState

from ledgerloom.llm.texts import as_bytes, as_string, apply_per_row, word_slices
from ledgerloom.session import checkpointed
from ledgerloom.sources.filesystem import Location
from ledgerloom.sources.history import read_before_batch
from ledgerloom.sources.outputs import OutputFolder

FILTERS = "ABCDE"
NUM_BATCHES = 4

# Python call overhead is far higher per state key than per text, so texts are bucketed by key.
TEXTS_PER_KEY = 1_024

_DUPLICATE_BIT = 1 << FILTERS.index("E")
_COUNT_COLUMNS = ["documents", "good", "toxic"]
_COUNTER_SCHEMA = "part string, mask int, documents long, good long, toxic long"
_CANDIDATE_KEY = ["digest", "doc_id", "part", "mask"]
_STATE_SCHEMA = """
    digest array<string>, doc_id array<long>, part array<string>, mask array<int>,
    documents array<long>, good array<long>, toxic array<long>"""
_MAX_DOC_ID = 2**63 - 1
_CAPITALS = ascii_uppercase.encode()
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class TextFilters:
    """Thresholds for filters A to D. Filter E, the duplicate filter, has none."""

    least_words: int = 200
    least_distinct_percent: int = 50
    most_capital_percent: int = 3
    symbols: str = "#$%&*|"

    def mask(self, text: bytes) -> int:
        """Return the bitmask of failed filters, with filter A as the least significant bit."""
        n_words, distinct_words = 0, set()
        for _, words in word_slices(text):
            n_words += len(words)
            distinct_words.update(words)
        n_code_points = len(text.translate(None, _CONTINUATION_BYTES))
        n_capitals = len(text) - len(text.translate(None, _CAPITALS))
        failures = [
            n_words < self.least_words,
            100 * len(distinct_words) < self.least_distinct_percent * n_words,
            100 * n_capitals > self.most_capital_percent * n_code_points,
            any(symbol.encode() in text for symbol in self.symbols),
        ]
        return sum(failed << bit for bit, failed in enumerate(failures))


def count_masks(
    spark: SparkSession,
    input_path: str,
    labels: DataFrame,
    output_dir: str | None = None,
    filters: TextFilters = TextFilters(),
    part_column: str = "lang",
    num_batches: int = NUM_BATCHES,
    expected_documents: int | None = None,
) -> DataFrame:
    """Stream the Parquet file or directory at ``input_path`` and return the final counters.

    The result has one row per ``part`` and ``mask``, counting all ``documents``, those labelled
    with ``quality`` 1 (``good``) and those labelled ``toxic``. Available files are processed in
    about ``num_batches`` micro-batches. A later call with the same ``output_dir`` and filters reads
    only new files. The first call fixes the number of state keys, so pass it ``expected_documents``
    if the input will grow substantially.

    Null texts and parts are treated as empty strings, and long texts are not truncated. Every row
    is counted, and rows tied for a text's minimum id are not duplicates. Null ids sort last.
    Conflicting labels for an id resolve to 1. Empty input yields no counters.
    """
    output = OutputFolder(spark, output_dir)
    source_df = spark.read.parquet(input_path)
    counters = output.table("mask_counters")
    key_count_file = Location(spark, f"{output.path}/state_keys")
    if not key_count_file.exists():
        num_keys = math.ceil((expected_documents or source_df.count()) / TEXTS_PER_KEY)
        key_count_file.create_text(
            str(max(num_keys, spark.sparkContext.defaultParallelism))
        )

    def apply_deltas(deltas: DataFrame, batch_id: int) -> None:
        # State is updated only when the deltas are materialized, so replays must compute them too.
        deltas = checkpointed(_aggregate_counters(deltas))
        counters.replace(
            _aggregate_counters(
                deltas.union(read_before_batch(counters, batch_id, deltas))
            ),
            batch_id,
        )

    stream_df = (
        spark.readStream.schema(source_df.schema)
        .option(
            "maxFilesPerTrigger",
            max(math.ceil(len(source_df.inputFiles()) / num_batches), 1),
        )
        .parquet(_to_stream_path(input_path, source_df))
    )
    evaluated_df = _evaluate_filters(stream_df, labels, filters, part_column)
    evaluated_df = evaluated_df.withColumn(
        "state_key", pmod(xxhash64("digest"), int(key_count_file.read_text()))
    )
    query = (
        evaluated_df.mapInPandas(_preaggregate_duplicates, evaluated_df.schema)
        .groupBy("state_key")
        .applyInPandasWithState(
            _compute_counter_deltas,
            _COUNTER_SCHEMA,
            _STATE_SCHEMA,
            "update",
            "NoTimeout",
        )
        .writeStream.outputMode("update")
        .foreachBatch(apply_deltas)
        .trigger(availableNow=True)
        .start(checkpointLocation=f"{output.path}/progress")
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return (
        counters.read()
        if counters.exists()
        else spark.createDataFrame([], _COUNTER_SCHEMA)
    )


def audit_orders(counters: DataFrame) -> DataFrame:
    """Compute metrics per ``part``, ``filter_order`` and ``step``, including zero counts.

    ``kept`` counts the documents remaining after the step. Documents that fail the step's filter
    are either ``removed`` by it (including ``good_lost`` and ``toxic_lost``) or ``redundant`` if
    already removed. ``unique_fails`` counts those that fail no other filter, and ``shapley`` sums
    the filter's removals over all orders.
    """
    orders = ["".join(order) for order in permutations(FILTERS)]
    failed_names = (
        when(getbit("mask", lit(bit)) == 1, name) for bit, name in enumerate(FILTERS)
    )
    failed = col("failed")
    step = col("step")
    documents = col("documents")
    failed_steps = transform(
        failed, lambda filter_name: position(filter_name, col("filter_order"))
    )
    removal_step = coalesce(array_min(failed_steps), lit(len(FILTERS) + 1))
    fails_step = array_contains(failed_steps, step)

    def sum_if(condition: Column, count: Column = documents) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    # Each of a document's failed filters comes first in the same number of orders.
    orders_per_filter = try_divide(lit(len(orders)), size(failed)).cast("long")
    return (
        counters.select(
            "part", *_COUNT_COLUMNS, array_compact(array(*failed_names)).alias("failed")
        )
        .withColumn("filter_order", explode(split(lit(" ".join(orders)), " ")))
        .withColumn("step", explode(sequence(lit(1), lit(len(FILTERS)))))
        .groupBy("part", "filter_order", "step")
        .agg(
            sum_if(removal_step > step).alias("kept"),
            sum_if(removal_step == step).alias("removed"),
            sum_if(fails_step & (removal_step < step)).alias("redundant"),
            sum_if(fails_step & (size(failed) == 1)).alias("unique_fails"),
            sum_if(removal_step == step, col("good")).alias("good_lost"),
            sum_if(removal_step == step, col("toxic")).alias("toxic_lost"),
            sum_if(fails_step, documents * orders_per_filter).alias("shapley"),
        )
    )


def _to_stream_path(path: str, source_df: DataFrame) -> str:
    """Convert a single-file path to a glob, since file streams need a directory or a glob."""
    folder, name = posixpath.split(path)
    is_file = [posixpath.basename(file) for file in source_df.inputFiles()] == [name]
    return posixpath.join(folder, f"{{{name}}}") if is_file else path


def _evaluate_filters(
    docs: DataFrame, labels: DataFrame, filters: TextFilters, part_column: str
) -> DataFrame:
    """Return each row's text digest, labels and filter mask, with the duplicate bit still unset."""
    label_flags = labels.groupBy("doc_id").agg(
        F.max((col("quality") == 1).cast("long")).alias("good"),
        F.max((col("toxic") == 1).cast("long")).alias("toxic"),
    )
    return (
        docs.select(
            sha2(as_bytes(), 256).alias("digest"),
            coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID)).alias("doc_id"),
            as_string(part_column).alias("part"),
            apply_per_row(filters.mask, "int", as_bytes()).alias("mask"),
            lit(1).cast("long").alias("documents"),
        )
        .join(label_flags, "doc_id", "left")
        .fillna(0, _COUNT_COLUMNS)
    )


def _preaggregate_duplicates(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep candidate canonical rows and reduce known duplicates to counts with an empty digest."""
    for pdf in frames:
        is_duplicate = _is_duplicate(pdf)
        duplicates = _mark_duplicates(pdf[is_duplicate]).assign(
            digest="", doc_id=0, state_key=pdf.state_key[0]
        )
        yield _sum_by_keys(
            [pdf[~is_duplicate], duplicates], ["state_key", *_CANDIDATE_KEY]
        )


def _compute_counter_deltas(
    _: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Count new rows, then retract any superseded by a smaller id and recount as duplicates."""
    columns = [*_CANDIDATE_KEY, *_COUNT_COLUMNS]
    canonical = [pd.DataFrame(dict(zip(columns, state.get)))] if state.exists else []
    for incoming in frames:
        candidates = pd.concat(
            [*canonical, incoming[incoming.digest != ""]], join="inner"
        )
        is_superseded = _is_duplicate(candidates)
        superseded = candidates[is_superseded]
        retractions = superseded.assign(
            **{name: -superseded[name] for name in _COUNT_COLUMNS}
        )
        canonical = [_sum_by_keys([candidates[~is_superseded]], _CANDIDATE_KEY)]
        state.update(tuple(canonical[0][name].tolist() for name in columns))
        yield _sum_by_keys(
            [incoming, retractions, _mark_duplicates(superseded)], ["part", "mask"]
        )


def _is_duplicate(pdf: pd.DataFrame) -> pd.Series:
    return pdf.doc_id > pdf.groupby("digest", sort=False).doc_id.transform("min")


def _mark_duplicates(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.assign(mask=pdf["mask"] | _DUPLICATE_BIT)


def _sum_by_keys(frames: list[pd.DataFrame], keys: list[str]) -> pd.DataFrame:
    combined = pd.concat([frame[[*keys, *_COUNT_COLUMNS]] for frame in frames])
    return combined.groupby(keys, as_index=False, sort=False).sum()


def _aggregate_counters(counters: DataFrame) -> DataFrame:
    """Sum the counters by part and mask, dropping rows whose counts are all zero."""
    return (
        counters.groupBy("part", "mask")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        .where(" OR ".join(f"{name} != 0" for name in _COUNT_COLUMNS))
    )
