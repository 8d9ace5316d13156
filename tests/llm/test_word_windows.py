import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.arrays import mix_bits
from ledgerloom.llm.count_min import MAX_COUNT, CountMinSketch
from ledgerloom.llm.word_windows import remove_repeated_windows
from tests.llm.corpora import (
    make_document,
    create_corpus_df,
    make_documents,
    make_edge_case_rows,
    prose,
)
from tests.support import assert_same_rows, run_duckdb_query, collect_rows


def reference_window_dedup(rows, window):
    seen = set()
    documents = {(row["doc_id"], row["text"] or "") for row in rows}
    for doc_id, text in sorted(documents, key=lambda doc: (doc[0] is None, doc[0])):
        words, removed = text.encode().split(), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        starts = sorted(index for index in removed if index - 1 not in removed)
        ends = sorted(index + 1 for index in removed if index + 1 not in removed)
        yield {
            "doc_id": doc_id,
            "n_words": len(words),
            "n_removed": len(removed),
            "spans": [{"start": start, "end": end} for start, end in zip(starts, ends)],
            "kept": b" ".join(
                word for index, word in enumerate(words) if index not in removed
            ).decode(),
        }


def generate_overlapping_texts(count):
    """Yield texts built from random slices of a few shared passages, with mixed whitespace."""
    rng = random.Random(5)
    passages = [prose(seed, 70).split() for seed in range(6)]
    for seed in range(count):
        words = []
        for _ in range(rng.randint(1, 4)):
            start = rng.randrange(50)
            words += rng.choice(passages)[start : start + rng.randint(18, 45)]
            words += prose(1000 + seed, 30).split()[: rng.randrange(25)]
        yield "".join(word + rng.choice([" ", " ", "\n", "\t\x0b "]) for word in words)


@pytest.mark.parametrize("width", [1, 50, 20_000])
def test_merged_sketch_never_underestimates(width):
    rng = np.random.default_rng(1)
    sketch = CountMinSketch(shards=3, width=width)
    blocks = [
        mix_bits(rng.integers(1, 30_000, 2_000).astype(np.uint64)) for _ in range(4)
    ]
    blocks.append(np.full(MAX_COUNT + 5, blocks[0][0]))
    exact_counts = Counter(np.concatenate(blocks).tolist())
    partial_sketches = pa.concat_tables(
        sketch.sketch(block_id, block) for block_id, block in enumerate(blocks)
    )
    shards = (
        partial_sketches.filter(partial_sketches["shard"].to_numpy() == shard)
        for shard in range(3)
    )
    merged = pa.concat_tables(map(sketch.merge_shard, shards))
    for block_id, block in enumerate(blocks):
        estimates = sketch.estimator(
            merged.filter(merged["block"].to_numpy() == block_id)
        )(block)
        capped_counts = np.minimum(
            [exact_counts[item] for item in block.tolist()], MAX_COUNT
        )
        assert (estimates >= capped_counts).all()
        assert width < 20_000 or (estimates > capped_counts).mean() < 0.01


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"block_bytes": 20_000},
        {"crowded_runs": 3},
        {"window": 1},
        {"window": 4, "crowded_runs": 1},
    ],
)
def test_matches_sequential_dedup_for_any_settings(spark, settings):
    repetitive_doc = make_document(110, prose(110, 14_000) * 3 + " ha" * 50)
    rows = [
        *make_documents(generate_overlapping_texts(80)),
        *make_edge_case_rows(),
        repetitive_doc,
    ]
    expected = reference_window_dedup(rows, settings.get("window", 20))
    assert_same_rows(
        remove_repeated_windows(create_corpus_df(spark, rows), **settings), expected
    )


def test_windows_match_on_original_text_without_normalization(spark):
    texts = [
        "a b c",
        "a b c d",
        "b c d",
        "A b c",
        "a b\xa0c",
        "x a",
        "b c",
        "z z z z z",
    ]
    deduped_df = remove_repeated_windows(
        create_corpus_df(spark, make_documents(texts)), 3
    ).orderBy("doc_id")
    assert [row["kept"] for row in collect_rows(deduped_df)] == [
        "a b c",
        "d",
        "",
        *texts[3:7],
        "z",
    ]


def test_texts_sharing_doc_id_keep_one_copy_of_overlap(spark):
    rows = [make_document(1, f"{prose(1)} {suffix}") for suffix in ("left", "right")]
    deduped_df = remove_repeated_windows(create_corpus_df(spark, rows))
    assert sorted(row["n_removed"] for row in collect_rows(deduped_df)) == [0, 60]


def test_plan_shuffles_texts_once_without_broadcast(spark, sample):
    deduped_df = remove_repeated_windows(
        spark.read.parquet(f"{sample.path}/documents.parquet")
    )
    deduped_df.collect()
    plan = (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan")[0]
    )
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (1, 2)
    assert "Broadcast" not in plan


def test_empty_input_returns_no_rows(spark):
    assert not collect_rows(remove_repeated_windows(create_corpus_df(spark, [])))


def test_job_matches_reference_sql(spark, sample):
    expected = run_duckdb_query(sample, queries.REPEATED_WINDOWS_SQL)
    assert any(0 < row["n_removed"] < row["n_words"] for row in expected)
    assert_same_rows(queries.repeated_windows(spark, sample.path), expected)
