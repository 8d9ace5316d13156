import hashlib
import random
import re
from itertools import compress

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_digest

from ledgerloom.llm.arrays import uint64_windows
from ledgerloom.llm.pieces import WindowLengths, Pieces
from ledgerloom.llm.queries import repeated_passages
from ledgerloom.llm.repeats import BucketingConfig, remove_duplicate_substrings
from ledgerloom.llm.suffix_sort import find_shared_prefixes
from tests.llm.corpora import (
    create_corpus_df,
    make_documents,
    make_edge_case_rows,
    prose,
    read_table_rows,
)
from tests.support import assert_same_rows, collect_rows

ALL_ANCHORS = np.full(1, -1)


def brute_force_remove_repeats(rows, window):
    docs = [(row["doc_id"], (row["text"] or "").encode()) for row in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(doc for doc in docs if doc[0] is not None):
        for offset in range(len(text) - window + 1):
            first_doc_by_window.setdefault(text[offset : offset + window], doc_id)
    for doc_id, text in docs:
        keep_mask = bytearray([1]) * len(text)
        for offset in range(len(text) - window + 1):
            if (
                doc_id is not None
                and first_doc_by_window[text[offset : offset + window]] < doc_id
            ):
                keep_mask[offset : offset + window] = bytes(window)
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\0+", keep_mask)
        ]
        retained_bytes = bytes(compress(text, keep_mask))
        yield {
            "doc_id": doc_id,
            "n_bytes": len(text),
            "spans": spans,
            "kept": retained_bytes,
        }


def generate_overlapping_documents():
    rng = random.Random(5)
    source_texts = [
        prose(1, 200),
        prose(108, 40_000)[60_000:70_000],
        "-" * 300,
        "ab " * 99,
        "xy" * 80,
    ]

    def sample_substring():
        source = rng.choice([*source_texts, prose(rng.random(), 20)])
        start = rng.randrange(len(source) // 2)
        return source[start : start + rng.choice([10, 49, 50, 51, 120, 6000])]

    repeated_text = prose(7) + prose(7)
    return (
        make_documents(
            [
                repeated_text,
                *("".join(sample_substring() for _ in range(5)) for _ in range(60)),
            ]
        )
        + make_edge_case_rows()
    )


@given(st.text("ab\0", max_size=120).map(str.encode), st.integers(1, 20))
def test_suffix_sort_returns_exactly_the_repeated_windows_in_order(data, depth):
    windows = [data[offset : offset + depth] for offset in range(len(data) - depth + 1)]
    starts = np.arange(len(windows))
    suffixes, groups = find_shared_prefixes(
        uint64_windows(data), starts, np.zeros_like(starts), depth
    )
    actual = [windows[offset] for offset in suffixes]
    assert actual == sorted(window for window in windows if windows.count(window) > 1)
    assert len(set(zip(actual, groups))) == len(set(actual)) == len(set(groups))


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("window", "bucketing"),
    [
        (50, BucketingConfig()),
        (50, BucketingConfig(crowd=4)),
        (50, BucketingConfig(crowd=64, bucket_bytes=100_000, fan_out=5)),
        (7, BucketingConfig()),
        (300, BucketingConfig(anchor_bytes=5)),
    ],
    ids=["plain", "crowded", "several shuffles", "short window", "long window"],
)
def test_matches_brute_force_for_any_bucketing_config(spark, window, bucketing):
    rows = generate_overlapping_documents()
    deduped_df = remove_duplicate_substrings(
        create_corpus_df(spark, rows), window, bucketing
    )
    assert_same_rows(deduped_df, brute_force_remove_repeats(rows, window))


def test_texts_sharing_doc_id_are_deduplicated_as_separate_documents(spark):
    earlier_text = prose(1, 40)
    shared_text = prose(2, 40)
    texts = [
        earlier_text + prose(3),
        prose(4),
        prose(4),
        shared_text + prose(5),
        prose(6) + shared_text,
        None,
    ]
    rows = [
        (1, earlier_text),
        *((2, text) for text in texts),
        (3, prose(4)),
        (None, earlier_text),
    ]

    def get_doc_key(doc_id, text):
        return doc_id, int.from_bytes(xxh64_digest(text or "", seed=42), signed=True)

    keys = sorted({get_doc_key(*row) for row in rows if row[0]})
    reindexed_rows = [
        {"doc_id": row[0] and keys.index(get_doc_key(*row)), "text": row[1]}
        for row in rows
    ]
    expected = [
        result | {"doc_id": row[0]}
        for row, result in zip(rows, brute_force_remove_repeats(reindexed_rows, 50))
    ]
    assert (
        expected[1]["spans"] and not expected[2]["spans"] and not expected[3]["spans"]
    )
    docs_df = spark.createDataFrame(rows, "doc_id long, text string")
    assert_same_rows(remove_duplicate_substrings(docs_df), expected)


def test_map_side_combine_deduplicates_copies_and_long_runs():
    copies = [(doc_id, 0, prose(1).encode()) for doc_id in range(100)]
    single_copy, all_copies = (
        Pieces.cut(slices, WindowLengths(50, 16), None)
        for slices in (copies[:1], copies)
    )
    assert all_copies.combined().about["size"].sum() == single_copy.about["size"].sum()
    assert (
        len(
            Pieces.cut([(1, 0, b"ab" * 9000)], WindowLengths(50, 16), ALL_ANCHORS)
            .combined()
            .at
        )
        == 2
    )


def test_hot_anchor_windows_are_balanced_across_buckets():
    slices = [(i, 0, f"{i:017d}the same sixteen{i:017d}".encode()) for i in range(4000)]
    keys = Pieces.cut(slices, WindowLengths(50, 16), ALL_ANCHORS).keys()
    assert np.bincount((keys % 16).astype(int)).max() < 1.3 * 4000 / 16


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_duplicate_substrings(create_corpus_df(spark, []))) == []


def test_job_matches_brute_force(spark, sample):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept"]),
            "n_spans": len(row["spans"]),
            "kept_sha256": hashlib.sha256(row["kept"]).hexdigest(),
        }
        for row in brute_force_remove_repeats(read_table_rows(sample, "documents"), 50)
    ]
    assert_same_rows(repeated_passages(spark, sample.path), expected)
