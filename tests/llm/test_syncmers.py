from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from ledgerloom.llm.arrays import uint64_windows, hash_substrings
from ledgerloom.llm.queries import document_fingerprints
from ledgerloom.llm.syncmers import Syncmers, anchors, fingerprint_documents
from tests.llm.corpora import (
    create_corpus_df,
    make_edge_case_rows,
    prose,
    read_table_rows,
)
from tests.support import collect_rows


def find_closed_syncmers(text, k, s):
    if len(text) < k:
        return []
    smer_hashes = hash_substrings(uint64_windows(text), s).tolist()
    return [
        offset
        for offset in range(len(text) - k + 1)
        if min(smer_hashes[offset : offset + k - s + 1])
        in (smer_hashes[offset], smer_hashes[offset + k - s])
    ]


def compare_text_pairs(spark, *pairs):
    pairs_df = spark.createDataFrame(list(pairs), "text string, old_text string")
    passages = Syncmers().shared_passages("fingerprint", "old_fingerprint")
    return collect_rows(
        fingerprint_documents(pairs_df, "old").withColumn("passages", passages)
    )


@pytest.mark.parametrize(("k", "s"), [(32, 6), (11, 9)])
def test_anchors_match_closed_syncmers_for_edge_cases(spark, k, s):
    rows = collect_rows(
        fingerprint_documents(
            create_corpus_df(spark, make_edge_case_rows()), syncmers=Syncmers(k, s)
        )
    )
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        _, offsets = anchors(row["fingerprint"])
        assert offsets.tolist() == find_closed_syncmers(
            (row["text"] or "").encode(), k, s
        )
        assert np.diff(offsets).max(initial=0) <= k - s


def reference_similarity(text, other_text, k=32, s=6):
    offsets = find_closed_syncmers(text, k, s)
    other_offsets = find_closed_syncmers(other_text, k, s)
    unmatched_by_kmer = defaultdict(list)
    for offset in other_offsets:
        unmatched_by_kmer[other_text[offset : offset + k]].append(offset)
    passages, prev_offset = [], None
    for offset in offsets:
        if candidates := unmatched_by_kmer[text[offset : offset + k]]:
            shift = candidates.pop(0) - offset
            if not passages or shift != passages[-1][0] or offset - prev_offset > k:
                passages.append([])
            passages[-1].append(shift)
            prev_offset = offset
    num_shared = sum(
        len(shifts) for shifts in passages if len(shifts) > 1 or shifts == [0]
    )
    return (
        1.0
        if text == other_text
        else 2 * num_shared / (len(offsets) + len(other_offsets) + 2)
    )


def test_similarity_matches_reference_implementation(spark):
    a, b, c = (prose(seed, 40) for seed in range(3))
    pairs = [
        (a + b, b + c + a),
        (a * 3, a * 2),
        (a, a.replace("ka", "ko", 2)),
        (a, b),
        (a, a),
    ]
    pairs += [("", ""), ("", a), ("z" * 90, "z" * 70)]
    expected = [
        reference_similarity(text.encode(), other_text.encode())
        for text, other_text in pairs
    ]
    assert [
        row["near_old"] for row in compare_text_pairs(spark, *pairs)
    ] == pytest.approx(expected)


def test_moved_passage_is_located_in_both_texts(spark):
    passage = prose(1, 100)
    text = prose(2) + passage + prose(3)
    old_text = prose(4, 20_000) + passage
    (match,) = compare_text_pairs(spark, (text, old_text))[0]["passages"]
    matched_bytes = text.encode()[match["start"] :][: match["length"]]
    assert matched_bytes == old_text.encode()[match["other_start"] :][: match["length"]]
    assert len(matched_bytes) >= len(passage.encode()) - 2 * (32 - 6)


def test_similarity_approximates_overlap_fraction(spark):
    a, b, c = (prose(seed, 2000) for seed in range(3))
    pairs = [(a, a), (a + b, b + a), (a + b, a + c), (a, b)]
    pairs += [(None, ""), ("short", "short"), ("short", "other"), (a, None)]
    similarities = [
        row["near_old"]
        for row in compare_text_pairs(spark, *pairs, ("ab" * 9000, "ab" * 3000))
    ]
    assert similarities == pytest.approx([1, 1, 0.5, 0, 1, 1, 0, 0, 0.5], abs=0.03)
    assert similarities[0] == 1 > similarities[1]


def test_handles_null_fingerprints_and_empty_input(spark):
    null_col = lit(None).cast("string")
    assert spark.range(1).select(Syncmers().likeness(null_col, null_col)).first() == (
        None,
    )
    assert collect_rows(fingerprint_documents(create_corpus_df(spark, []))) == []


def test_job_assigns_one_unique_fingerprint_per_distinct_text(spark, sample):
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(sample, "documents")}
    fingerprints = dict(document_fingerprints(spark, sample.path).collect())
    pairs = {(text, fingerprints[doc_id]) for doc_id, text in texts.items()}
    assert len(pairs) == len(set(texts.values())) == len(set(fingerprints.values()))
