import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ledgerloom.llm.queries import near_duplicates
from ledgerloom.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from ledgerloom.operators.components import connected_components
from tests.llm.corpora import (
    make_document,
    create_corpus_df,
    make_documents,
    make_edge_case_rows,
    prose,
    read_table_rows,
    with_extras,
)
from tests.support import assert_same_rows, collect_rows


def simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - 2, 1) if words else 0)
    shingles = (" ".join(words[start : start + 3]).encode() for start in starts)
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_groups(fingerprints, distance=3):
    groups = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left in groups:
        for right in groups:
            if (
                (left ^ right) % 2**64
            ).bit_count() <= distance and right not in groups[left]:
                merged = groups[left] | groups[right]
                groups.update(dict.fromkeys(merged, merged))
    return groups


def brute_force_simhash_dedup(rows):
    doc_hashes = [(row["doc_id"], simhash(row["text"])) for row in rows]
    groups = brute_force_groups(fingerprint for _, fingerprint in doc_hashes)
    for doc_id, doc_hash in doc_hashes:
        member_ids = [
            other_id
            for other_id, other_hash in doc_hashes
            if other_hash in groups[doc_hash] and other_id is not None
        ]
        yield {
            "doc_id": doc_id,
            "fingerprint": f"{doc_hash:016x}",
            "component_id": min(member_ids or [None]),
        }


def test_edge_cases_and_near_duplicates_match_brute_force(spark):
    variants = [prose(1, 900) + " more" * extra_words for extra_words in range(8)]
    rows = make_edge_case_rows() + make_documents(
        [*variants, "ONE", "two words", prose(1, 900).replace(" ", "\n")]
    )
    groups_df = find_near_duplicate_groups(create_corpus_df(spark, rows)).drop(
        "is_first", "doc_key"
    )
    assert_same_rows(groups_df, brute_force_simhash_dedup(rows))


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("distance", "tile_side"), [(3, 1024), (3, 3), (0, 1024), (6, 8)]
)
def test_tiled_linking_matches_brute_force_components(spark, distance, tile_side):
    rng, fingerprints = random.Random(distance), set()
    for current in [0, -1, *(rng.getrandbits(64) for _ in range(30))]:
        for _ in range(20):
            fingerprints.add((current + 2**63) % 2**64 - 2**63)
            current ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            )
    fingerprints |= {rng.getrandbits(20) << 20 for _ in range(200)}
    nodes_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "node long"
    )

    roots = dict(
        connected_components(
            link_similar_fingerprints(nodes_df, distance, tile_side)
        ).collect()
    )
    groups = brute_force_groups(fingerprints, distance)
    assert roots == {
        fingerprint: min(group)
        for fingerprint, group in groups.items()
        if len(group) > 1
    }


def test_long_chain_and_large_star_each_form_one_component(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((5000, leaf) for leaf in range(1000, 3000))]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], ["high", "low"]
    )
    expected = dict.fromkeys(chain, 0) | dict.fromkeys([5000, *range(1000, 3000)], 1000)
    assert dict(connected_components(edges_df).collect()) == expected


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [*make_edge_case_rows(), make_document(None, prose(106))]
    expected_by_id = {
        row["doc_id"]: row
        for row in make_edge_case_rows()
        if row["doc_id"] not in (101, 102, 107)
    }
    assert_same_rows(
        drop_near_duplicates(create_corpus_df(spark, rows)),
        map(with_extras, expected_by_id.values()),
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(find_near_duplicate_groups(create_corpus_df(spark, []))) == []


def test_job_matches_brute_force(spark, sample):
    expected = brute_force_simhash_dedup(read_table_rows(sample, "documents"))
    assert_same_rows(near_duplicates(spark, sample.path), expected)
