"""Compare pruned BM25 and phrase search with a full scan, using synthetic texts."""

from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ledgerloom.operators import bm25, phrases
from ledgerloom.plans import indexing, search
from tests.expected import search as expected
from tests.support import Tables, assert_same_rows, make_timestamp


def make_search_entries(texts):
    common_fields = {"indexed_at": make_timestamp(), "batch_id": 1}
    return [
        common_fields
        | {"entry_id": n, "business_id": f"b{n % 7}", "sentences": sentences}
        for n, sentences in enumerate(texts)
    ]


def make_search_requests(queries):
    return [
        {"request_id": n, "query_text": query, "business_id": [None, None, "b1"][n % 3]}
        for n, query in enumerate(queries)
    ]


@pytest.fixture(scope="module")
def zipf(tmp_path_factory):
    """Write a corpus with Zipf-distributed terms, plus duplicate entries that tie on score."""
    rng = Random(1)
    words = [f"w{rank}" for rank in range(2000)]
    weights = [1 / rank for rank in range(1, len(words) + 1)]

    def generate_text(length):
        return " ".join(rng.choices(words, weights, k=length))

    texts = [[generate_text(rng.randint(5, 90))] for _ in range(4000)] + [
        ["w0 w0 w1 w700"]
    ] * 30
    queries = [
        "w0",
        "w0 w1",
        "w0 w1 w2 w3",
        "w0 w700",
        "w1 unknown",
        *map(generate_text, [2, 3, 5] * 12),
    ]
    rows_by_table = {
        "search_entries": make_search_entries(texts),
        "search_requests": make_search_requests(queries),
    }
    return Tables.write(tmp_path_factory.mktemp("zipf"), **rows_by_table)


def test_pruning_skips_most_postings_without_losing_hits(spark, zipf):
    with patch.object(bm25, "contenders", wraps=bm25.contenders) as spy:
        hits_df = search.search_text_index(spark, zipf.path)
    assert_same_rows(hits_df, expected.search_full_text(zipf))
    _, plan_df, _ = spy.call_args.args
    is_scored = col("is_first") | ~col("is_skipped")
    scored_count, total_count = plan_df.agg(
        F.sum(when(is_scored, col("postings"))), F.sum("postings")
    ).first()
    assert scored_count < 0.15 * total_count


def test_phrase_search_scores_few_sentences_without_losing_hits(spark, zipf):
    with patch.object(phrases, "measured", wraps=phrases.measured) as spy:
        hits_df = search.search_phrases(spark, zipf.path)
    assert_same_rows(hits_df, expected.search_phrases(zipf))
    entry_terms = [
        (row["business_id"], set(row["sentences"][0].split()))
        for row in zipf.search_entries
    ]
    candidate_count = sum(
        request["business_id"] in (None, business_id)
        and not terms.isdisjoint(request["query_text"].split())
        for request in zipf.search_requests
        for business_id, terms in entry_terms
    )
    scored_count = sum(call.args[0].count() for call in spy.call_args_list)
    assert scored_count < 0.25 * candidate_count


def test_phrase_search_on_small_vocabulary_uses_only_index(spark, tmp_path, output_dir):
    rng = Random(2)

    def generate_text(length):
        return "".join(
            rng.choice("abcdE") + rng.choice([" ", ", ", "-"]) for _ in range(length)
        )

    def generate_sentences():
        return [
            rng.choice([None, generate_text(rng.randrange(9))])
            for _ in range(rng.randrange(5))
        ]

    entries = make_search_entries(
        [None, ["a b", "c d"], *(generate_sentences() for _ in range(60))]
    )
    requests = make_search_requests(
        [None, "!", "a b c d", "a a a", "e E", *map(generate_text, [1, 2, 4, 7] * 15)]
    )
    all_tables = Tables.write(
        tmp_path / "both", search_entries=entries, search_requests=requests
    )
    indexing.build_text_index(spark, all_tables.path, output_dir)
    requests_only = Tables.write(tmp_path / "requests", search_requests=requests)
    hits_df = search.search_phrases(spark, requests_only.path, output_dir)
    assert_same_rows(hits_df, expected.search_phrases(all_tables))
