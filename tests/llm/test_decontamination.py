import random
import re
from collections import defaultdict
from time import monotonic

import pytest

from ledgerloom.llm.decontamination import compute_benchmark_overlap, drop_contaminated
from ledgerloom.llm.queries import BENCHMARK_CONTAMINATION_SQL, benchmark_contamination
from tests.llm.corpora import (
    create_corpus_df,
    make_documents,
    make_edge_case_rows,
    prose,
    with_extras,
)
from tests.support import assert_same_rows, run_duckdb_query, collect_rows


def tokenize_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def brute_force_contamination(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, words in ((item_id, tokenize_words(text)) for item_id, text in items):
        for i in range(max(len(words) - 12, 1) if words else 0):
            item_ids_by_ngram[words[i : i + 13]].add(item_id)
    for row in rows:
        words = tokenize_words(row["text"])
        item_ids = set()
        match_mask = bytearray(len(words))
        for n in set(map(len, item_ids_by_ngram)):
            for i in range(len(words) - n + 1):
                if words[i : i + n] in item_ids_by_ngram:
                    item_ids |= item_ids_by_ngram[words[i : i + n]]
                    match_mask[i : i + n] = b"\1" * n
        yield {
            "doc_id": row["doc_id"],
            "n_words": len(words),
            "n_hit": sum(match_mask),
            "item_ids": sorted(item_ids - {None}),
            "spans": [
                {"start": span.start(), "end": span.end()}
                for span in re.finditer(b"\1+", match_mask)
            ],
            "contaminated": any(match_mask) and 20 * sum(match_mask) >= len(words),
        }


def create_items_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.concurrent
@pytest.mark.parametrize("gram", [1, 4, 7, 13])
def test_ngram_overlap_matches_brute_force(spark, gram):
    rng = random.Random(1)
    texts = [
        prose(seed, n_words)
        for seed, n_words in enumerate([1, 2, 3, 6, 7, 8, 12, 13, 14, 50])
    ]
    texts += ["la " * 30, "la li " * 9, prose(108, 40_000)[55_000:70_000]]
    items = [
        *enumerate(texts),
        (9, texts[9]),
        (20, None),
        (21, "?!"),
        (None, prose(104)),
    ]

    def sample_excerpt():
        words = rng.choice([*texts, prose(rng.random())]).split()[:60]
        start = rng.choice([0, 0, 1, 5])
        excerpt = words[start : start + rng.choice([7, 12, 13, 14, 60])]
        return rng.choice([" ", "\n", ", ", "_"]).join(excerpt).replace("k", "K")

    rows = make_edge_case_rows() + make_documents(
        " ".join(sample_excerpt() for _ in range(3)) for _ in range(90)
    )
    overlap_df = compute_benchmark_overlap(
        create_corpus_df(spark, rows), create_items_df(spark, items), gram=gram
    )
    assert_same_rows(overlap_df.drop("doc_key"), brute_force_contamination(rows, items))


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item = prose(1, 13)
    rows = (
        make_documents([f"{item} {prose(2, 247)}", f"{item} {prose(2, 248)}"])
        + make_edge_case_rows()
    )
    clean_df = drop_contaminated(
        create_corpus_df(spark, rows),
        create_items_df(spark, [(1, item), (2, prose(105))]),
    )
    assert_same_rows(
        clean_df, [with_extras(row) for row in rows if row["doc_id"] not in (0, None)]
    )


def test_common_phrase_does_not_cause_join_explosion(spark):
    def create_questions_df(id_column, start_id):
        text_expr = "concat('which of the following is the best way to describe number ', id, ' a b c')"
        return spark.range(start_id, start_id + 20_000).selectExpr(
            f"id AS {id_column}", f"{text_expr} AS text"
        )

    overlap_df = compute_benchmark_overlap(
        create_questions_df("doc_id", 0), create_questions_df("item_id", 19_999)
    )
    contaminated_df = overlap_df.where("contaminated").select("doc_id", "item_ids")
    assert contaminated_df.collect() == [(19_999, [19_999])]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        collect_rows(
            compute_benchmark_overlap(
                create_corpus_df(spark, []), create_items_df(spark, [(1, "a")])
            )
        )
        == []
    )
    overlap_df = compute_benchmark_overlap(
        create_corpus_df(spark, make_edge_case_rows()), create_items_df(spark, [])
    )
    assert_same_rows(
        overlap_df.drop("doc_key"), brute_force_contamination(make_edge_case_rows(), [])
    )


def test_query_matches_reference_sql(spark, sample):
    expected = run_duckdb_query(sample, BENCHMARK_CONTAMINATION_SQL)
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(benchmark_contamination(spark, sample.path), expected)


def test_scales_to_thousands_of_items_with_shared_instruction(spark):
    instruction = prose("instruction", 30)
    rows = make_documents([f"{instruction} " * 600, f"{instruction} {prose(3, 20)}"])

    def measure_runtime(n_items):
        items = [(i, f"{instruction} {prose(i, 20)}") for i in range(n_items)]
        benchmark_df = spark.createDataFrame(items, "item_id long, text string")
        start = monotonic()
        overlap_rows = collect_rows(
            compute_benchmark_overlap(
                create_corpus_df(spark, rows), benchmark_df
            ).orderBy("doc_id")
        )
        assert [row["n_hit"] for row in overlap_rows] == [18_000, 50]
        assert all(row["item_ids"] == list(range(n_items)) for row in overlap_rows)
        return monotonic() - start

    assert 4 * measure_runtime(10) + 10 > measure_runtime(2000)
