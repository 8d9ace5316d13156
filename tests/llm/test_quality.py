import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pytest

from ledgerloom.llm.quality import (
    drop_low_quality,
    fit_text_classifier,
    score_quality,
    parse_host_and_path,
    text_signals,
)
from ledgerloom.llm.queries import document_quality
from tests.llm.corpora import (
    make_document,
    create_corpus_df,
    create_labels_df,
    make_documents,
    make_edge_case_rows,
    prose,
    read_table_rows,
    with_extras,
)
from tests.support import assert_same_rows, collect_rows


@dataclass
class StubLogOddsClassifier:
    """Stub classifier that parses the document text as its log-odds."""

    log_odds: type = float
    good_share: float = 0.5


def scores_by_id(spark, doc_specs):
    """Score documents given as (host, path, log-odds) and return the rows sorted by doc_id."""
    rows = [
        make_document(doc_id, str(log_odds), path, host)
        for doc_id, (host, path, log_odds) in enumerate(doc_specs)
    ]
    scores = collect_rows(
        score_quality(
            create_corpus_df(spark, rows), StubLogOddsClassifier(), "source", "lang"
        )
    )
    return sorted(scores, key=lambda row: row["doc_id"])


def test_ambiguous_documents_use_site_priors_with_shrinkage_for_sparse_sites(spark):
    sites = [
        ("good", "a"),
        ("bad", "a"),
        ("mixed", "docs"),
        ("mixed", "spam"),
        ("tiny", "a"),
    ]
    ambiguous_docs = [(*site, 0) for site in [*sites, ("good", "new"), ("alone", None)]]
    mostly_good = [4, 4, 4, 4, -4] * 20
    mostly_bad = [-4, -4, -4, -4, 4] * 20
    evidence = [*zip(sites, [mostly_good, mostly_bad, mostly_good, mostly_bad, [4]])]
    for path in "bcd":
        evidence += [(("good", path), mostly_good), (("bad", path), mostly_bad)]
    doc_specs = [
        *ambiguous_docs,
        *(
            (*site, log_odds)
            for site, site_log_odds in evidence
            for log_odds in site_log_odds
        ),
    ]
    scores = scores_by_id(spark, doc_specs)
    good, bad, docs, spam, tiny, new_path, alone = (row["score"] for row in scores[:7])

    assert [good, bad, alone] == pytest.approx([0.79, 0.21, 0.5], abs=0.01)
    # The host prior is worth about seven documents here, which shrinks both paths towards 0.5.
    assert [docs, spam] == pytest.approx(
        [(79 + 3.5) / 107, (21 + 3.5) / 107], abs=0.002
    )
    assert alone < tiny < good
    assert new_path == pytest.approx(scores[5]["host_prior"]) and new_path > 0.7
    assert all(
        row["keep"] == (log_odds > 0)
        for row, (*_, log_odds) in zip(scores[7:], doc_specs[7:])
    )


def test_host_priors_match_empirical_bayes_estimate(spark):
    log_odds = np.random.default_rng(0).normal(np.arange(6)[:, None] / 3, 2, (6, 30))
    doc_specs = [
        (str(host), "", value) for host in range(6) for value in log_odds[host]
    ]
    scores = scores_by_id(spark, doc_specs)
    probs = 1 / (1 + np.exp(-log_odds))
    within_var = probs.var(axis=1, ddof=1).mean()
    prior_strength = within_var / (probs.mean(axis=1).var(ddof=1) - within_var / 30)
    leave_one_out_sums = probs.sum(axis=1, keepdims=True) - probs
    expected = (leave_one_out_sums + prior_strength * (probs.sum() + 1) / 182) / (
        29 + prior_strength
    )
    assert [row["host_prior"] for row in scores] == pytest.approx(expected.ravel())


def test_path_priors_and_scores_match_empirical_bayes_estimate(spark):
    log_odds = np.random.default_rng(0).normal(np.arange(6)[:, None] / 3, 2, (6, 30))
    scores = scores_by_id(
        spark, [("", str(path), value) for path in range(6) for value in log_odds[path]]
    )
    probs = 1 / (1 + np.exp(-log_odds))
    within_var = probs.var(axis=1, ddof=1).mean()
    prior_strength = within_var / (probs.mean(axis=1).var(ddof=1) - within_var / 30)
    leave_one_out_sums = (probs.sum(axis=1, keepdims=True) - probs).ravel()
    prior = (
        leave_one_out_sums
        + prior_strength * np.array([row["host_prior"] for row in scores])
    ) / (29 + prior_strength)
    assert [row["path_prior"] for row in scores] == pytest.approx(prior)
    good = prior * probs.ravel()
    bad = (1 - prior) * (1 - probs.ravel())
    assert [row["score"] for row in scores] == pytest.approx(good / (good + bad))


@pytest.mark.parametrize(
    "text",
    [
        *(row["text"] or "" for row in make_edge_case_rows()),
        "a a",
        "h " * 70_000,
        f"{prose(1, 13_000)}\n" * 3,
    ],
    ids=lambda text: str(len(text)),
)
def test_text_signals_match_naive_counts_at_any_length(text):
    text = text.encode()
    words = text.split()
    trigrams = list(zip(words, words[1:], words[2:]))
    char_classes = [
        b"a-z",
        b"A-Z",
        b"0-9",
        b".,;:'\"()-",
        rb"!#$%&*+/<=>?@[\\\]^_`{|}~",
        b"\n",
    ]
    adjacent_repeats = sum(first == second for first, second in zip(words, words[1:]))
    repeat_counts = [
        adjacent_repeats,
        len(words) - len(set(words)),
        len(trigrams) - len(set(trigrams)),
    ]
    expected = [
        len(re.findall(b"[%s]" % char_class, text)) / (len(text) or 1)
        for char_class in char_classes
    ]
    expected += [count / (len(words) or 1) for count in repeat_counts]
    expected += [len(words) / (len(text) or 1), (1 + len(words)) ** -0.5]
    assert text_signals(text) == pytest.approx(expected, abs=1e-12)


def test_identically_distributed_sites_get_corpus_prior(spark):
    scores = scores_by_id(
        spark, [(host, "", log_odds) for host in "abc" for log_odds in (3, 3, -3)]
    )
    assert np.ptp([row["path_prior"] for row in scores]) < 1e-9


def test_parses_host_and_path_from_url(spark):
    urls = [
        ("https://WWW.Shop.example/Blog/1?x=/y/",),
        ("http://a.example/top",),
        ("::",),
        (None,),
    ]
    sites = (
        spark.createDataFrame(urls, "url string")
        .select(*parse_host_and_path("url"))
        .collect()
    )
    assert sites == [
        ("shop.example", "Blog"),
        ("a.example", ""),
        (None, None),
        (None, None),
    ]


def test_drops_low_quality_documents_and_scores_all_edge_cases(spark):
    texts = [prose(i).replace(" ", " ## " if i % 2 else " ") for i in range(60)]
    rows = make_documents(texts) + make_edge_case_rows()
    docs_df = create_corpus_df(spark, rows)
    labels = [
        *((i, 1 - i % 2) for i in range(40)),
        (0, 1),
        (41, None),
        (None, 0),
        (999, 0),
    ]
    classifier = fit_text_classifier(
        docs_df, create_labels_df(spark, labels), most_labelled=30
    )
    scores = collect_rows(score_quality(docs_df, classifier, "source", "lang"))

    assert Counter(row["doc_id"] for row in scores) == Counter(
        row["doc_id"] for row in rows
    )
    assert all(0 <= row["score"] <= 1 for row in scores)
    retained_ids = {row["doc_id"] for row in scores if row["keep"]}
    assert retained_ids & set(range(60)) == set(range(0, 60, 2))
    expected = [with_extras(row) for row in rows if row["doc_id"] in retained_ids]
    assert_same_rows(drop_low_quality(docs_df, classifier, "source", "lang"), expected)


def test_keeps_all_documents_without_labels(spark):
    docs_df = create_corpus_df(spark, make_edge_case_rows())
    classifier = fit_text_classifier(docs_df, create_labels_df(spark, []))
    assert all(
        row["keep"]
        for row in collect_rows(score_quality(docs_df, classifier, "source", "lang"))
    )
    assert (
        collect_rows(
            score_quality(create_corpus_df(spark, []), classifier, "source", "lang")
        )
        == []
    )


def test_accuracy_on_held_out_labels(spark, large_sample):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(large_sample, "labels")
    }
    holdout_rows = [
        row
        for row in collect_rows(document_quality(spark, large_sample.path))
        if row["held_out"]
    ]
    confusion_matrix = Counter(
        (labels.get(row["doc_id"]), row["keep"]) for row in holdout_rows
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
