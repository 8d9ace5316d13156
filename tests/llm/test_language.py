import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerloom.llm.language import identify_languages, fit_language_filters
from ledgerloom.llm.queries import document_languages
from tests.llm.corpora import (
    make_document,
    create_corpus_df,
    make_documents,
    make_edge_case_rows,
    prose,
    read_table_rows,
)
from tests.support import collect_rows


def generate_synthetic_text(language, seed, n_words=200):
    """Generate text in a synthetic language whose syllable set is seeded by ``language``."""
    syllable_rng = random.Random(language)
    word_rng = random.Random(seed)
    syllables = [
        "".join(syllable_rng.choices("abcdefghijklmnopqrstuvwxyzéßж", k=3))
        for _ in range(8)
    ]
    return " ".join("".join(word_rng.choices(syllables, k=2)) for _ in range(n_words))


def predict_languages(spark, filters, texts):
    rows = collect_rows(
        identify_languages(create_corpus_df(spark, make_documents(texts)), filters)
    )
    return [row["lang_pred"] for row in sorted(rows, key=lambda row: row["doc_id"])]


def test_supports_more_than_64_languages(spark):
    languages = [f"l{i}" for i in range(70)]
    filters = fit_language_filters(
        create_corpus_df(
            spark,
            [
                make_document(0, generate_synthetic_text(lang, 0), lang)
                for lang in languages
            ],
        )
    )
    assert (
        predict_languages(
            spark,
            filters,
            (generate_synthetic_text(lang, 1, 12).title() for lang in languages),
        )
        == languages
    )


def test_foreign_quotations_do_not_contaminate_filters(spark):
    mixed_language_doc = make_document(
        0,
        f"{generate_synthetic_text('big', 0, 5000)} {generate_synthetic_text('small', 0)}",
        "big",
    )
    filters = fit_language_filters(
        create_corpus_df(
            spark,
            [
                mixed_language_doc,
                make_document(1, generate_synthetic_text("small", 0), "small"),
            ],
        )
    )
    texts = [
        generate_synthetic_text("small", 1, 10),
        generate_synthetic_text("small", 1, 300)
        + generate_synthetic_text("big", 1, 30_000),
    ]
    assert predict_languages(spark, filters, texts) == ["small", "big"]


def test_corrects_for_false_positives_in_nearly_saturated_filter(spark):
    varied_text = " ".join(generate_synthetic_text(i, 0, 20) for i in range(15))
    rows = [
        make_document(0, varied_text, "varied"),
        make_document(1, generate_synthetic_text("plain", 0), "plain"),
    ]
    filters = fit_language_filters(create_corpus_df(spark, rows), slots=4096)
    text = f"{generate_synthetic_text('plain', 1, 100)} {' '.join(generate_synthetic_text(-i, 0, 5) for i in range(100, 140))}"
    assert predict_languages(spark, filters, [text]) == ["plain"]
    uncorrected_filters = filters._replace(false_positive_rates=np.zeros(2))
    assert predict_languages(spark, uncorrected_filters, [text]) == ["varied"]


def extract_char_ngrams(text):
    normalized = re.sub(rb"[^a-z\x80-\xff]+", b" ", f" {text.lower()} ".encode())
    return [
        normalized[i : i + n] for n in (3, 5) for i in range(len(normalized) - n + 1)
    ]


def test_large_filters_match_exact_ngram_sets(spark):
    training_texts = {
        lang: f"{generate_synthetic_text(lang, 0, 300)} {generate_synthetic_text('a', 1, 20)}"
        for lang in "abc"
    }
    training_texts["d"] = f"{generate_synthetic_text('d', 0, 30_000)} qxqxq"
    counts_by_lang = {
        lang: Counter(extract_char_ngrams(text))
        for lang, text in training_texts.items()
    }
    totals = {lang: counts.total() for lang, counts in counts_by_lang.items()}

    def has_ngram(lang, ngram):
        frequencies = {
            other_lang: counts[ngram] / totals[other_lang]
            for other_lang, counts in counts_by_lang.items()
        }
        return 0 < max(frequencies.values()) <= 4 * frequencies[lang]

    rows = [make_document(0, text, lang) for lang, text in training_texts.items()]
    filters = fit_language_filters(create_corpus_df(spark, rows), slots=1 << 22)
    texts = [
        "Qxqxq!",
        *(
            f"{generate_synthetic_text(lang, 2, 9)}, {generate_synthetic_text('b', 3, 4)} 42"
            for lang in "acdz"
        ),
    ]
    predictions = collect_rows(
        identify_languages(
            create_corpus_df(spark, make_documents(texts)), filters
        ).orderBy("doc_id")
    )
    for text, row in zip(texts, predictions):
        match_counts = Counter(
            lang
            for ngram in extract_char_ngrams(text)
            for lang in training_texts
            if has_ngram(lang, ngram)
        )
        ((best_lang, best_count),) = match_counts.most_common(1)
        assert (row["lang_pred"], row["score"]) == (
            best_lang,
            pytest.approx(best_count / match_counts.total(), 1e-4),
        )


def test_filter_size_scales_with_ngrams_and_ties_favor_more_training_text(spark):
    rows = [make_document(0, "same words", lang) for lang in "abbcc"]
    small_filters = fit_language_filters(create_corpus_df(spark, rows))
    assert predict_languages(spark, small_filters, ["same words"]) == ["b"]
    varied_text = " ".join(generate_synthetic_text(i, 0, 20) for i in range(50))
    large_filters = fit_language_filters(
        create_corpus_df(spark, [make_document(0, varied_text)])
    )
    assert (
        len(large_filters.masks) > 50 * len(small_filters.masks)
        and large_filters.false_positive_rates[0] < 0.02
    )


def test_handles_edge_case_rows(spark):
    docs = create_corpus_df(spark, make_edge_case_rows())
    predictions = collect_rows(identify_languages(docs, fit_language_filters(docs)))
    ids_without_letters = (100, 101, 102, 2**62 + 1)
    assert Counter((row["doc_id"], row["lang_pred"]) for row in predictions) == Counter(
        (row["doc_id"], "und" if row["doc_id"] in ids_without_letters else "en")
        for row in make_edge_case_rows()
    )
    assert all(0 <= row["score"] <= 1 for row in predictions)


def test_empty_training_set_predicts_undetermined(spark):
    filters = fit_language_filters(create_corpus_df(spark, []))
    assert predict_languages(spark, filters, [prose(0)]) == ["und"]
    assert predict_languages(spark, filters, []) == []


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_filters(
            create_corpus_df(spark, [make_document(0, "a", lang) for lang in "abc"]),
            most_languages=2,
        )


def test_accuracy_on_held_out_documents(spark, sample):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample, "documents")
    }
    holdout_rows = [
        row
        for row in collect_rows(document_languages(spark, sample.path))
        if row["held_out"]
    ]
    assert len(holdout_rows) > len(true_labels) / 5
    assert (
        np.mean(
            [row["lang_pred"] == true_labels[row["doc_id"]] for row in holdout_rows]
        )
        >= 0.98
    )
