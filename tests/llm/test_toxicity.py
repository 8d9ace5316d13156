"""Tests for toxicity scoring. The insults are synthetic test data and do not target anyone."""

from collections import Counter
from random import Random

import pytest

from ledgerloom.llm.folding import fold_text
from ledgerloom.llm.queries import document_toxicity
from ledgerloom.llm.toxicity import (
    STARTER_LEXICON,
    Lexicon,
    learn_lexicon,
    score_toxicity,
)
from tests.llm.corpora import (
    create_corpus_df,
    create_labels_df,
    make_documents,
    make_edge_case_rows,
    prose,
    read_table_rows,
)
from tests.support import collect_rows


def score_texts(spark, texts, lexicon=STARTER_LEXICON):
    rows = collect_rows(
        score_toxicity(create_corpus_df(spark, make_documents(texts)), lexicon)
    )
    return sorted(rows, key=lambda row: row["doc_id"])


@pytest.mark.parametrize(
    ("written", "read"),
    [
        ("1D10T", "idiot"),
        ("іdіοt", "idiot"),
        ("ｉｄｉｏｔ", "idiot"),
        ("id\u200biot", "idiot"),
        ("$tup!d", "stupid"),
        ("j@cka$$", "jackass"),
        ("idiot$$$ wow!! so,so", "idiot wow so so"),
        ("ΜΟRΟΝ, ΤRΑSΗ", "moron trash"),
        ("ídïôt İDİOT i\u0336d\u0336iot", "idiot idiot idiot"),
        ("an i.d.1.o.t, a m-o-r-o-n", "an idiot a moron"),
        ("s_c_u_m_again", "scum again"),
        ("e.g. a b c d", "e g a b c d"),
        ("stuuuupid lo000ser, looser", "stupid loser looser"),
        ("मूर्ख", "मूर्ख"),
    ],
)
def test_normalizes_obfuscated_text(written, read):
    assert fold_text(written).split() == read.split()


def test_greek_normalization_is_case_insensitive():
    assert fold_text("ΗΛΙΘΙΟΣ") == fold_text("ηλίθιος")


def test_terms_match_whole_words_outside_exceptions(spark):
    cases = {
        "What 1d10tic, w0rth1e55 trаsh!": ["idiot*", "trash", "worthless"],
        "Just drop\n  dead.": ["drop dead"],
        "An oxymoron about trashy dumbbells.": [],
        "An idiot-proof trash can for the garbage collector.": [],
        "Take out the trash, trash.": ["trash"],
        "ki11 yourself": ["kill yourself"],
        "kil1 yourself, go to hel1": ["go to hell", "kill yourself"],
        "jackasss, Ioser, STUUUPID": ["jackass*", "loser", "stupid*"],
        "A looser kiln; go to heil.": [],
        "You are trash. Can you leave?": ["trash"],
        'It said "drop!" Dead leaves fell.': [],
        f"{prose(0, 30_000)} moron": ["moron*"],
    }
    assert [row["terms"] for row in score_texts(spark, cases)] == list(cases.values())


def test_automaton_matches_brute_force_term_search(spark):
    weights = {
        "ab": 1.0,
        "ab*": 1.0,
        "abb*": 2.0,
        "ab ba": 1.5,
        "il": 0.5,
        "li b*": 0.75,
    }
    lexicon = Lexicon(weights, ["ba ab", "il a*"], threshold=0.05)
    rng = Random(1)
    vocabulary = "a b ab ba abb aab abba il li ill bb .".split()
    word_lists = [rng.choices(vocabulary, k=rng.randrange(25)) for _ in range(300)]

    def starts_with(words, term):
        prefix = " ".join(words[: len(term.split())])
        return prefix.startswith(term[:-1]) if term.endswith("*") else prefix == term

    for words, row in zip(
        word_lists,
        score_texts(
            spark, (" ".join([*word_list, ""]) for word_list in word_lists), lexicon
        ),
    ):
        matches, exception_end = [], 0
        for i in range(len(words)):
            if any(starts_with(words[i:], phrase) for phrase in lexicon.exceptions):
                exception_end = i + 2
            candidates = [
                (weights[term], term)
                for term in weights
                if starts_with(words[i:], term)
            ]
            matches += sorted(candidates)[-1:] if i >= exception_end else []
        density = sum(weight for weight, _ in matches) / (
            len(words) - words.count(".") + 50
        )
        assert row["terms"] == sorted({term for _, term in matches})
        assert row["score"] == pytest.approx(density**2 / (density**2 + 0.05**2))


def test_learns_rare_toxic_term_despite_large_vocabulary(spark):
    def generate_random_words(seed):
        rng = Random(seed)
        return " ".join(
            "".join(rng.choices("bcdfghjkmnpqrvwxz", k=8)) for _ in range(6000)
        )

    texts = [generate_random_words(i) + " snurf" * (i < 8) for i in range(210)]
    labels_df = create_labels_df(spark, ((i, int(i < 70)) for i in range(210)))
    assert (
        "snurf"
        in learn_lexicon(
            create_corpus_df(spark, make_documents(texts)), labels_df
        ).weights
    )


def test_score_depends_on_weighted_term_density(spark):
    lexicon = Lexicon({"grok": 1.0, "gro*": 0.25}, threshold=0.02)
    texts = [
        "grok grok" + " a" * 48,
        "grok grok" + " a" * 148,
        "growl " * 8 + "a " * 42,
    ]
    assert [
        row["score"] for row in score_texts(spark, texts, lexicon)
    ] == pytest.approx([0.5, 0.2, 0.5])


def test_learn_lexicon_adds_toxic_terms_and_removes_benign_terms(spark):
    texts = [
        f"{prose(i)} trash" + f" zarkle{i} snurf" * (i % 4 == 0) for i in range(90)
    ]
    labels = [
        *((i, int(i % 4 == 0)) for i in range(90)),
        (100, 0),
        (106, 0),
        (107, None),
    ]
    lexicon = learn_lexicon(
        create_corpus_df(spark, make_documents(texts) + make_edge_case_rows()),
        create_labels_df(spark, labels),
    )
    toxic, clean = score_texts(
        spark, [f"{prose(-1)} z4rkly SNURF", "trash trash trash"], lexicon
    )
    assert toxic["score"] > 0.5 and {"snurf", "snurf*"} & set(toxic["terms"])
    assert "zarkl*" in toxic["terms"]
    assert clean["score"] == 0


@pytest.mark.parametrize("lexicon", [STARTER_LEXICON, Lexicon({})])
def test_edge_case_rows_score_zero(spark, lexicon):
    scores = collect_rows(
        score_toxicity(create_corpus_df(spark, make_edge_case_rows()), lexicon)
    )
    assert Counter((row["doc_id"], row["score"]) for row in scores) == Counter(
        (row["doc_id"], 0) for row in make_edge_case_rows()
    )


def test_handles_empty_input(spark):
    assert (
        learn_lexicon(create_corpus_df(spark, []), create_labels_df(spark, []))
        == STARTER_LEXICON
    )
    assert score_texts(spark, []) == []


def test_accuracy_on_held_out_labels(spark, large_sample):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(large_sample, "labels")
    }
    holdout_rows = collect_rows(
        document_toxicity(spark, large_sample.path).where("held_out")
    )
    confusion_matrix = Counter(
        (labels.get(row["doc_id"]), row["predicted"]) for row in holdout_rows
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]
    assert confusion_matrix[1, 0] <= 0.1 * confusion_matrix[1, 1]
