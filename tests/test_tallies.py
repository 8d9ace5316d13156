"""Compare training counts with a pure-Python reference, using synthetic words."""

import re
from collections import Counter
from random import Random

import pytest

from ledgerloom.learning import tallies, word_tagger
from tests.support import configured, get_query_plan


@pytest.fixture
def lessons(spark):
    rng = Random(1)
    words = [None, "", *(f"word{n}" for n in range(30))]
    rows = [
        (rng.choices(words, k=n % 7), rng.choices([None, "", "A", "B"], k=n % 8))
        for n in range(200)
    ]
    rows += [(None, ["A"]), (["word1"], None), (["word1"] * 300, ["A"] * 300)]
    return spark.createDataFrame(rows, "words array<string>, labels array<string>")


@pytest.mark.parametrize("block_words", [1, 120, tallies.BLOCK_WORDS])
def test_counts_are_exact_for_any_block_size(spark, lessons, monkeypatch, block_words):
    expected = Counter()
    for words, labels, features in word_tagger.with_features(lessons).collect():
        for i, (word, label) in enumerate(zip(words or [], labels or [])):
            if word is not None and label is not None:
                stride = len(features) // len(words)
                expected.update(
                    (feature, None, label)
                    for feature in features[i * stride :][:stride]
                )
                if i and labels[i - 1] is not None:
                    expected[None, labels[i - 1], label] += 1
    monkeypatch.setattr(tallies, "BLOCK_WORDS", block_words)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        model = word_tagger.fit_tagger(lessons).collect()
    assert Counter(map(tuple, model)) == Counter(
        (*key, count) for key, count in expected.items()
    )


def test_training_does_not_group_or_shuffle_by_feature(lessons):
    plan = get_query_plan(word_tagger.fit_tagger(lessons))
    assert not re.search(r"(Keys \[\d+\]: \[|hashpartitioning\().*\bfeature#", plan)
