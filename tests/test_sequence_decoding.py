from functools import partial
from itertools import pairwise, product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.learning import annotators
from ledgerloom.learning.viterbi import Transitions
from ledgerloom.learning.word_tagger import TRANSITION_WEIGHT, Tagger
from ledgerloom.plans.learning import learn_named_entities
from tests.support import make_timestamp, get_key


@settings(max_examples=300, deadline=None)
@given(
    st.integers(0, 9999),
    st.integers(1, 4),
    st.lists(st.integers(0, 5), min_size=1, max_size=5),
)
def test_viterbi_decoding_matches_brute_force(seed, num_labels, lengths):
    rng = np.random.default_rng(seed)
    scores = rng.integers(-4, 5, (sum(lengths), num_labels))
    penalties = rng.integers(4, size=num_labels)
    weights = rng.integers(-5, 6, (num_labels, num_labels)).clip(0)

    def find_best_path(emissions):
        def score_path(path):
            transition_score = sum(
                weights[pair] - penalties[pair[0]] for pair in pairwise(path)
            )
            return transition_score + sum(
                row[label] for row, label in zip(emissions, path)
            )

        return min(
            product(range(num_labels), repeat=len(emissions)),
            key=lambda p: (-score_path(p), p[::-1]),
        )

    expected = [
        label
        for emissions in np.split(scores, np.cumsum(lengths))
        for label in find_best_path(emissions)
    ]
    transitions = Transitions(penalties, *np.nonzero(weights), weights[weights > 0])
    assert transitions.best_labels(scores, np.array(lengths)).tolist() == expected


def test_transitions_improve_entity_f1(spark, sample, monkeypatch):
    holdout_chunks = (
        chunk
        for chunk in sample.tagged_chunks
        if chunk["upload_timestamp"] >= make_timestamp(72)
    )
    ground_truth = {
        (chunk["chunk_id"], *get_key(entity, "first_token last_token label"))
        for chunk in holdout_chunks
        for entity in filter(None, chunk["entities"] or [])
    }

    def compute_f1(weight):
        monkeypatch.setattr(
            annotators, "Tagger", partial(Tagger, transition_weight=weight)
        )
        predicted = set(learn_named_entities(spark, sample.path).collect())
        return 2 * len(predicted & ground_truth) / (len(predicted) + len(ground_truth))

    assert compute_f1(TRANSITION_WEIGHT) > compute_f1(0) > 0.85
