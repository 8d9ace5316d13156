"""Tests that evaluate the trained models on holdout data."""

from itertools import accumulate

import numpy as np
import pytest

from ledgerloom.learning import word_tagger
from ledgerloom.plans import learning
from ledgerloom.plans.learning import TRAINING_CUTOFF
from tests.expected.annotation import text_of
from tests.expected.search import filter_valid_embeddings
from tests.support import (
    Tables,
    assert_same_rows,
    group_rows,
    make_timestamp,
    get_key,
    collect_rows,
)


def held_out(tables):
    return [
        chunk
        for chunk in tables.tagged_chunks
        if chunk["upload_timestamp"] >= TRAINING_CUTOFF
    ]


def f1(predicted, expected):
    return 2 * len(predicted & expected) / (len(predicted) + len(expected))


@pytest.fixture
def data(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("data", ["sample", "large_sample"], indirect=True)
def test_part_of_speech_accuracy(spark, data):
    tokens = {chunk["chunk_id"]: chunk["tokens"] or [] for chunk in data.tagged_chunks}
    holdout_ids = {chunk["chunk_id"] for chunk in held_out(data)}
    train_vocab = {
        token["word"].lower()
        for chunk_id in tokens.keys() - holdout_ids
        for token in tokens[chunk_id]
    }
    rows = collect_rows(learning.learn_pos_tags(spark, data.path))
    assert len(rows) == sum(len(tokens[chunk_id]) for chunk_id in holdout_ids)
    expected = [tokens[row["chunk_id"]][row["token_no"] - 1] for row in rows]
    assert [row["word"] for row in rows] == [token["word"] for token in expected]
    is_correct = np.array(
        [row["predicted_pos"] == token["pos"] for row, token in zip(rows, expected)]
    )
    assert is_correct.mean() >= 0.98
    assert (
        is_correct[[row["word"].lower() not in train_vocab for row in rows]].mean()
        >= 0.9
    )


@pytest.mark.parametrize(
    "data, least", [("sample", 0.9), ("large_sample", 0.95)], indirect=["data"]
)
def test_entity_f1(spark, data, least):
    span_key = "chunk_id first_token last_token label"
    expected = {
        get_key(c | entity, span_key)
        for c in held_out(data)
        for entity in c["entities"] or []
    }
    predicted = {
        get_key(row, span_key)
        for row in collect_rows(learning.learn_named_entities(spark, data.path))
    }
    positions = [
        (chunk_id, i)
        for chunk_id, first, last, _ in predicted
        for i in range(first, last + 1)
    ]
    assert len(positions) == len(set(positions))
    assert f1(predicted, expected) >= least


@pytest.mark.parametrize("data", ["sample", "large_sample"], indirect=True)
def test_sentence_break_f1(spark, data):
    expected = {
        (chunk["chunk_id"], word_offset)
        for chunk in held_out(data)
        for word_offset in accumulate(
            len(sentence.split()) for sentence in (chunk["sentences"] or [])[:-1]
        )
    }
    rows = collect_rows(learning.learn_sentence_breaks(spark, data.path))
    assert f1({get_key(row, "chunk_id after_word") for row in rows}, expected) >= 0.98


@pytest.mark.parametrize(
    "data, least", [("sample", 0.65), ("large_sample", 0.8)], indirect=["data"]
)
def test_sentiment_accuracy(spark, data, least):
    predicted = group_rows(
        collect_rows(learning.learn_sentiment(spark, data.path)), "chunk_id"
    )
    is_correct = [
        predicted[(chunk["chunk_id"],)][0]["predicted_sentiment"]
        == chunk["reviewed_sentiment"]
        for chunk in held_out(data)
        if chunk["reviewed_sentiment"]
    ]
    assert np.mean(is_correct) >= least


def test_sentiment_covers_all_holdout_chunks_and_depends_only_on_text(spark, odd):
    texts = {chunk["chunk_id"]: text_of(chunk) for chunk in held_out(odd)}
    rows = collect_rows(learning.learn_sentiment(spark, odd.path))
    assert sorted(row["chunk_id"] for row in rows) == sorted(texts)
    assert all(1 / 3 <= row["confidence"] <= 1 for row in rows)
    predictions = {
        (texts[row["chunk_id"]], row["predicted_sentiment"], row["confidence"])
        for row in rows
    }
    assert len(predictions) == len(set(texts.values()))


@pytest.mark.parametrize(
    "data, gain",
    [("sample", 0.3), ("large_sample", 0.5), ("odd", -1)],
    indirect=["data"],
)
def test_embeddings_outperform_mean_baseline(spark, data, gain):
    valid_entries = {
        e["entry_id"]: e
        for e in filter_valid_embeddings(data.search_entries, allow_zero=False)
    }
    train_ids = {
        key
        for key, entry in valid_entries.items()
        if entry["indexed_at"] < TRAINING_CUTOFF
    }
    rows = collect_rows(learning.learn_text_embeddings(spark, data.path))
    predicted = {row["entry_id"]: row["predicted_embedding"] for row in rows}
    assert (
        predicted.keys()
        == {entry["entry_id"] for entry in data.search_entries} - train_ids
    )
    assert np.allclose(np.linalg.norm(list(predicted.values()), axis=1), 1, atol=1e-4)

    def mean_cosine_similarity(predict):
        pairs = (
            (predict(key), valid_entries[key]["embedding"])
            for key in valid_entries.keys() - train_ids
        )
        return np.mean(
            [np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) for a, b in pairs]
        )

    mean_embedding = np.mean(
        [valid_entries[key]["embedding"] for key in train_ids], axis=0
    )
    assert (
        mean_cosine_similarity(predicted.get)
        >= mean_cosine_similarity(lambda _: mean_embedding) + gain
    )


@pytest.mark.parametrize(
    "job",
    [
        learning.learn_pos_tags,
        learning.learn_named_entities,
        learning.learn_sentence_breaks,
    ],
)
def test_holdout_labels_do_not_leak(spark, tables, tmp_path, job):
    def mask_labels(chunk):
        tokens = chunk["tokens"] and [
            token and token | {"pos": "X"} for token in chunk["tokens"]
        ]
        return chunk | {"tokens": tokens, "entities": [], "sentences": [text_of(chunk)]}

    masked_chunks = [
        mask_labels(chunk) if chunk["upload_timestamp"] >= TRAINING_CUTOFF else chunk
        for chunk in tables.tagged_chunks
    ]
    masked_tables = Tables.write(tmp_path, tagged_chunks=masked_chunks)
    assert_same_rows(
        job(spark, masked_tables.path), collect_rows(job(spark, tables.path))
    )


def write_train_test_tables(folder, chunks):
    """Write each chunk twice: once in the training set and once in the holdout set."""
    dated = (
        chunk | {"upload_timestamp": make_timestamp(day)}
        for day in (0, 100)
        for chunk in chunks
    )
    return Tables.write(
        folder, tagged_chunks=(c | {"chunk_id": n} for n, c in enumerate(dated))
    )


def test_every_label_can_be_predicted(spark, tmp_path):
    def make_chunk(n):
        tokens = [(f"first{n}", f"TAG{n}"), (f"last{n}", f"TAG{n + 40}")]
        return {"tokens": tokens, "entities": [("", f"TYPE{n}", 1, 2)]}

    tables = write_train_test_tables(tmp_path, [make_chunk(n) for n in range(40)] * 3)
    tags_df = learning.learn_pos_tags(spark, tables.path).select(
        "word", "predicted_pos"
    )
    assert dict(tags_df.collect()) == dict(
        token for n in range(40) for token in make_chunk(n)["tokens"]
    )
    entities_df = learning.learn_named_entities(spark, tables.path).drop("chunk_id")
    assert set(entities_df.collect()) == {(1, 2, f"TYPE{n}") for n in range(40)}


def test_non_broadcast_model_matches_broadcast_predictions(spark, tables, monkeypatch):
    broadcast_rows = collect_rows(learning.learn_pos_tags(spark, tables.path))
    monkeypatch.setattr(word_tagger, "MOST_BROADCAST_WEIGHTS", 1)
    assert_same_rows(learning.learn_pos_tags(spark, tables.path), broadcast_rows)


def test_sentiment_model_uses_terms_seen_only_once(spark, tmp_path):
    reviews = {"splendid": "Positive", "dreadful": "Negative", "adequate": "Neutral"}
    chunks = [
        {"sentences": [word], "reviewed_sentiment": label}
        for word, label in reviews.items()
    ]
    tables = write_train_test_tables(tmp_path, chunks)
    rows = collect_rows(
        learning.learn_sentiment(spark, tables.path).orderBy("chunk_id")
    )
    assert [row["predicted_sentiment"] for row in rows] == list(reviews.values())
