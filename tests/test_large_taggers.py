"""Tests for taggers the size of those trained on a large corpus, built from synthetic counts."""

import re

from pyspark.sql.functions import explode

from ledgerloom.learning import word_tagger
from tests.support import assert_same_rows, get_query_plan, collect_rows


def test_large_model_tags_words_without_shuffle(spark, monkeypatch):
    buckets = word_tagger.FEATURE_BUCKETS
    model_df = spark.range(word_tagger.MOST_BROADCAST_WEIGHTS + 100_000).selectExpr(
        f"int(id % {buckets}) AS feature",
        "string(NULL) AS follows",
        f"string(id DIV {buckets}) AS label",
        "1 + pmod(xxhash64(id), 50) AS uses",
    )
    texts = [
        (n, [f"word{n}{i}" for i in range(n % 9)] + [None] * (n % 2)) for n in range(40)
    ]
    words_df = spark.createDataFrame(texts, "n int, words array<string>")
    features_df = word_tagger.with_features(words_df)

    def predict_tags():
        return (
            word_tagger.Tagger(model_df)
            .with_labels(features_df, ["n"], "tags")
            .select("n", "tags")
        )

    tagged_df = predict_tags()
    assert not re.search("Join|Exchange", get_query_plan(tagged_df))
    assert tagged_df.select(explode("tags")).dropna().distinct().count() == 4
    monkeypatch.setattr(word_tagger, "MOST_BROADCAST_WEIGHTS", 1)
    assert_same_rows(tagged_df, collect_rows(predict_tags()))
