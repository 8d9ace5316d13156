"""A logistic regression sentiment classifier trained on the terms of reviewed chunks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_position,
    array_remove,
    col,
    element_at,
    exp,
    explode,
    lit,
    pmod,
    regexp_replace,
    split,
    sqrt,
    transform,
)

from ledgerloom.functions.matrices import as_lists
from ledgerloom.functions.segments import joined, extract_search_terms
from ledgerloom.operators.relational import join_skewed
from ledgerloom.operators.sentiment import NEGATIVE, NEUTRAL, POSITIVE
from ledgerloom.session import cached

LABELS = [NEUTRAL, POSITIVE, NEGATIVE]
NEGATIONS = ["not", "no", "never"]

# Feature hashing bounds the model size without dropping any terms.
TERM_BUCKETS = 2**20
REG_PARAM = 0.1
MAX_ITERATIONS = 15

# Added to every chunk, so that empty chunks still have a feature and the model is never empty.
_BIAS_TERM = ""


def fit_sentiment_model(chunks: DataFrame) -> DataFrame:
    """Fit a model with one row per hashed ``term`` and per-label ``weights`` and ``intercepts``.

    One empty example is added per label, so all three classes are represented even when the
    reviews are scarce or imbalanced.
    """
    spark = chunks.sparkSession
    label = array_position(lit(LABELS), col("reviewed_sentiment")) - 1
    examples = (
        chunks.where(col("reviewed_sentiment").isin(LABELS))
        .select(label.alias("label"), _hash_terms().alias("terms"))
        .union(spark.range(0, len(LABELS), 1, 1).select("id", lit([_BIAS_TERM])))
    )
    with cached(examples):
        vectorizer = CountVectorizer(
            inputCol="terms", outputCol="counts", vocabSize=TERM_BUCKETS + 1
        ).fit(examples)
        normalizer = Normalizer(inputCol="counts", outputCol="features")
        classifier = LogisticRegression(
            family="multinomial",
            regParam=REG_PARAM / examples.count(),
            standardization=False,
            maxIter=MAX_ITERATIONS,
        ).fit(normalizer.transform(vectorizer.transform(examples)))
    weights = np.ascontiguousarray(classifier.coefficientMatrix.toArray().T)
    table = pa.table({"term": vectorizer.vocabulary, "weights": as_lists(weights)})
    intercepts = lit(classifier.interceptVector.toArray().tolist())
    return spark.createDataFrame(table).withColumn("intercepts", intercepts)


def predict_sentiment(chunks: DataFrame, model: DataFrame) -> DataFrame:
    """Return each chunk's ``predicted_sentiment``, with its probability as ``confidence``."""
    term_count = col("count")
    norm = sqrt(F.sum(term_count * term_count))
    # Round off floating-point noise from summation order, so identical texts get identical scores.
    logits = (
        F.round(
            F.sum(term_count * col("weights")[i]) / norm + F.max(col("intercepts")[i]),
            9,
        )
        for i in range(len(LABELS))
    )
    max_logit = array_max("logits")
    exp_sum = aggregate(
        "logits", lit(0.0), lambda acc, logit: acc + exp(logit - max_logit)
    )
    terms = chunks.select("chunk_id", explode(_hash_terms()).alias("term"))
    return (
        join_skewed(terms.groupBy("chunk_id", "term").count(), model, ["term"])
        .groupBy("chunk_id")
        .agg(array(*logits).alias("logits"))
        .select(
            "chunk_id",
            element_at(
                lit(LABELS), array_position("logits", max_logit).cast("int")
            ).alias("predicted_sentiment"),
            (1 / exp_sum).alias("confidence"),
        )
    )


def _hash_terms() -> Column:
    """Hash a chunk's terms, merging each negation with the term that follows it."""
    text = array_join(extract_search_terms(joined(col("sentences"))), " ")
    merged_text = regexp_replace(text, f"(?<![^ ])({'|'.join(NEGATIONS)}) ", "$1_")
    terms = array_remove(split(merged_text, " "), "")
    hashed = transform(
        terms, lambda term: pmod(F.hash(term), TERM_BUCKETS).cast("string")
    )
    return array_append(hashed, _BIAS_TERM)
