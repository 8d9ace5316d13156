"""Score document quality from text, host and path using hierarchical empirical Bayes.

A text classifier gives each document a likelihood ratio. Its prior is the fraction of good
documents among the others on its path, shrunk towards the host mean, which is in turn shrunk
towards the corpus mean. Each level's shrinkage is estimated from its between-group variance.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    try_divide,
    try_parse_url,
)
from xxhash import xxh3_64_intdigest

from ledgerloom.llm.arrays import extend_hashes, find_runs
from ledgerloom.llm.corpus import (
    MAX_LABELLED,
    doc_key,
    sample_labelled_documents,
    exclude_documents,
)
from ledgerloom.llm.texts import as_bytes, byte_slices, apply_per_row, word_slices
from ledgerloom.operators.relational import join_skewed
from ledgerloom.session import checkpointed

_PROSE_PUNCTUATION = ".,;:'\"()-"
_SYMBOLS = set(punctuation) - set(_PROSE_PUNCTUATION)
_BYTE_CLASS_MASKS = np.array(
    [
        [chr(byte) in char_class for byte in range(256)]
        for char_class in (
            ascii_lowercase,
            ascii_uppercase,
            digits,
            _PROSE_PUNCTUATION,
            _SYMBOLS,
            "\n",
        )
    ],
    float,
)
_NUM_SIGNALS = len(_BYTE_CLASS_MASKS) + 5
_STEP_QUANTILES = (
    0.005,
    0.02,
    0.05,
    0.1,
    0.3,
    0.5,
    0.7,
    0.85,
    0.9,
    0.93,
    0.96,
    0.98,
    0.995,
)
_L2_PENALTY = 1.0
_NEWTON_STEPS = 15
_MAX_PRIOR = 0.999
_COMPLETE_POOLING = 2.0**50


@dataclass(frozen=True)
class TextClassifier:
    """Logistic regression on text signals, with step features to capture nonlinear effects."""

    steps: np.ndarray
    weights: np.ndarray
    good_share: float

    def log_odds(self, text: bytes) -> float:
        return float(
            _build_features(np.array([text_signals(text)]), self.steps)[0]
            @ self.weights
        )


def text_signals(text: bytes) -> list[float]:
    """Compute byte-class ratios, word and trigram repetition ratios, and two length features."""
    byte_counts = np.zeros(256)
    for _, chunk in byte_slices(text, 1):
        byte_counts += np.bincount(np.frombuffer(chunk, np.uint8), minlength=256)
    n_words = 0
    adjacent_repeats = 0
    word_hashes = []
    trigram_hashes = []
    for start, words in word_slices(text, 3):
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        unpaired = hashes[max(n_words - start - 1, 0) :]
        adjacent_repeats += np.count_nonzero(unpaired[1:] == unpaired[:-1])
        word_hashes.append(hashes)
        trigram_hashes.append(
            extend_hashes(extend_hashes(hashes[:-2], hashes[1:-1]), hashes[2:])
        )
        n_words = start + len(words)
    repeats = np.array([adjacent_repeats, n_words, max(n_words - 2, 0)])
    repeats[1:] -= [
        _count_distinct_hashes(word_hashes),
        _count_distinct_hashes(trigram_hashes),
    ]
    return [
        *(_BYTE_CLASS_MASKS @ byte_counts / max(len(text), 1)),
        *(repeats / max(n_words, 1)),
        n_words / max(len(text), 1),
        1 / math.sqrt(1 + n_words),
    ]


def fit_text_classifier(
    docs: DataFrame, labels: DataFrame, most_labelled: int = MAX_LABELLED
) -> TextClassifier:
    """Fit a classifier on up to ``most_labelled`` documents whose ``label`` is 1 or 0.

    Without any labels, the classifier predicts a probability of 0.5 for every text.
    """
    examples = (
        sample_labelled_documents(docs, labels, most_labelled)
        .select(
            "doc_id",
            "label",
            apply_per_row(text_signals, "array<double>", as_bytes()).alias("of"),
        )
        .groupBy("doc_id", "label")
        .agg(F.min("of").alias("signals"))
        .toArrow()
        .sort_by("doc_id")
    )
    signals = np.array(examples["signals"].to_pylist()).reshape(-1, _NUM_SIGNALS)
    is_good = np.array(examples["label"].to_pylist(), float)
    thresholds = (
        np.quantile(signals, _STEP_QUANTILES, axis=0) if len(signals) else signals
    )
    features = _build_features(signals, thresholds)
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = features.T * (probs * (1 - probs)) @ features + _L2_PENALTY * np.eye(
            len(weights)
        )
        weights += np.linalg.solve(
            hessian, features.T @ (is_good - probs) - _L2_PENALTY * weights
        )
    return TextClassifier(
        thresholds, weights, float(is_good.sum() + 1) / (len(is_good) + 2)
    )


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract a URL's host, without ``www.``, and the first directory of its path."""
    host, path = (try_parse_url(url, lit(part)) for part in ("HOST", "PATH"))
    return regexp_replace(lower(host), r"^www\.", ""), regexp_extract(
        path, "^/([^/]*)/", 1
    )


def score_quality(
    docs: DataFrame, classifier: TextClassifier, host: Column | str, path: Column | str
) -> DataFrame:
    """Compute ``text_score``, ``host_prior``, ``path_prior``, ``score`` and ``keep`` for each row.

    Rows are identified by ``doc_id`` and ``doc_key``. Scores and priors are probabilities that the
    document is good, and ``keep`` is true when ``score`` is at least 0.5. A null host or path is
    treated as an empty string. Priors are leave-one-out, so the only document on a path or host
    falls back to the parent level's prior. Texts are never truncated, so repeats count however far
    apart they are.
    """
    scored = checkpointed(
        docs.select(
            doc_key(),
            host,
            path,
            apply_per_row(classifier.log_odds, "double", as_bytes()),
        )
        .toDF("doc_key", "host", "path", "log_odds")
        .withColumns({name: concat_ws("", name) for name in ("host", "path")})
        .withColumn("text_score", _sigmoid(col("log_odds")))
    )
    text_score = col("text_score")
    doc_stats = scored.withColumns({"n": lit(1.0), "good": text_score})
    path_stats = checkpointed(_aggregate_group_stats(doc_stats, "host", "path"))
    (within_variance,) = path_stats.selectExpr(
        "try_divide(sum(squares - good * good / n), sum(n - 1))"
    ).first()
    path_strength = _estimate_prior_strength(
        _aggregate_group_stats(path_stats, "host"), within_variance
    )

    def downweight(count: Column, n: Column) -> Column:
        """Scale a path's count so it contributes at most ``path_strength`` documents to its host."""
        return count * path_strength / (n + path_strength)

    weighted_counts = {name: downweight(col(name), col("n")) for name in ("n", "good")}
    host_stats = checkpointed(
        _aggregate_group_stats(path_stats.withColumns(weighted_counts), "host")
    )
    host_strength = _estimate_prior_strength(
        _aggregate_group_stats(host_stats), within_variance
    )
    corpus_stats = _aggregate_group_stats(host_stats).first()
    corpus_prior = ((corpus_stats.good or 0) + 2 * classifier.good_share) / (
        (corpus_stats.n or 0) + 2
    )

    n = col("on_path.n")
    good = col("on_path.good")
    host_n = col("on_host.n") - downweight(n, n) + downweight(n - 1, n - 1)
    host_good = (
        col("on_host.good") - downweight(good, n) + downweight(good - text_score, n - 1)
    )
    host_prior = (host_good + host_strength * corpus_prior) / (host_n + host_strength)
    path_prior = (good - text_score + path_strength * host_prior) / (
        n - 1 + path_strength
    )
    log_likelihood_ratio = col("log_odds") - _logit(lit(classifier.good_share))
    score = _sigmoid(log_likelihood_ratio + _logit(path_prior))
    site_stats = join_skewed(
        path_stats.select("host", "path", struct("n", "good").alias("on_path")),
        host_stats.select("host", struct("n", "good").alias("on_host")),
        ["host"],
    )
    return join_skewed(scored, site_stats, ["host", "path"]).select(
        "doc_key.doc_id",
        "text_score",
        host_prior.alias("host_prior"),
        path_prior.alias("path_prior"),
        score.alias("score"),
        (score >= 0.5).alias("keep"),
        "doc_key",
    )


def drop_low_quality(
    docs: DataFrame, classifier: TextClassifier, host: Column | str, path: Column | str
) -> DataFrame:
    """Drop rows whose id and text match a low-quality document, preserving all columns."""
    return exclude_documents(
        docs, score_quality(docs, classifier, host, path).where(~col("keep"))
    )


def _count_distinct_hashes(hashes: list[np.ndarray]) -> int:
    return len(find_runs(np.sort(np.concatenate(hashes)))[0])


def _build_features(signals: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    step_features = (signals[:, None, :] > thresholds).reshape(
        len(signals), thresholds.size
    )
    return np.hstack([np.ones((len(signals), 1)), 10 * signals, step_features])


def _aggregate_group_stats(member_stats: DataFrame, *keys: str) -> DataFrame:
    """Aggregate members by ``keys``, including the sums needed to estimate their variance."""
    return member_stats.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.sum("good").alias("good"),
        F.count("*").alias("members"),
        F.sum(expr("good * good / n")).alias("squares"),
        F.sum(expr("n * n")).alias("squared_sizes"),
    )


def _estimate_prior_strength(
    group_stats: DataFrame, within_variance: float | None
) -> float:
    """Estimate the weight of a group's mean in its members' posteriors, as a document pseudo-count.

    This is ``within_variance``, the variance among the documents of a path, divided by the
    method-of-moments estimate of the between-member variance that it does not explain.
    """
    excess = expr("sum(squares - good * good / n)") - expr("sum(members - 1)") * lit(
        within_variance
    )
    variance = try_divide(excess, expr("sum(n - squared_sizes / n)"))
    (between_variance,) = group_stats.where("members > 1").agg(variance).first()
    return (
        max(within_variance / between_variance, 1.0)
        if (between_variance or 0) > 1e-12
        else _COMPLETE_POOLING
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _logit(probability: Column) -> Column:
    clipped = greatest(least(probability, lit(_MAX_PRIOR)), lit(1 - _MAX_PRIOR))
    return log(clipped / (1 - clipped))
