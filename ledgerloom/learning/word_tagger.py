"""A naive Bayes tagger that labels each word from its context words and the previous label.

The model is a table of counts per (hashed feature, label) and per (previous label, label) pair.
Training is a single aggregation, and models fitted on separate data can be merged by summing their
counts. Only observed pairs have a weight, so the model stays sparse for any number of labels.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    get,
    lit,
    lower,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
)

from ledgerloom.functions.columns import prevent_pushdown, null_to_empty_array
from ledgerloom.learning.tallies import count_cooccurrences
from ledgerloom.learning.viterbi import Transitions
from ledgerloom.operators.relational import collect_if_small, exploded, join_skewed

FEATURE_BUCKETS = 2**20
MOST_BROADCAST_WEIGHTS = 4_000_000
MAX_TABLE_SLICES = 16
MAX_TRANSITIONS = 1_000_000

# The previous label is weighted like a single word feature. A higher weight makes name spans
# extend over unseen words.
TRANSITION_WEIGHT = 1.0

_FEATURES_PER_WORD = 14
_SCORES_PER_BLOCK = 200_000
_SCORES_PER_DECODE_BATCH = 2_000_000
# Weights are fixed-point integers in this unit, so sums do not depend on summation order.
_WEIGHT_UNIT = 2.0**-16


def fit_tagger(sequences: DataFrame) -> DataFrame:
    """Fit a model on sequences of ``words`` and ``labels``, skipping nulls in either.

    Each row counts the ``uses`` of a ``label`` with a ``feature`` or a previous label (``follows``).
    """
    word, position = col("word"), col("place")
    label = get("labels", position)
    prev_label = get("labels", position - 1)
    return count_cooccurrences(
        exploded(_with_word_attributes(sequences), "words", "place", "word")
        .where(word.isNotNull() & label.isNotNull())
        .select(_hash_word_features(word, position), prev_label, label)
        .toDF("features", "follows", "label")
    )


def with_features(sequences: DataFrame) -> DataFrame:
    """Add the model-independent ``features`` of all ``words``, flattened in word order."""
    features = null_to_empty_array(flatten(transform("words", _hash_word_features)))
    return _with_word_attributes(sequences).select(
        *sequences.columns, features.alias("features")
    )


class Tagger:
    """A model prepared for inference, broadcast where possible to avoid shuffling the words.

    Small models are broadcast in sparse form. Larger ones use a dense feature-by-label table, which
    takes 4 MB per label regardless of training set size and is collected in slices. A model with so
    many labels that it needs more than ``MAX_TABLE_SLICES`` slices falls back to a join.

    Each feature's label distribution is smoothed towards the priors, so rare features have little
    effect. Transitions are smoothed the same way. Each sequence gets the labels with the highest
    total score. Labels and transitions are always broadcast, so having more than
    ``MAX_TRANSITIONS`` raises an error.
    """

    def __init__(self, model: DataFrame, transition_weight: float = TRANSITION_WEIGHT):
        spark = model.sparkSession
        feature_counts = model.where(col("feature").isNotNull())
        label_counts = model.groupBy("label", "follows").agg(
            F.sum("uses"), count("feature")
        )
        counts = collect_if_small(label_counts.coalesce(1), MAX_TRANSITIONS)
        if counts is None:
            raise ValueError(
                f"The model has more than {MAX_TRANSITIONS} labels and transitions."
            )
        totals = dict(
            sorted((label, n) for label, prev, n, _ in counts if prev is None)
        )
        self._size = sum(n_features for *_, n_features in counts)
        if not self._size:
            return
        priors = np.array(list(totals.values())) / sum(totals.values())
        labels = pa.array(list(totals), pa.string())
        transitions = _compute_transitions(
            counts, list(totals), priors, transition_weight
        )
        self._chain = spark.sparkContext.broadcast(
            (labels, _quantize_weights(np.log(priors)), transitions)
        )

        label_ids = np.arange(len(labels), dtype=np.int32)
        label_table = pa.table({"label": labels, "number": label_ids, "prior": priors})
        weight = F.round(expr("log1p(uses / prior)") / _WEIGHT_UNIT).cast("int")
        with_priors = feature_counts.join(
            broadcast(spark.createDataFrame(label_table)), "label"
        )
        self._weights = with_priors.select("feature", "number", weight.alias("weight"))
        self._shared = None
        n_slices = -(-FEATURE_BUCKETS * len(labels) // MOST_BROADCAST_WEIGHTS)
        if self._size <= MOST_BROADCAST_WEIGHTS:
            self._shared = spark.sparkContext.broadcast(
                _to_sparse_weights(self._weights.toArrow())
            )
        elif n_slices <= MAX_TABLE_SLICES:
            table = _to_dense_weights(self._weights, len(labels), n_slices)
            self._shared = spark.sparkContext.broadcast(table)

    def with_labels(
        self, sequences: DataFrame, keys: Sequence[str], name: str
    ) -> DataFrame:
        """Add one label per word from ``features``. A null word or empty model yields null."""
        if not self._size:
            labelled = sequences.withColumn(name, array().cast("array<string>"))
        elif self._shared:
            labelled = sequences.withColumn(name, prevent_pushdown(self._in_row()))
        else:
            labelled = sequences.join(
                self._by_join(sequences, keys, name), list(keys), "left"
            )
        labels = transform(
            "words", lambda word, i: when(word.isNotNull(), get(name, i))
        )
        return labelled.withColumn(name, labels)

    def _in_row(self) -> Column:
        weights_bc = self._shared

        def score_words(features: pa.Array, labels: int) -> np.ndarray:
            word_features = features.to_numpy().reshape(-1, _FEATURES_PER_WORD)
            if isinstance(weights_bc.value, np.ndarray):
                return sum(
                    weights_bc.value.take(feature, axis=0)
                    for feature in word_features.T
                )
            blocks = np.array_split(
                word_features, 1 + len(word_features) * labels // _SCORES_PER_BLOCK
            )
            return np.vstack(
                [_sum_weights(block, labels, *weights_bc.value) for block in blocks]
            )

        return self._decoded("features", _FEATURES_PER_WORD, score_words)

    def _by_join(
        self, sequences: DataFrame, keys: Sequence[str], name: str
    ) -> DataFrame:
        def score_words(words: pa.Array, labels: int) -> np.ndarray:
            scores, (label_id, weight) = (
                np.zeros((len(words), labels)),
                words.flatten().flatten(),
            )
            word_idx = np.repeat(
                np.arange(len(words)), words.value_lengths().to_numpy()
            )
            scores[word_idx, label_id.to_numpy()] = weight.to_numpy()
            return scores

        slots = exploded(
            sequences.select(*keys, "features"), "features", "_slot", "feature"
        )
        word_features = slots.select(
            *keys, expr(f"_slot DIV {_FEATURES_PER_WORD} AS _word"), "feature"
        )
        return (
            join_skewed(word_features, self._weights, ["feature"], "left")
            .fillna(0, ["number", "weight"])
            .groupBy(*keys, "_word", "number")
            .agg(F.sum("weight").alias("weight"))
            .groupBy(*keys, "_word")
            .agg(collect_list(struct("number", "weight")).alias("weights"))
            .groupBy(*keys)
            .agg(sort_array(collect_list(struct("_word", "weights"))).alias("_words"))
            .select(*keys, self._decoded("_words.weights", 1, score_words).alias(name))
        )

    def _decoded(
        self,
        array_col: str,
        items_per_word: int,
        score_fn: Callable[[pa.Array, int], np.ndarray],
    ) -> Column:
        """Viterbi-decode an array column, using ``score_fn`` to score each word and label."""
        chain_bc = self._chain

        @arrow_udf("array<string>")
        def decode_labels(sequences: pa.Array) -> pa.Array:
            labels, biases, transitions = chain_bc.value
            decoder = Transitions(*transitions)
            best_paths = []
            lengths = sequences.value_lengths().to_numpy() // items_per_word
            batch_ids = lengths.cumsum() * len(labels) // _SCORES_PER_DECODE_BATCH
            for rows in np.split(
                np.arange(len(lengths)), np.flatnonzero(np.diff(batch_ids)) + 1
            ):
                scores = score_fn(
                    sequences.slice(rows[0], len(rows)).flatten(), len(labels)
                )
                best_paths.append(decoder.best_labels(scores + biases, lengths[rows]))
            offsets = np.append(0, lengths.cumsum()).astype(np.int32)
            return pa.ListArray.from_arrays(
                offsets, labels.take(np.concatenate(best_paths))
            )

        return decode_labels(array_col)


def _compute_transitions(
    counts: list, labels: list[str], priors: np.ndarray, weight: float
) -> tuple:
    """Compute the ``Transitions`` arguments, scoring each transition relative to the priors."""
    label_ids = {label: i for i, label in enumerate(labels)}
    observed = [
        (label_ids[prev], label_ids[label], n)
        for label, prev, n, _ in counts
        if prev in label_ids
    ]
    sources, targets, pair_counts = np.array(observed, np.int64).reshape(-1, 3).T
    penalties = np.log1p(np.bincount(sources, pair_counts, len(labels)))
    gains = np.log1p(pair_counts / priors[targets])
    return (
        _quantize_weights(weight * penalties),
        sources,
        targets,
        _quantize_weights(weight * gains),
    )


def _quantize_weights(weights: np.ndarray) -> np.ndarray:
    return np.round(weights / _WEIGHT_UNIT).astype(np.int64)


def _to_sparse_weights(weights: pa.Table) -> tuple:
    """Convert the weights to CSR arrays: per-feature offsets, label ids and values."""
    features, *entries = (
        column.to_numpy() for column in weights.sort_by("feature").columns
    )
    return (
        features.searchsorted(np.arange(FEATURE_BUCKETS + 1)).astype(np.int32),
        *entries,
    )


def _to_dense_weights(weights: DataFrame, labels: int, n_slices: int) -> np.ndarray:
    """Collect the weights into a feature-by-label matrix, with zeros for unobserved pairs."""
    table = np.zeros((FEATURE_BUCKETS, labels), np.int32)
    for slice_id in range(n_slices):
        weight_slice = weights.where(col("feature") % n_slices == slice_id).toArrow()
        features, label_ids, values = (
            column.to_numpy() for column in weight_slice.columns
        )
        np.add.at(table, (features, label_ids), values)
    return table


def _sum_weights(
    word_features: np.ndarray, labels: int, starts: np.ndarray, *entries: np.ndarray
) -> np.ndarray:
    """Sum the sparse weights per label for each row of features."""
    offsets = starts[word_features.ravel()]
    counts = starts[word_features.ravel() + 1] - offsets
    entry_idx = np.arange(counts.sum()) + np.repeat(
        offsets - (counts.cumsum() - counts), counts
    )
    label_ids, weights = (column[entry_idx] for column in entries)
    word_idx = np.repeat(np.arange(word_features.size) // _FEATURES_PER_WORD, counts)
    return np.bincount(
        word_idx * labels + label_ids, weights, len(word_features) * labels
    ).reshape(-1, labels)


def _with_word_attributes(sequences: DataFrame) -> DataFrame:
    return sequences.withColumns(
        {
            "_lowered": transform("words", lambda word: F.hash(lower(word))),
            "_shapes": transform("words", _word_shape),
        }
    )


def _hash_word_features(word: Column, place: Column) -> Column:
    """Hash the features of the word at 0-based ``place``. Requires ``_with_word_attributes``."""

    def get_neighbours(name: str, *offsets: int) -> list[Column]:
        return [coalesce(get(name, place + offset), lit(0)) for offset in offsets]

    far_left, left, current, right, far_right = get_neighbours(
        "_lowered", -2, -1, 0, 1, 2
    )
    shapes = get_neighbours("_shapes", -1, 0, 1)
    templates = [
        *([unigram] for unigram in (far_left, left, current, right, far_right)),
        [far_left, left],
        [left, current],
        [current, right],
        [right, far_right],
        [left, right],
        *([substring(lower(word), -length, length)] for length in (2, 3)),
        [shapes[1]],
        shapes,
    ]
    indexed = zip(range(_FEATURES_PER_WORD), templates, strict=True)
    return array(
        *(pmod(F.hash(lit(i), *parts), FEATURE_BUCKETS) for i, parts in indexed)
    )


def _word_shape(word: Column) -> Column:
    """Hash the first and last character classes: ``Mills`` is ``Xx``, ``12.`` is ``9.``."""

    def classify_character(character: Column) -> Column:
        return (
            when(character.between("a", "z"), "x")
            .when(character.between("0", "9"), "9")
            .when(character != lower(character), "X")
            .when(character != upper(character), "x")
            .otherwise(character)
        )

    return F.hash(
        *(classify_character(substring(word, position, 1)) for position in (1, -1))
    )
