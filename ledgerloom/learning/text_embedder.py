"""A text embedding model trained on texts with known embeddings.

A term's vector is the mean deviation from the global mean embedding among entries that contain the
term. It is weighted by its squared norm, which downweights terms that occur everywhere. A text's
embedding is the global mean plus an offset in the direction of its summed term vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    arrow_udf,
    col,
    count,
    explode,
    lit,
    pmod,
    sqrt,
    transform,
    when,
    zip_with,
)

from ledgerloom.conventions import INDEX_DIMENSION
from ledgerloom.functions.columns import let
from ledgerloom.functions.matrices import as_lists
from ledgerloom.functions.segments import joined, extract_search_terms
from ledgerloom.session import checkpointed

MAX_MODEL_PARAMETERS = 2**25

# Pseudocount of zero-deviation entries added when computing each term's mean.
SHRINKAGE = 2

_BIAS_FEATURE = 0


def fit_text_embedder(
    entries: DataFrame, dimension: int = INDEX_DIMENSION
) -> DataFrame:
    """Fit a weighted ``vector`` for each hashed term, storing the global mean as feature 0.

    All entries must have a valid, nonzero embedding.
    """
    totals = (
        F.sum(col("embedding")[axis] / col("length")) for axis in range(dimension)
    )
    sums = checkpointed(
        entries.withColumn("length", sqrt(_squared_norm("embedding")))
        .withColumn(
            "feature", explode(array_append(_hash_features(dimension), _BIAS_FEATURE))
        )
        .groupBy("feature")
        .agg(count("*").alias("entries"), array(*totals).alias("total"))
    )
    is_bias = col("feature") == _BIAS_FEATURE
    doc_freq = col("entries")
    bias_row = sums.where(is_bias).first()
    mean = lit(
        [total / bias_row.entries for total in bias_row.total] if bias_row else [0.0]
    )
    deviation = zip_with(
        "total",
        mean,
        lambda total, avg: (total - doc_freq * avg) / (doc_freq + SHRINKAGE),
    )
    weighted = let(
        _squared_norm("deviation"),
        lambda weight: transform("deviation", lambda x: x * weight),
    )
    vector = when(is_bias, mean).otherwise(weighted).cast("array<float>")
    return sums.withColumn("deviation", deviation).select(
        "feature", vector.alias("vector")
    )


def predict_embeddings(
    entries: DataFrame, model: DataFrame, dimension: int = INDEX_DIMENSION
) -> DataFrame:
    """Return a unit-length ``predicted_embedding`` for each entry.

    Entries with no known terms fall back to the normalized mean. The number of hash buckets bounds
    the broadcast size, regardless of the amount of training data.
    """
    broadcast_model = model.sparkSession.sparkContext.broadcast(
        model.toArrow().combine_chunks()
    )

    @arrow_udf("array<float>")
    def embed(feature_lists: pa.Array) -> pa.Array:
        features, vectors = broadcast_model.value.columns
        vectors = pc.list_flatten(vectors).to_numpy().reshape(-1, dimension)
        mean = vectors[features.to_numpy() == _BIAS_FEATURE].sum(axis=0)
        matches = pc.index_in(feature_lists.flatten(), features)
        row_ids = (
            feature_lists.value_parent_indices().filter(matches.is_valid()).to_numpy()
        )
        vector_ids = matches.drop_null().to_numpy()
        sums = [
            np.bincount(row_ids, axis[vector_ids], len(feature_lists))
            for axis in vectors.T
        ]
        scale = np.sqrt(max(0.0, 1 - mean @ mean))
        embeddings = mean + scale * _safe_normalize_rows(
            np.column_stack(sums), if_none=0.0
        )
        return as_lists(
            _safe_normalize_rows(embeddings, if_none=dimension**-0.5).astype(np.float32)
        )

    return entries.select(
        "entry_id", embed(_hash_features(dimension)).alias("predicted_embedding")
    )


def _squared_norm(vector_col: str) -> Column:
    return aggregate(vector_col, lit(0.0), lambda acc, x: acc + F.pow(x, 2))


def _safe_normalize_rows(matrix: np.ndarray, if_none: float) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=np.full(matrix.shape, if_none), where=norms > 0)


def _hash_features(dimension: int) -> Column:
    buckets = MAX_MODEL_PARAMETERS // dimension
    terms = extract_search_terms(joined(col("sentences")))
    return array_distinct(
        transform(terms, lambda term: pmod(F.hash(term), buckets) + 1)
    )
