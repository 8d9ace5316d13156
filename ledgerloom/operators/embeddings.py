"""Look up chunk embeddings in service responses by text hash, or compute them with a model."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    coalesce,
    col,
    count,
    count_distinct,
    length,
    lit,
    max_by,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerloom.conventions import INDEX_DIMENSION
from ledgerloom.functions.matrices import as_lists, normalize_rows
from ledgerloom.functions.segments import joined, extract_search_terms, text_hash
from ledgerloom.functions.vectors import is_valid_vector, get_vector_error
from ledgerloom.operators.models import ModelLoader, apply_model
from ledgerloom.operators.relational import join_skewed, latest_per_key

RESPONSE_ORDER = ["embedded_at", "response_id"]


def with_stored_embedding(
    chunks: DataFrame, responses: DataFrame, dimension: int = INDEX_DIMENSION
) -> DataFrame:
    """Add ``text_hash`` and its latest response's ID, ``embedding`` and validation ``verdict``.

    The latest response is used even if it is invalid and an older one is valid. ``embedding`` is
    null unless ``verdict`` is ``ok``.
    """
    latest_responses = latest_per_key(responses, ["text_hash"], RESPONSE_ORDER).drop(
        "embedded_at"
    )
    hashed = chunks.withColumn("text_hash", text_hash(col("sentences")))
    embedding = col("embedding")
    return (
        join_skewed(hashed, latest_responses, ["text_hash"], "left")
        .withColumn(
            "verdict", coalesce(get_vector_error(embedding, dimension), lit("ok"))
        )
        .withColumn("embedding", when(col("verdict") == "ok", embedding))
    )


def deduplicate_texts(
    chunks: DataFrame, responses: DataFrame, dimension: int = INDEX_DIMENSION
) -> DataFrame:
    """Return one row per distinct non-empty text, with counts and a ``needs_embedding`` flag."""
    text = joined(col("sentences"))
    text_counts = (
        chunks.where(text != "")
        .groupBy(
            text_hash(col("sentences")).alias("text_hash"),
            length(text).alias("n_chars"),
        )
        .agg(
            count("*").alias("chunks"),
            count_distinct("business_id").alias("businesses"),
            F.min("chunk_id").alias("first_chunk_id"),
        )
    )
    is_invalid = ~is_valid_vector(col("embedding"), dimension)
    embedding_status = (
        responses.withColumn("is_faulty", is_invalid)
        .groupBy("text_hash")
        .agg(max_by("is_faulty", struct(*RESPONSE_ORDER)).alias("needs_embedding"))
    )
    return text_counts.join(embedding_status, "text_hash", "left").fillna(
        {"needs_embedding": True}
    )


def with_new_embedding(
    chunks: DataFrame,
    load_embedder: ModelLoader | None = None,
    dimension: int = INDEX_DIMENSION,
) -> DataFrame:
    """Add an ``embedding`` of the joined ``sentences``, using feature hashing if no model is given."""
    text = joined(col("sentences"))
    if load_embedder is None:
        return chunks.withColumn("embedding", hashed_embedding(text, dimension))
    return chunks.withColumn(
        "embedding",
        apply_model(chunks.sparkSession, load_embedder, text, "array<float>"),
    )


def hashed_embedding(text: Column, dimension: int = INDEX_DIMENSION) -> Column:
    """Embed ``text`` as a unit vector using feature hashing, which requires no model.

    Each term's hash determines an index and a weight, so texts that share terms get similar
    vectors. The full text is an extra feature, to distinguish texts that differ only in term order.
    """

    @arrow_udf("array<float>")
    def vectorize(hash_lists: pa.Array) -> pa.Array:
        hashes = hash_lists.flatten().to_numpy()
        flat_indices = (
            hash_lists.value_parent_indices().to_numpy() * dimension
            + hashes % dimension
        )
        sums = np.bincount(flat_indices, hashes / 2.0**63, len(hash_lists) * dimension)
        return as_lists(normalize_rows(sums.reshape(-1, dimension)).astype(np.float32))

    features = array_append(extract_search_terms(text), text)
    return vectorize(transform(features, lambda feature: xxhash64(feature)))
