"""Hybrid search using reciprocal rank fusion (RRF) of several retrievers (Cormack et al. 2009)."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from ledgerloom.conventions import INDEX_DIMENSION
from ledgerloom.functions.segments import joined
from ledgerloom.operators.relational import checkpoint_lookup, union_all
from ledgerloom.operators.text_search import (
    DEFAULT_TOP_K,
    full_text_hits,
    search_keywords,
    rank_hits,
)
from ledgerloom.operators.vector_search import VectorSearch, find_nearest_entries
from ledgerloom.session import run_concurrently

RANK_OFFSET = 60


def hybrid_search(
    entries: DataFrame,
    requests: DataFrame,
    k: int = DEFAULT_TOP_K,
    dimension: int = INDEX_DIMENSION,
) -> DataFrame:
    """Fuse vector, full-text and keyword search into the top ``k`` in-scope texts per request."""
    cosine_search = VectorSearch(k, cosine=True, scoped=True, dimension=dimension)
    retrievers = {
        "vector": lambda: find_nearest_entries(entries, requests, cosine_search),
        "full_text": lambda: full_text_hits(entries, requests, k),
        "keywords": lambda: search_keywords(entries, requests, k),
    }
    return fuse_rankings(retrievers, entries, k)


def fuse_rankings(
    retrievers: Mapping[str, Callable[[], DataFrame]],
    entries: DataFrame,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Merge the retrievers' hits into one ranking per request, deduplicated by ``text``.

    Entries with the same text count as one hit, which takes their minimum id and their best rank
    from each retriever.
    """
    hits = dict(
        zip(retrievers, run_concurrently(entries.sparkSession, *retrievers.values()))
    )
    all_hits = union_all(
        ranked.select(
            "request_id", "entry_id", "hit_rank", lit(name).alias("retriever")
        )
        for name, ranked in hits.items()
    )
    best_ranks = [
        F.min(when(col("retriever") == name, col("hit_rank"))) for name in hits
    ]
    scored = (
        entries.join(checkpoint_lookup(all_hits), "entry_id")
        .groupBy("request_id", joined(col("sentences")).alias("text"))
        .agg(
            F.min("entry_id").alias("entry_id"),
            sum(zeroifnull(1 / (RANK_OFFSET + rank)) for rank in best_ranks).alias(
                "score"
            ),
            sum(rank.isNotNull().cast("int") for rank in best_ranks).alias(
                "retrievers"
            ),
        )
    )
    return rank_hits(scored, [F.round("score", 12).desc()], k)
