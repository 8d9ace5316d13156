"""Persisted search indexes: postings, score bounds, statistics and documents in one table.

A single table lets them all be updated in one commit. Each row type has its own partitions, and
postings are bucketed by term, so a search can prune most irrelevant data. Statistics are additive:
each batch of documents appends one row of totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct, try_divide

from ledgerloom.conventions import INDEX_DIMENSION
from ledgerloom.operators import bm25, layout, phrases, text_search
from ledgerloom.operators.fusion import fuse_rankings
from ledgerloom.operators.layout import BUCKET_COLUMN
from ledgerloom.operators.relational import collect_if_small, join_skewed, union_all
from ledgerloom.operators.scopes import ENTRY_SCOPE
from ledgerloom.operators.text_search import DEFAULT_TOP_K
from ledgerloom.operators.vector_search import VectorSearch, find_nearest_entries

MOST_LISTED_TERMS = 2_000

# Document sources in priority order. Ties are broken in favor of the earlier origin.
ORIGINS = ["entry", "chunk"]

_STATISTICS, _DOCUMENTS, _BOUNDS = -1, -2, -3


def build_text_index_rows(
    entries: DataFrame, postings: DataFrame, buckets: int
) -> DataFrame:
    """Build full-text index rows for the entries, to be partitioned by ``BUCKET_COLUMN``."""
    statistics = text_search.compute_index_size(entries).select(
        struct("entries", "terms", lit(buckets).alias("buckets")).alias("statistics"),
        lit(_STATISTICS).alias(BUCKET_COLUMN),
    )
    postings = bm25.with_impact_block(postings)
    bounds = bm25.compute_block_bounds(postings).withColumn(BUCKET_COLUMN, lit(_BOUNDS))
    return (
        layout.partition_by_bucket(
            postings, "term", "block", "entry_id", buckets=buckets
        )
        .unionByName(bounds.sortWithinPartitions("term"), allowMissingColumns=True)
        .unionByName(statistics, allowMissingColumns=True)
    )


def get_postings(index: DataFrame) -> DataFrame:
    return index.where(col(BUCKET_COLUMN) >= 0)


def get_index_statistics(index: DataFrame) -> Row:
    """Return the count of ``entries`` with terms, their ``mean_length`` and ``buckets`` count."""
    return (
        index.where(col(BUCKET_COLUMN) == _STATISTICS)
        .select("statistics.*")
        .agg(
            F.sum("entries").alias("entries"),
            try_divide(F.sum("terms"), F.sum("entries")).alias("mean_length"),
            F.max("buckets").alias("buckets"),
        )
        .first()
    )


def full_text_hits(
    index: DataFrame, requests: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each request's top ``k`` in-scope entries by BM25, using only the index."""
    stats = get_index_statistics(index)
    query_terms = text_search.explode_query_terms(requests)
    postings, bounds = _filter_by_query_terms(index, query_terms, stats.buckets)
    return text_search.rank_by_bm25(
        bm25.score_top_k_candidates(postings, bounds, query_terms, stats, k), k
    )


def phrase_hits(
    index: DataFrame, requests: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each request's top ``k`` in-scope entries by phrase search over the index."""
    query_terms = text_search.explode_query_terms(requests)
    postings, _ = _filter_by_query_terms(
        index, query_terms, get_index_statistics(index).buckets
    )
    return phrases.search_phrases(postings, requests, k)


def as_documents(entries: DataFrame, origin: str) -> DataFrame:
    """Select the columns needed for search, with entry ids namespaced by ``origin``."""
    return entries.select(
        _document_id(col("entry_id"), ORIGINS.index(origin)).alias("entry_id"),
        *ENTRY_SCOPE,
        "sentences",
        struct("indexed_metadata.ranked_keywords").alias("indexed_metadata"),
        "embedding",
    )


def build_bulk_index_rows(documents: DataFrame, buckets: int) -> DataFrame:
    """Build the index rows used by all retrievers, to be partitioned by ``BUCKET_COLUMN``."""
    postings = text_search.postings(documents).drop("positions", "sentence_nos")
    return build_text_index_rows(documents, postings, buckets).unionByName(
        documents.withColumn(BUCKET_COLUMN, lit(_DOCUMENTS)), allowMissingColumns=True
    )


def get_documents(index: DataFrame) -> DataFrame:
    return index.where(col(BUCKET_COLUMN) == _DOCUMENTS).select(
        "entry_id", *ENTRY_SCOPE, "sentences", "indexed_metadata", "embedding"
    )


def search_hybrid(
    index: DataFrame,
    requests: DataFrame,
    k: int = DEFAULT_TOP_K,
    dimension: int = INDEX_DIMENSION,
) -> DataFrame:
    """Fuse vector, full-text and keyword rankings into the top ``k`` documents per request.

    Each hit is identified by its ``origin`` and ``doc_id``.
    """
    documents = get_documents(index)
    cosine_search = VectorSearch(k, cosine=True, scoped=True, dimension=dimension)

    def search_vectors_by_origin(origin: int) -> DataFrame:
        origin_docs = documents.where(col("entry_id.origin") == origin)
        entries = origin_docs.withColumn("entry_id", col("entry_id.doc_id"))
        hits = find_nearest_entries(entries, requests, cosine_search).drop("hit_rank")
        return hits.withColumn("entry_id", _document_id(col("entry_id"), origin))

    def search_vectors() -> DataFrame:
        candidates = union_all(map(search_vectors_by_origin, range(len(ORIGINS))))
        return text_search.rank_hits(candidates, [desc("score")], k)

    retrievers = {
        "vector": search_vectors,
        "full_text": lambda: full_text_hits(index, requests, k),
        "keywords": lambda: text_search.search_keywords(documents, requests, k),
    }
    return fuse_rankings(retrievers, documents, k).select(
        "request_id",
        "hit_rank",
        lit(ORIGINS)[col("entry_id.origin")].alias("origin"),
        "entry_id.doc_id",
        "score",
        "retrievers",
    )


def _filter_by_query_terms(
    index: DataFrame, query_terms: DataFrame, buckets: int
) -> list[DataFrame]:
    """Return the postings and score bounds for the query terms.

    A small set of terms is pushed down to the scans to prune partitions and row groups.
    """
    bounds = index.where(col(BUCKET_COLUMN) == _BOUNDS)
    bucket = layout.hash_bucket(col("term"), buckets).alias(BUCKET_COLUMN)
    term_rows = collect_if_small(
        query_terms.select("term", bucket).distinct(), MOST_LISTED_TERMS
    )
    if term_rows is None:
        index_dfs = get_postings(index), bounds
        return [join_skewed(df, query_terms, ["term"], "left_semi") for df in index_dfs]
    terms, bucket_ids = (
        {row[name] for row in term_rows} for name in ("term", BUCKET_COLUMN)
    )
    index_dfs = index.where(col(BUCKET_COLUMN).isin(bucket_ids)), bounds
    return [df.where(col("term").isin(terms)) for df in index_dfs]


def _document_id(doc_id: Column, origin: int) -> Column:
    return struct(lit(origin).alias("origin"), doc_id.alias("doc_id"))
