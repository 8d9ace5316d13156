"""Jobs that run the saved search requests and report on the indexed documents.

Documents are read from ``search_entries`` or, if given, from ``entries``: either Parquet files with
the same schema or a table written by an indexing job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64

from ledgerloom.conventions import INDEX_DIMENSION
from ledgerloom.operators import context, insights, layout, search_index, text_search
from ledgerloom.operators.approximate_search import search_vector_index
from ledgerloom.operators.fusion import hybrid_search
from ledgerloom.operators.text_search import DEFAULT_TOP_K
from ledgerloom.operators.vector_search import VectorSearch, find_nearest_entries
from ledgerloom.plans.indexing import (
    build_search_documents,
    build_text_index,
    build_vector_index,
)
from ledgerloom.session import cached, run_concurrently
from ledgerloom.sources.inputs import read_entries, read_repartitioned, read_table
from ledgerloom.sources.outputs import OutputFolder

BULK_BATCH_COUNT = 3


def knn_inner_product(
    spark: SparkSession,
    data_dir: str,
    *,
    entries: str | None = None,
    k: int = DEFAULT_TOP_K,
    dimension: int = INDEX_DIMENSION,
) -> DataFrame:
    """Return the exact top ``k`` entries per request by inner product over the whole index."""
    return find_nearest_entries(
        *_read_inputs(spark, data_dir, entries), VectorSearch(k, dimension=dimension)
    )


def knn_cosine_scoped(
    spark: SparkSession,
    data_dir: str,
    *,
    entries: str | None = None,
    k: int = DEFAULT_TOP_K,
    dimension: int = INDEX_DIMENSION,
) -> DataFrame:
    """Return the exact top ``k`` entries per request by cosine similarity, applying its filters."""
    search_config = VectorSearch(k, cosine=True, scoped=True, dimension=dimension)
    return find_nearest_entries(*_read_inputs(spark, data_dir, entries), search_config)


def knn_approx(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    entries: str | None = None,
    k: int = DEFAULT_TOP_K,
    dimension: int = INDEX_DIMENSION,
) -> DataFrame:
    """Run an approximate k-NN search by inner product against the persisted ``vector_index``.

    Builds the index if it is missing from ``output_dir``. Use ``build_vector_index`` to refresh it.
    """
    output = OutputFolder(spark, output_dir)
    if not output.table("vector_index").exists():
        build_vector_index(
            spark, data_dir, output.path, entries=entries, dimension=dimension
        )
    search_config = VectorSearch(k, dimension=dimension)
    return search_vector_index(
        output.read("vector_index"), _read_requests(spark, data_dir), search_config
    )


def search_full_text(
    spark: SparkSession,
    data_dir: str,
    *,
    entries: str | None = None,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the top ``k`` full-text matches per request by BM25, applying its filters."""
    return text_search.full_text_hits(*_read_inputs(spark, data_dir, entries), k)


def search_text_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    entries: str | None = None,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the same hits as ``search_full_text`` using only the persisted ``text_index``.

    Bounds stored in the index let the search skip most postings for common terms. Builds the index
    if it is missing from ``output_dir``. Use ``build_text_index`` to refresh it.
    """
    index = _load_text_index(spark, data_dir, output_dir, entries)
    return search_index.full_text_hits(index, _read_requests(spark, data_dir), k)


def search_phrases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    entries: str | None = None,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the top ``k`` phrase or proximity matches per request.

    Each entry is ranked by its best sentence, whose number and metrics are returned. The search
    uses only the persisted ``text_index``, which is built if it is missing from ``output_dir``.
    """
    index = _load_text_index(spark, data_dir, output_dir, entries)
    return search_index.phrase_hits(index, _read_requests(spark, data_dir), k)


def extend_search_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    entries: str | None = None,
    documents: str | None = None,
    requests: str | None = None,
    bulks: int = BULK_BATCH_COUNT,
    buckets: int = layout.NUM_BUCKETS,
    k: int = DEFAULT_TOP_K,
    dimension: int = INDEX_DIMENSION,
) -> DataFrame:
    """Append new documents to ``search_index`` and run a hybrid search over the whole index.

    A missing index is initialised from the entries with ``buckets`` buckets. ``documents`` is the
    path of the table to add, by default the output of ``build_search_documents``. Documents are
    appended in ``bulks`` batches, each of which becomes searchable atomically along with its
    statistics. Documents that are already indexed are skipped.
    """
    output = OutputFolder(spark, output_dir)
    index = output.table("search_index", partition_by=[layout.BUCKET_COLUMN])

    def ensure_index() -> int:
        if not index.exists():
            initial_docs = search_index.as_documents(
                read_entries(spark, data_dir, entries), "entry"
            )
            index.replace(search_index.build_bulk_index_rows(initial_docs, buckets))
        return search_index.get_index_statistics(index.read()).buckets

    def load_documents() -> DataFrame:
        if not documents:
            build_search_documents(spark, data_dir, output.path, dimension=dimension)
        source_docs = read_entries(
            spark, data_dir, documents or f"{output.path}/search_documents"
        )
        return search_index.as_documents(source_docs, "chunk")

    num_buckets, source_docs = run_concurrently(spark, ensure_index, load_documents)
    indexed_docs = search_index.get_documents(index.read())
    with cached(source_docs.join(indexed_docs, "entry_id", "left_anti")) as new_docs:
        for batch_id in range(bulks):
            batch = new_docs.where(pmod(xxhash64("entry_id"), bulks) == batch_id)
            if not batch.isEmpty():
                index.append(search_index.build_bulk_index_rows(batch, num_buckets))
    search_requests = _read_requests(spark, data_dir, requests)
    return search_index.search_hybrid(index.read(), search_requests, k, dimension)


def search_facets(
    spark: SparkSession, data_dir: str, *, entries: str | None = None
) -> DataFrame:
    """Count each request's matches by region, tier, data type, sentiment and location."""
    return text_search.count_facets(*_read_inputs(spark, data_dir, entries))


def search_ranked_keywords(
    spark: SparkSession,
    data_dir: str,
    *,
    entries: str | None = None,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the top ``k`` ranked-keyword matches per request that meet the score threshold."""
    return text_search.search_keywords(*_read_inputs(spark, data_dir, entries), k)


def fuse_search_results(
    spark: SparkSession,
    data_dir: str,
    *,
    entries: str | None = None,
    k: int = DEFAULT_TOP_K,
    dimension: int = INDEX_DIMENSION,
) -> DataFrame:
    """Fuse vector, full-text and keyword hits into one list per request, deduplicated by text."""
    return hybrid_search(*_read_inputs(spark, data_dir, entries), k, dimension).drop(
        "text"
    )


def retrieve_context(
    spark: SparkSession,
    data_dir: str,
    *,
    entries: str | None = None,
    passages: int = context.MAX_PASSAGES,
    products: int = context.MAX_PRODUCTS,
) -> DataFrame:
    """Select retrievers, fetch passages and sales data, and build a prompt for each request.

    ``passages`` and ``products`` limit the text passages and best-selling products per prompt.
    """
    indexed_entries, requests = _read_inputs(spark, data_dir, entries)
    sales_rows = read_repartitioned(spark, data_dir, "raw_sales_rows")
    return context.build_request_contexts(
        requests, indexed_entries, sales_rows, passages, products
    )


def business_top_keywords(
    spark: SparkSession,
    data_dir: str,
    *,
    entries: str | None = None,
    k: int = insights.TOP_KEYWORDS,
) -> DataFrame:
    """Return the top ``k`` keywords by weight in each business's indexed documents."""
    return insights.top_keywords(read_entries(spark, data_dir, entries), k)


def entity_sentiment_trend(
    spark: SparkSession, data_dir: str, *, entries: str | None = None
) -> DataFrame:
    """Aggregate monthly sentiment for the entities mentioned in each business's documents."""
    return insights.entity_sentiment_by_month(read_entries(spark, data_dir, entries))


def _load_text_index(
    spark: SparkSession, data_dir: str, output_dir: str | None, entries: str | None
) -> DataFrame:
    output = OutputFolder(spark, output_dir)
    if not output.table("text_index").exists():
        build_text_index(spark, data_dir, output.path, entries=entries)
    return output.read("text_index")


def _read_inputs(
    spark: SparkSession, data_dir: str, entries: str | None
) -> tuple[DataFrame, DataFrame]:
    return read_entries(spark, data_dir, entries), _read_requests(spark, data_dir)


def _read_requests(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    return read_table(spark, data_dir, "search_requests", location)
