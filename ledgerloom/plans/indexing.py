"""Jobs that build and validate the search index: documents, postings and vector cells."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from ledgerloom.conventions import INDEX_DIMENSION, SNAPSHOT_TIME
from ledgerloom.functions.vectors import is_valid_vector, get_vector_error
from ledgerloom.operators import (
    approximate_search,
    documents,
    embeddings,
    layout,
    neighbor_descent,
    search_index,
    similar_vectors,
    vector_cells,
)
from ledgerloom.operators.processors import FILE_CONTEXT_COLUMNS
from ledgerloom.operators.text_search import postings, with_document_frequency
from ledgerloom.session import cached, run_concurrently
from ledgerloom.sources.inputs import read_entries, read_repartitioned, read_table
from ledgerloom.sources.outputs import OutputFolder

SIMILARITY_CELLS = 32
CONVERGENCE_TOLERANCE = 0.015

_POSTING_COLUMNS = (
    "term entry_id term_count positions entry_length entries_with_term".split()
)


def build_search_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    dimension: int = INDEX_DIMENSION,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Combine tagged chunks, embeddings and registry context into documents; return the index.

    The batch is upserted into ``search_documents`` atomically. Chunks without a valid vector or a
    registered upload go to ``unindexed_chunks``. A chunk whose validation result has changed since
    an earlier run is deleted from its previous table.
    """
    output = OutputFolder(spark, output_dir)
    drafts = documents.build_drafts_from_service_output(
        read_repartitioned(spark, data_dir, "tagged_chunks"),
        read_table(spark, data_dir, "text_vectors"),
        read_table(spark, data_dir, "file_registry"),
        read_table(spark, data_dir, "word_lexicon"),
        dimension,
    )
    index = output.table("search_documents", ["entry_id"])
    quarantine = output.table("unindexed_chunks", ["chunk_id"])
    with cached(drafts):
        valid = documents.search_documents(drafts, now)
        rejected = documents.rejected_chunks(drafts)
        run_concurrently(
            spark,
            lambda: index.upsert(
                valid, withdraw=rejected.selectExpr("chunk_id AS entry_id")
            ),
            lambda: quarantine.upsert(
                rejected, withdraw=valid.selectExpr("entry_id AS chunk_id")
            ),
        )
    return index.read().select(
        col("entry_id").alias("chunk_id"),
        "business_id",
        *FILE_CONTEXT_COLUMNS,
        "batch_id",
        "sentences",
        "text_hash",
        "sentiment_analysis.polarity",
        "sentiment_analysis.sentiment",
        "indexed_metadata.all_terms",
        "indexed_metadata.ranked_keywords",
        "embedding",
        "indexed_at",
    )


def attach_embeddings(
    spark: SparkSession, data_dir: str, *, dimension: int = INDEX_DIMENSION
) -> DataFrame:
    """Join each chunk to the latest embedding of its text, with the vector's validation result."""
    chunks, responses = _read_chunks_and_vectors(spark, data_dir)
    return embeddings.with_stored_embedding(chunks, responses, dimension).select(
        "chunk_id", "text_hash", "response_id", "verdict", "embedding"
    )


def embedding_work_list(
    spark: SparkSession, data_dir: str, *, dimension: int = INDEX_DIMENSION
) -> DataFrame:
    """Deduplicate chunk texts, reporting their duplicates and which still need an embedding."""
    return embeddings.deduplicate_texts(
        *_read_chunks_and_vectors(spark, data_dir), dimension
    )


def validate_search_entries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    dimension: int = INDEX_DIMENSION,
) -> DataFrame:
    """Return the entries whose embedding is invalid for search, with the validation error.

    Writes each entry to either ``sound_entries`` or ``faulty_entries``.
    """
    output = OutputFolder(spark, output_dir)
    entries = read_repartitioned(spark, data_dir, "search_entries")
    error = get_vector_error(col("embedding"), dimension, allow_zero=False)
    invalid_entries, _ = run_concurrently(
        spark,
        lambda: output.publish(
            "faulty_entries",
            entries.where(error.isNotNull()).withColumn("problem", error),
        ),
        lambda: output.table("sound_entries").replace(entries.where(error.isNull())),
    )
    return invalid_entries.select(
        "entry_id", "business_id", "problem", array_size("embedding").alias("dimension")
    )


def build_text_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    entries: str | None = None,
    buckets: int = layout.NUM_BUCKETS,
) -> DataFrame:
    """Build the full-text index: each term's entries, positions and ranking statistics.

    Writes ``text_index``: postings with their entries' scope, bucketed by term into ``buckets``
    partitions, plus score bounds and corpus statistics. A single commit keeps them consistent.
    """
    entries_df = read_entries(spark, data_dir, entries)
    term_postings = with_document_frequency(postings(entries_df), entries_df)
    rows = search_index.build_text_index_rows(entries_df, term_postings, buckets)
    index = OutputFolder(spark, output_dir).table(
        "text_index", partition_by=[layout.BUCKET_COLUMN]
    )
    return search_index.get_postings(index.replace(rows).read()).select(
        *_POSTING_COLUMNS
    )


def read_postings(spark: SparkSession, output_dir: str, term: str) -> DataFrame:
    """Read a term's postings from the saved index, scanning only that term's bucket."""
    index = OutputFolder(spark, output_dir).read("text_index")
    matches = layout.look_up(
        index, "term", term, search_index.get_index_statistics(index).buckets
    )
    return matches.select(*_POSTING_COLUMNS)


def partition_vector_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    entries: str | None = None,
    k: int = SIMILARITY_CELLS,
    dimension: int = INDEX_DIMENSION,
) -> DataFrame:
    """Cluster the entries into ``k`` stable cells by cosine similarity.

    Writes ``cell_centres`` and ``cell_members``, the latter partitioned by cell.
    """
    output = OutputFolder(spark, output_dir)
    with cached(
        _read_vectors(spark, data_dir, entries, dimension, allow_zero=False)
    ) as vectors:
        centroids, members = vector_cells.cluster_vectors(
            vectors, k, True, CONVERGENCE_TOLERANCE
        )
        _, written = run_concurrently(
            spark,
            lambda: output.table("cell_centres").replace(centroids),
            lambda: output.publish(
                "cell_members",
                layout.cluster_by_partition(members, "cell_id"),
                partition_by=["cell_id"],
            ),
        )
    return written.select("entry_id", "cell_id", "distance")


def build_vector_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    entries: str | None = None,
    dimension: int = INDEX_DIMENSION,
) -> DataFrame:
    """Build the approximate nearest neighbor index and return its cell centroids.

    Writes ``vector_index``: one partition for the centroids and one for the entries, sorted by
    cell. A single commit keeps the two consistent.
    """
    with cached(
        _read_vectors(spark, data_dir, entries, dimension, allow_zero=True)
    ) as vectors:
        index = OutputFolder(spark, output_dir).publish(
            "vector_index",
            approximate_search.index_rows(vectors),
            partition_by=["kind"],
        )
    return approximate_search.get_index_centroids(index)


def approx_neighbor_graph(
    spark: SparkSession,
    data_dir: str,
    *,
    entries: str | None = None,
    k: int = neighbor_descent.NUM_NEIGHBORS,
    target_recall: float = neighbor_descent.TARGET_RECALL,
    dimension: int = INDEX_DIMENSION,
) -> DataFrame:
    """Link each entry to its approximate ``k`` nearest neighbors, for related-document lookups.

    The graph is refined until sampled recall reaches ``target_recall``. A target of 1 is exact.
    """
    entries_df = read_entries(spark, data_dir, entries)
    return neighbor_descent.build_neighbor_graph(
        entries_df, k, target_recall, dimension
    ).links


def group_similar_entries(
    spark: SparkSession,
    data_dir: str,
    *,
    entries: str | None = None,
    min_cosine: float = similar_vectors.MIN_COSINE,
    recall: float = similar_vectors.RECALL,
    dimension: int = INDEX_DIMENSION,
) -> DataFrame:
    """Group similar entries into connected components, so search can collapse near-duplicates.

    A pair with cosine similarity >= ``min_cosine`` is linked with probability >= ``recall``.
    """
    vectors = read_entries(spark, data_dir, entries).select(
        "entry_id", "business_id", "embedding"
    )
    return similar_vectors.assign_similarity_groups(
        vectors, min_cosine, recall, dimension
    )


def _read_vectors(
    spark: SparkSession,
    data_dir: str,
    location: str | None,
    dimension: int,
    allow_zero: bool,
) -> DataFrame:
    entries = read_entries(spark, data_dir, location).select("entry_id", "embedding")
    return entries.where(is_valid_vector(col("embedding"), dimension, allow_zero))


def _read_chunks_and_vectors(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "tagged_chunks"), read_table(
        spark, data_dir, "text_vectors"
    )
