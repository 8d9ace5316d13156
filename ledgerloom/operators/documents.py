"""Build search documents from annotated chunks, using the search index's nested schema."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, lit, struct, when, xxhash64

from ledgerloom.conventions import INDEX_DIMENSION, SNAPSHOT_TIME, UPLOAD_KEY
from ledgerloom.functions.columns import null_to_empty_array
from ledgerloom.functions.vectors import get_vector_error
from ledgerloom.operators.annotation import Annotator, make_annotator
from ledgerloom.operators.cleaning import CleaningConfig
from ledgerloom.operators.embeddings import with_new_embedding, with_stored_embedding
from ledgerloom.operators.keywords import with_keyword_metadata
from ledgerloom.operators.models import ModelLoader
from ledgerloom.operators.processors import FILE_CONTEXT_COLUMNS, process_texts
from ledgerloom.operators.relational import join_skewed
from ledgerloom.operators.sales import UNREGISTERED
from ledgerloom.operators.sentiment import with_sentiment
from ledgerloom.session import staged

CHUNK_KEY = [*UPLOAD_KEY, "batch_id"]

# Named-entity labels for organizations, people, products and locations.
NAME_LABELS = ["ORG", "PERSON", "PRODUCT", "GPE"]


def build_drafts_from_service_output(
    chunks: DataFrame,
    responses: DataFrame,
    registry: DataFrame,
    lexicon: DataFrame,
    dimension: int = INDEX_DIMENSION,
) -> DataFrame:
    """Build draft documents from tagged chunks, embedding responses and registry metadata.

    ``reason`` explains why a chunk cannot be indexed and is null for valid chunks. Keywords are
    extracted first to avoid shuffling the large token arrays.
    """
    enriched = _with_keywords_and_sentiment(chunks, ["chunk_id"], lexicon)
    file_context = registry.select(*UPLOAD_KEY, *FILE_CONTEXT_COLUMNS)
    reason = when(col("verdict") != "ok", col("verdict")).when(
        col("data_type").isNull(), UNREGISTERED
    )
    embedded = with_stored_embedding(enriched, responses, dimension)
    return join_skewed(embedded, file_context, UPLOAD_KEY, "left").withColumn(
        "reason", reason
    )


@dataclass(frozen=True)
class IndexingPipeline:
    """Pipeline that cleans, chunks (by words or ``subwords``), annotates and embeds text."""

    lexicon: DataFrame
    cleaning: CleaningConfig = CleaningConfig()
    subwords: bool = False
    annotator: Annotator = make_annotator()
    load_embedder: ModelLoader | None = None
    dimension: int = INDEX_DIMENSION
    now: datetime = SNAPSHOT_TIME

    @contextmanager
    def drafts(self, fetched_files: DataFrame) -> Iterator[DataFrame]:
        """Yield draft documents for the fetched text files, with distinct entity ``names``.

        The result is materialized once and stays readable until the ``with`` block exits.
        """
        chunks = process_texts(
            fetched_files, self.cleaning, self.lexicon if self.subwords else None
        )
        with ExitStack() as stack:
            with staged(chunks) as cleaned:
                drafts = stack.enter_context(staged(self._drafted(cleaned)))
            yield drafts

    def _drafted(self, chunks: DataFrame) -> DataFrame:
        annotated = self.annotator(chunks, CHUNK_KEY)
        named_entities = F.filter(
            "annotation.entities", lambda entity: entity["label"].isin(NAME_LABELS)
        )
        tagged = with_new_embedding(
            annotated, self.load_embedder, self.dimension
        ).withColumns(
            {
                "chunk_id": xxhash64(*CHUNK_KEY),
                "tokens": col("annotation.tokens"),
                "entities": col("annotation.entities"),
                "names": null_to_empty_array(array_distinct(named_entities["text"])),
                "reason": get_vector_error(col("embedding"), self.dimension),
            }
        )
        return _with_keywords_and_sentiment(
            tagged.drop("annotation", "chunk_text"), CHUNK_KEY, self.lexicon
        )


def search_documents(
    drafts: DataFrame, indexed_at: datetime, *extra_columns: str
) -> DataFrame:
    """Return valid drafts in the ``search_entries`` schema, plus upload time, hash and extra columns."""
    return drafts.where(col("reason").isNull()).select(
        col("chunk_id").alias("entry_id"),
        "business_id",
        *FILE_CONTEXT_COLUMNS,
        lit(indexed_at).alias("indexed_at"),
        "batch_id",
        "sentences",
        struct("sentiment", "polarity").alias("sentiment_analysis"),
        "indexed_metadata",
        "embedding",
        "upload_timestamp",
        "text_hash",
        *extra_columns,
    )


def rejected_chunks(drafts: DataFrame) -> DataFrame:
    return drafts.where(col("reason").isNotNull()).select(
        "chunk_id", *CHUNK_KEY, "text_hash", "reason"
    )


def _with_keywords_and_sentiment(
    chunks: DataFrame, keys: list[str], lexicon: DataFrame
) -> DataFrame:
    return with_sentiment(with_keyword_metadata(chunks, keys, lexicon), keys, lexicon)
