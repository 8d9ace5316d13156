"""Text annotation jobs: chunking, sentence splitting, entities, sentiment, keywords and noise."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.conventions import SNAPSHOT_TIME
from ledgerloom.functions.segments import OVERLAP_TOKENS, WINDOW_TOKENS
from ledgerloom.operators import chunking, keywords, noise
from ledgerloom.operators.cleaning import MARKUP_STEPS, apply_steps
from ledgerloom.operators.mentions import extract_pattern_entities
from ledgerloom.operators.models import ModelLoader
from ledgerloom.operators.sentiment import with_sentiment
from ledgerloom.plans.learning import choose_annotator, ensure_annotator_model
from ledgerloom.sources import service_tables
from ledgerloom.sources.inputs import read_repartitioned, read_table
from ledgerloom.sources.outputs import OutputFolder


def chunk_notes(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = WINDOW_TOKENS,
    overlap: int = OVERLAP_TOKENS,
) -> DataFrame:
    """Split each note into overlapping token windows for annotation and embedding."""
    chunks = chunking.token_chunks(_read_notes(spark, data_dir), size, overlap)
    return chunks.select("doc_id", "batch_id", "token_count", "chunk_text")


def chunk_subwords(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = WINDOW_TOKENS,
    overlap: int = OVERLAP_TOKENS,
) -> DataFrame:
    """Split each note into overlapping windows of subword tokens to fit a model's input limit."""
    lexicon = _read_lexicon(spark, data_dir)
    return chunking.subword_chunks(
        _read_notes(spark, data_dir), ["doc_id"], lexicon, size, overlap
    )


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each note on punctuation into trimmed sentences."""
    return chunking.explode_sentences(
        _read_notes(spark, data_dir).select("doc_id", "text")
    )


def extract_rule_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract bank codes, transaction ids, dates, amounts and email addresses, with positions."""
    return extract_pattern_entities(_read_notes(spark, data_dir), ["doc_id"])


def annotate_with_model(
    spark: SparkSession,
    data_dir: str,
    *,
    models: str | None = None,
    load_annotator: ModelLoader | None = None,
) -> DataFrame:
    """Annotate every note chunk with sentences, tags and entities using a language model.

    Uses a user-supplied model or the one that ``learn_annotator`` saved in ``models``. If neither
    is given, a model is first trained on the tagged chunks. Preprocessing only removes markup.
    """
    if not (models or load_annotator):
        models = ensure_annotator_model(OutputFolder(spark), data_dir)
    notes = _read_notes(spark, data_dir).select("doc_id", "business_id", "text")
    chunks = chunking.token_chunks(apply_steps(notes, MARKUP_STEPS, "text", "text"))
    annotated = choose_annotator(spark, models, load_annotator)(
        chunks, ["doc_id", "batch_id"]
    )
    return annotated.select("doc_id", "batch_id", "business_id", "annotation.*")


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each chunk's mean word polarity and sentiment label."""
    scored = with_sentiment(
        _read_chunks(spark, data_dir), ["chunk_id"], _read_lexicon(spark, data_dir)
    )
    return scored.select("chunk_id", "scored_words", "polarity", "sentiment")


def flag_noise_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each word in the corpus vocabulary as useful or noise, with reason and frequency."""
    return noise.classify_vocabulary(
        _read_chunks(spark, data_dir), _read_lexicon(spark, data_dir)
    )


def keyword_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each chunk's entities, locations, dates, numbers and ranked, noise-free keywords."""
    return keywords.with_keyword_metadata(
        _read_chunks(spark, data_dir), ["chunk_id"], _read_lexicon(spark, data_dir)
    ).select("chunk_id", "indexed_metadata.*")


def file_keyword_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each text file's keywords, also treating its most frequent words as noise."""
    return keywords.file_keywords(
        _read_chunks(spark, data_dir), _read_lexicon(spark, data_dir)
    )


def noise_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Find each business's most frequent words, excluding names.

    Writes one JSON file per business to ``noise_profiles``, overwriting its previous file.
    """
    profiles = noise.build_business_profiles(_read_chunks(spark, data_dir), now)
    files = service_tables.noise_profile_files(OutputFolder(spark, output_dir))
    files.write(profiles)
    return files.read(profiles.schema)


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each business's 50 most frequent words without shuffling its whole vocabulary."""
    return noise.estimate_frequent_words(_read_chunks(spark, data_dir))


def _read_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "business_notes")


def _read_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "tagged_chunks")


def _read_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_lexicon")
