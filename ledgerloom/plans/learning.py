"""Jobs that train a model, save it and apply it. A ``cutoff`` holds out the newer rows."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from ledgerloom.conventions import INDEX_DIMENSION
from ledgerloom.functions.vectors import is_valid_vector
from ledgerloom.learning import (
    annotators,
    encoding_model,
    sentiment_model,
    text_embedder,
)
from ledgerloom.operators.annotation import Annotator, make_annotator
from ledgerloom.operators.encodings import identify_encodings
from ledgerloom.operators.models import ModelLoader
from ledgerloom.sources.inputs import read_repartitioned
from ledgerloom.sources.outputs import OutputFolder

TRAINING_CUTOFF = datetime(2025, 3, 14, tzinfo=timezone.utc)


def learn_pos_tags(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a part-of-speech tagger, saved as ``pos_model``, and tag the holdout set."""
    train, holdout = _split_chunks_at_cutoff(spark, data_dir, cutoff)
    model = OutputFolder(spark, output_dir).publish(
        "pos_model", annotators.fit_pos_tagger(train)
    )
    return annotators.predict_pos(holdout, model)


def learn_named_entities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train an entity recognizer, saved as ``entity_model``, and apply it to the holdout set."""
    train, holdout = _split_chunks_at_cutoff(spark, data_dir, cutoff)
    output = OutputFolder(spark, output_dir)
    model = output.publish("entity_model", annotators.fit_entity_recognizer(train))
    return annotators.predict_entities(holdout, model)


def learn_sentence_breaks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a sentence segmenter, saved as ``sentence_model``, and apply it to the holdout set."""
    train, holdout = _split_chunks_at_cutoff(spark, data_dir, cutoff)
    output = OutputFolder(spark, output_dir)
    model = output.publish("sentence_model", annotators.fit_sentence_segmenter(train))
    return annotators.predict_sentence_breaks(holdout, model)


def learn_sentiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a sentiment classifier, saved as ``sentiment_model``, and label the holdout set."""
    train, holdout = _split_chunks_at_cutoff(spark, data_dir, cutoff)
    output = OutputFolder(spark, output_dir)
    model = output.publish(
        "sentiment_model", sentiment_model.fit_sentiment_model(train)
    )
    return sentiment_model.predict_sentiment(holdout, model)


def learn_text_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime = TRAINING_CUTOFF,
    dimension: int = INDEX_DIMENSION,
) -> DataFrame:
    """Train and save ``embedding_model``; embed holdout entries and those with invalid vectors."""
    entries = read_repartitioned(spark, data_dir, "search_entries")
    is_train = (col("indexed_at") < lit(cutoff)) & is_valid_vector(
        col("embedding"), dimension, allow_zero=False
    )
    model = OutputFolder(spark, output_dir).publish(
        "embedding_model",
        text_embedder.fit_text_embedder(entries.where(is_train), dimension),
    )
    return text_embedder.predict_embeddings(entries.where(~is_train), model, dimension)


def learn_text_encodings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a code page classifier on the language samples; detect each imported file's encoding.

    The model is saved as ``encoding_model``. UTF-8 and UTF-16 are detected without it.
    """
    model = encoding_model.fit_encoding_model(
        read_repartitioned(spark, data_dir, "language_samples")
    )
    saved = OutputFolder(spark, output_dir).publish("encoding_model", model)
    return identify_encodings(
        read_repartitioned(spark, data_dir, "imported_texts"), saved
    )


def learn_annotator(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train an annotator for cleaned text on all tagged chunks; count features per task and label.

    It is saved as ``annotator_model``. The text jobs use it if given ``output_dir`` as ``models``.
    """
    model = annotators.fit_annotator(
        read_repartitioned(spark, data_dir, "tagged_chunks")
    )
    saved = OutputFolder(spark, output_dir).publish(
        "annotator_model", model, partition_by=["task"]
    )
    return saved.groupBy("task", "label").agg(count("*").alias("features"))


def ensure_annotator_model(output: OutputFolder, data_dir: str) -> str:
    """Train an annotator if ``output`` has none, and return the path to pass as ``models``."""
    if not output.table("annotator_model").exists():
        learn_annotator(output.spark, data_dir, output.path)
    return output.path


def choose_annotator(
    spark: SparkSession,
    model_dir: str | None,
    load_annotator: ModelLoader | None = None,
) -> Annotator:
    """Return the custom annotator if given, else the one in ``model_dir``, else the baseline."""
    if load_annotator or not model_dir:
        return make_annotator(load_annotator)
    return annotators.build_learned_annotator(
        OutputFolder(spark, model_dir).read("annotator_model")
    )


def _split_chunks_at_cutoff(
    spark: SparkSession, data_dir: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    chunks = read_repartitioned(spark, data_dir, "tagged_chunks")
    is_train = col("upload_timestamp") < lit(cutoff)
    return chunks.where(is_train), chunks.where(~is_train)
