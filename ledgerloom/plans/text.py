"""Jobs that clean, mask and spell-check business notes, as a full pipeline or as single stages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from ledgerloom.functions import number_words, sensitive, tidying, vocabulary
from ledgerloom.operators import cleaning, privacy, spelling
from ledgerloom.operators.mentions import extract_money_mentions
from ledgerloom.sources.inputs import read_repartitioned, read_table
from ledgerloom.sources.outputs import OutputFolder


def clean_corpus(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    convert_numbers: bool = True,
    mark_emoji: bool = False,
) -> DataFrame:
    """Run the full preprocessing pipeline on every note, recording which stages changed it.

    Writes ``clean_corpus``.
    """
    config = cleaning.CleaningConfig(convert_numbers, mark_emoji)
    cleaned = cleaning.clean_texts(_read_notes(spark, data_dir), config).select(
        "doc_id",
        "clean_text",
        "changed_stages",
        length("text").alias("chars_before"),
        length("clean_text").alias("chars_after"),
    )
    return OutputFolder(spark, output_dir).publish("clean_corpus", cleaned)


def clean_corpus_masked(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full preprocessing pipeline with PII masking, preserving the placeholders.

    Writes ``masked_corpus``, which contains no raw text.
    """
    masked = cleaning.clean_texts(
        _read_notes(spark, data_dir), cleaning.CleaningConfig(mask_pii=True)
    ).select(
        "doc_id",
        col("clean_text").alias("masked_text"),
        sensitive.count_placeholders(col("clean_text")).alias("placeholders"),
    )
    return OutputFolder(spark, output_dir).publish("masked_corpus", masked)


def strip_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip HTML and leftover RTF markup, and normalise Unicode compatibility characters."""
    return _transform_notes(spark, data_dir, "plain_text", *cleaning.MARKUP_STEPS)


def pages_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw web pages to normalised text without tags, scripts or styles."""
    pages = read_repartitioned(spark, data_dir, "pages")
    return cleaning.apply_steps(
        pages, cleaning.PAGE_STEPS, "html", "plain_text"
    ).select("page_id", "plain_text", length("plain_text").alias("n_chars"))


def filter_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each note in two forms: with emoji and unwanted symbols removed, and emoji marked."""
    text = col("text")
    return _read_notes(spark, data_dir).select(
        "doc_id",
        tidying.strip_symbols(text).alias("stripped_text"),
        tidying.mark_emoji(text).alias("marked_text"),
        tidying.count_emoji_runs(text).alias("emoji_runs"),
    )


def normalize_currency_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace currency words with symbols and spell out units of measure."""
    steps = [vocabulary.normalize_currency, vocabulary.spell_out_units]
    return _transform_notes(spark, data_dir, "normalized_text", *steps)


def expand_abbreviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand trade, banking and address abbreviations, leaving e-mail addresses intact."""
    return _transform_notes(
        spark, data_dir, "expanded_text", vocabulary.expand_abbreviations
    )


def count_vocabulary_rewrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches of each currency, unit and abbreviation rule per business."""
    return cleaning.count_vocabulary_usage(_read_notes(spark, data_dir))


def tidy_figures_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask dates, collapse repeated amounts, punctuation and spaces, drop disallowed characters."""
    return _transform_notes(
        spark, data_dir, "tidy_text", tidying.tidy_figures_and_marks
    )


def words_to_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert number phrases to digits, supporting lakh and crore as well as million."""
    return _transform_notes(
        spark, data_dir, "numeric_text", number_words.words_to_numbers
    )


def polish_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop repeated words, fix the spacing around punctuation, and capitalise sentences."""
    return _transform_notes(spark, data_dir, "polished_text", tidying.polish_sentences)


def extract_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every rupee and dollar amount from the notes, whether in digits or in words."""
    return extract_money_mentions(_read_notes(spark, data_dir)).select(
        "doc_id", "mention_no", "business_id", "currency", "amount"
    )


def mask_pii(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace ID, bank and phone numbers, dates, addresses and URLs with placeholders.

    Writes ``masked_notes``, which contains no raw text.
    """
    masked = _transform_notes(spark, data_dir, "masked_text", sensitive.mask_pii)
    return OutputFolder(spark, output_dir).publish("masked_notes", masked)


def audit_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count personal and financial identifiers by business, data type and PII type."""
    return privacy.count_pii_matches(
        _read_notes(spark, data_dir), ["business_id", "data_type"]
    )


def redact_sensitive_text(
    spark: SparkSession, data_dir: str, *, extra_patterns: Sequence[str] = ()
) -> DataFrame:
    """Redact secrets and PII numbers, counting matches by pattern. ``extra_patterns`` run first."""
    redacted = privacy.redact_texts(_read_notes(spark, data_dir), extra_patterns)
    return redacted.select("doc_id", "redacted_text", "pattern_counts")


def suggest_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest, most frequent lexicon word within edit distance 2 per unknown word."""
    lexicon = read_table(spark, data_dir, "word_lexicon")
    return spelling.suggest_corrections(_read_notes(spark, data_dir), lexicon)


def correct_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each misspelled word in the notes with its suggested correction."""
    suggestions = suggest_spellings(spark, data_dir)
    return spelling.apply_corrections(
        _read_notes(spark, data_dir), "doc_id", suggestions
    )


def _transform_notes(
    spark: SparkSession, data_dir: str, output_col: str, *steps: cleaning.Step
) -> DataFrame:
    return cleaning.apply_steps(
        _read_notes(spark, data_dir), steps, "text", output_col
    ).select("doc_id", output_col)


def _read_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "business_notes")
