"""Sequence taggers for parts of speech, named entity recognition and sentence segmentation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat,
    flatten,
    get,
    inline,
    lit,
    lower,
    regexp_replace,
    rtrim,
    sequence,
    size,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from ledgerloom.functions.characters import NOT_SPACE, find_matches
from ledgerloom.functions.columns import deduplicate_by_field, null_to_empty_array
from ledgerloom.functions.segments import WORD_OR_PUNCTUATION, joined, split_sentences
from ledgerloom.learning.word_tagger import Tagger, fit_tagger, with_features
from ledgerloom.operators.annotation import ANNOTATION_TYPE, Annotator
from ledgerloom.operators.chunking import CONTINUATION_PREFIX
from ledgerloom.operators.relational import exploded, union_all

_OUTSIDE, _BEGINS, _INSIDE = "O", "B-", "I-"

# A token and its trailing spaces. A subword chunk may start in the middle of a word.
_WORD_SEGMENT_PATTERN = rf"(?:\A{CONTINUATION_PREFIX})?(?:{WORD_OR_PUNCTUATION}) *+"


def fit_pos_tagger(chunks: DataFrame) -> DataFrame:
    return fit_tagger(_build_pos_examples(chunks))


def predict_pos(chunks: DataFrame, model: DataFrame) -> DataFrame:
    """Return ``predicted_pos`` for each token with a non-null word. Token numbers are 1-based."""
    return _tag_words(chunks, _token_words(), model).toDF(
        "chunk_id", "token_no", "word", "predicted_pos"
    )


def fit_entity_recognizer(chunks: DataFrame) -> DataFrame:
    return fit_tagger(_build_entity_examples(chunks))


def predict_entities(chunks: DataFrame, model: DataFrame) -> DataFrame:
    """Return one row per predicted entity span, with the label of its first token."""
    spans = _extract_entity_spans(col("labels"))
    return _tag_chunks(chunks, _token_words(), model).select("chunk_id", inline(spans))


def fit_sentence_segmenter(chunks: DataFrame) -> DataFrame:
    """Fit a tagger on begin/inside sentence tags, leaving each chunk's first word unlabeled."""

    def tag_sentence(sentence: Column) -> Column:
        return transform(
            _words(sentence), lambda _, i: when(i == 0, _BEGINS).otherwise(_INSIDE)
        )

    labels = flatten(transform(array_compact("sentences"), tag_sentence))
    training_labels = transform(labels, lambda tag, i: when(i > 0, tag))
    return fit_tagger(chunks.select(_sentence_words(), training_labels.alias("labels")))


def predict_sentence_breaks(chunks: DataFrame, model: DataFrame) -> DataFrame:
    """Return one row per predicted sentence break, with the position of the preceding word."""
    return (
        _tag_words(chunks, _sentence_words(), model)
        .where((col("label") == _BEGINS) & (col("word_no") > 1))
        .select("chunk_id", (col("word_no") - 1).alias("after_word"))
    )


def fit_annotator(chunks: DataFrame) -> DataFrame:
    """Fit uncased POS and entity taggers, keyed by ``task``, that need no external tokenizer.

    Cleaning lowercases text and subword chunking splits off punctuation, so the training examples
    are normalized the same way.
    """

    def align_labels(subtokens: Column, label: Column) -> Column:
        inside_label = regexp_replace(label, f"^{_BEGINS}", _INSIDE)
        return transform(
            subtokens, lambda _, i: when(i == 0, label).otherwise(inside_label)
        )

    def fit_task(task: str, examples: DataFrame) -> DataFrame:
        subtokens = transform(
            "words",
            lambda word: null_to_empty_array(
                find_matches(lower(word), WORD_OR_PUNCTUATION)
            ),
        )
        normalized = examples.withColumn("parts", subtokens).select(
            flatten("parts").alias("words"),
            flatten(zip_with("parts", "labels", align_labels)).alias("labels"),
        )
        return fit_tagger(normalized).withColumn("task", lit(task))

    task_examples = {
        "pos": _build_pos_examples(chunks),
        "entities": _build_entity_examples(chunks),
    }
    return union_all(map(fit_task, task_examples, task_examples.values()))


def build_learned_annotator(model: DataFrame) -> Annotator:
    """Build an annotator from a ``fit_annotator`` model. Entities keep their original text."""
    pos_tagger, entity_tagger = (
        Tagger(model.where(col("task") == task)) for task in ("pos", "entities")
    )

    def build_entity(span: Column) -> Column:
        first = span["first_token"]
        last = span["last_token"]
        text = rtrim(array_join(F.slice("_stretches", first, last - first + 1), ""))
        return struct(text, span["label"], first, last)

    def annotate(chunks: DataFrame, keys: Sequence[str]) -> DataFrame:
        text = col("chunk_text")
        df = chunks.withColumn("_stretches", find_matches(text, _WORD_SEGMENT_PATTERN))
        words = transform("_stretches", lambda segment: lower(rtrim(segment)))
        df = with_features(df.withColumn("words", words))
        df = entity_tagger.with_labels(
            pos_tagger.with_labels(df, keys, "_tags"), keys, "_marks"
        )
        tokens = zip_with(
            "_stretches", "_tags", lambda word, tag: struct(rtrim(word), tag)
        )
        entities = transform(_extract_entity_spans(col("_marks")), build_entity)
        annotation = struct(split_sentences(text), tokens, entities).cast(
            ANNOTATION_TYPE
        )
        return df.select(*chunks.columns, annotation.alias("annotation"))

    return annotate


def _build_pos_examples(chunks: DataFrame) -> DataFrame:
    return chunks.select(_token_words(), col("tokens.pos").alias("labels"))


def _build_entity_examples(chunks: DataFrame) -> DataFrame:
    """Build training examples with one BIO tag per token.

    Each token gets a candidate ``O`` tag plus one candidate per entity that covers it. Entity tags
    sort first, so they take precedence during deduplication.
    """

    def build_candidate(token_no: Column, tag: Column) -> Column:
        return struct(token_no.alias("number"), tag.alias("tag"))

    def build_entity_candidates(entity: Column) -> Column:
        first = entity["first_token"]
        last = entity["last_token"]

        def tag_token(token_no: Column) -> Column:
            prefix = when(token_no == first, _BEGINS).otherwise(_INSIDE)
            return build_candidate(token_no, concat(prefix, entity["label"]))

        in_bounds = (first >= 1) & last.between(first, size("tokens"))
        return null_to_empty_array(
            when(in_bounds, transform(sequence(first, last), tag_token))
        )

    candidates = concat(
        flatten(transform("entities", build_entity_candidates)),
        transform("tokens", lambda _, i: build_candidate(i + 1, lit(_OUTSIDE))),
    )
    labels = deduplicate_by_field(candidates, "number")["tag"].alias("labels")
    return chunks.where(col("entities").isNotNull()).select(_token_words(), labels)


def _extract_entity_spans(labels: Column) -> Column:
    """Decode BIO tags into entity spans with ``first_token``, ``last_token`` and ``label``."""

    def is_entity(i: Column) -> Column:
        return coalesce(get(labels, i) != _OUTSIDE, lit(False))

    def is_continuation(i: Column) -> Column:
        return is_entity(i - 1) & is_entity(i) & get(labels, i).startswith(_INSIDE)

    def find_boundaries(offset: int) -> Column:
        positions = transform(
            labels,
            lambda _, i: when(is_entity(i) & ~is_continuation(i + offset), i + 1),
        )
        return array_compact(positions)

    def build_span(first: Column, last: Column) -> Column:
        label = substr(get(labels, first - 1), lit(len(_BEGINS) + 1))
        return struct(
            first.alias("first_token"), last.alias("last_token"), label.alias("label")
        )

    return zip_with(find_boundaries(0), find_boundaries(1), build_span)


def _tag_chunks(chunks: DataFrame, words: Column, model: DataFrame) -> DataFrame:
    sequences = with_features(chunks.select("chunk_id", words))
    return Tagger(model).with_labels(sequences, ["chunk_id"], "labels")


def _tag_words(chunks: DataFrame, words: Column, model: DataFrame) -> DataFrame:
    """Return one row per non-null ``word`` in each chunk, with its ``word_no`` and ``label``."""
    pairs = arrays_zip("words", "labels")
    return (
        exploded(_tag_chunks(chunks, words, model), pairs, "place", "pair")
        .select("chunk_id", col("place") + 1, "pair.*")
        .toDF("chunk_id", "word_no", "word", "label")
        .where(col("word").isNotNull())
    )


def _token_words() -> Column:
    return col("tokens.word").alias("words")


def _sentence_words() -> Column:
    return _words(joined(col("sentences"))).alias("words")


def _words(text: Column) -> Column:
    return find_matches(text, f"{NOT_SPACE}++")
