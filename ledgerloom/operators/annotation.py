"""Annotate chunks with sentences, part-of-speech tags and named entities using a pluggable model.

A model returns ``(sentences, tokens, entities)`` for each text. A token is ``(word, pos)`` and
an entity is ``(text, label, first_token, last_token)``, with one-based token positions.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerloom.operators.models import Model, ModelLoader, apply_model
from ledgerloom.sources.schemas import ENTITIES, TOKENS

ANNOTATION_TYPE = (
    f"struct<sentences: array<string>, tokens: {TOKENS}, entities: {ENTITIES}>"
)

# Takes chunks and their key columns, and adds an ``annotation`` column derived from ``chunk_text``.
Annotator = Callable[[DataFrame, Sequence[str]], DataFrame]

# English function words by part of speech, and the suffixes used to tag other words.
_FUNCTION_WORDS = {
    "DET": "a an the this that these those every each some any no both such",
    "ADP": "of in on at to for from by with about under after before since near against",
    "PRON": "i we you he she it they us them our your its their who what",
    "AUX": "is are was were be been will may can do does did has have had",
    "CCONJ": "and or but so",
    "SCONJ": "if because while when why",
    "PART": "not",
    "ADV": "very again only please",
}
_SUFFIXES_BY_TAG = {
    "VERB": ("ed", "ing"),
    "ADV": ("ly",),
    "ADJ": ("ous", "ful", "ish", "ive", "ble"),
}

_TAG_BY_WORD = {
    word: tag for tag, words in _FUNCTION_WORDS.items() for word in words.split()
}
_SENTENCE_BREAK = re.compile(r"(?<=[.!?])\s+")
_TOKEN_SHAPES = re.compile(
    r"(?P<DATE>\d{1,4}[/-]\d{1,2}[/-]\d{1,4}\b)|(?P<MONEY>[₹$]\d+(?:[.,]\d+)*)"
    r"|(?P<CARDINAL>\d+(?:[.,]\d+)*\b)|(?P<X><\w+>)|(?P<word>\w+)|(?P<PUNCT>\S)"
)
_NUMBER_LABELS = ("DATE", "MONEY", "CARDINAL")


def make_annotator(load_model: ModelLoader | None = None) -> Annotator:
    """Build an annotator that runs the given model, or the baseline model by default."""

    def annotate(chunks: DataFrame, keys: Sequence[str]) -> DataFrame:
        loader = load_model or baseline_annotator
        text = col("chunk_text")
        annotation = apply_model(chunks.sparkSession, loader, text, ANNOTATION_TYPE)
        return chunks.withColumn("annotation", annotation)

    return annotate


def load_spacy_annotator(model_name: str = "en_core_web_sm") -> Model:
    """Load a spaCy model as an annotator. The model must be installed on the executors."""
    import spacy

    nlp = spacy.load(model_name)

    def annotate(texts: list[str]) -> Iterator[tuple]:
        for doc in nlp.pipe(texts):
            sentences = (sentence.text.strip() for sentence in doc.sents)
            yield (
                [sentence for sentence in sentences if len(sentence) > 1],
                [(token.text, token.pos_) for token in doc],
                [
                    (span.text, span.label_, span.start + 1, span.end)
                    for span in doc.ents
                ],
            )

    return annotate


def baseline_annotator() -> Model:
    """Return a rule-based annotator that needs no model files.

    Tags are inferred from token shapes, function words and suffixes.
    """
    return lambda texts: map(_annotate_by_shape, texts)


def _annotate_by_shape(text: str) -> tuple:
    sentences = _SENTENCE_BREAK.split(text)
    tagged_tokens = [
        (match[0], _infer_pos_tag(match))
        for sentence in sentences
        for match in _TOKEN_SHAPES.finditer(sentence)
    ]
    tokens, entities = [], []
    for tag, run in groupby(tagged_tokens, key=lambda token: token[1]):
        words, start = [word for word, _ in run], len(tokens) + 1
        tokens += [(word, "NUM" if tag in _NUMBER_LABELS else tag) for word in words]
        if tag == "PROPN":
            entities.append((" ".join(words), "NAME", start, len(tokens)))
        elif tag in _NUMBER_LABELS:
            entities += [
                (word, tag, index, index) for index, word in enumerate(words, start)
            ]
    return [sentence for sentence in sentences if len(sentence) > 1], tokens, entities


def _infer_pos_tag(match: re.Match) -> str:
    if match.lastgroup != "word":
        return match.lastgroup
    word = match[0].lower()
    if word in _TAG_BY_WORD:
        return _TAG_BY_WORD[word]
    if match.start() and match[0][0].isupper():
        return "PROPN"
    return next(
        (tag for tag, suffixes in _SUFFIXES_BY_TAG.items() if word.endswith(suffixes)),
        "NOUN",
    )
