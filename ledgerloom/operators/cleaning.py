"""Text preprocessing pipeline made of named stages applied in sequence."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ledgerloom.functions import markup, sensitive, tidying, vocabulary
from ledgerloom.functions.characters import squeeze_space
from ledgerloom.functions.columns import constant_map, get_matching_names
from ledgerloom.functions.number_words import words_to_numbers
from ledgerloom.operators.relational import count_elements

Step = Callable[[Column], Column]

_HTML_STEPS: list[Step] = [
    markup.decode_entities,
    markup.strip_tags,
    partial(markup.normalize_unicode, form="NFKC"),
]
MARKUP_STEPS = [*_HTML_STEPS, markup.strip_rtf]
PAGE_STEPS = [*_HTML_STEPS, squeeze_space]


@dataclass(frozen=True)
class CleaningConfig:
    """Options for the text preprocessing pipeline."""

    convert_numbers: bool = True
    mark_emoji: bool = False
    mask_pii: bool = False

    def stages(self) -> dict[str, list[Step]]:
        """Return enabled stages in order. PII is masked before later stages reformat it."""
        stages: dict[str, list[Step]] = {
            "markup": MARKUP_STEPS,
            "symbols": [
                tidying.mark_emoji if self.mark_emoji else tidying.strip_symbols
            ],
            "masking": [sensitive.mask_pii] if self.mask_pii else [],
            "currency": [vocabulary.normalize_currency],
            "abbreviations": [vocabulary.expand_abbreviations],
            "units": [vocabulary.spell_out_units],
            "tidy": [tidying.tidy_figures_and_marks],
            "numbers": [words_to_numbers] if self.convert_numbers else [],
            "polish": [tidying.polish_sentences],
        }
        if self.mask_pii:
            stages["abbreviations"] = [
                partial(
                    vocabulary.expand_abbreviations, protected=sensitive.PLACEHOLDER
                )
            ]
            stages["polish"].append(sensitive.restore_placeholders)
        return {name: steps for name, steps in stages.items() if steps}


def apply_steps(
    texts: DataFrame, steps: Iterable[Step], input_col: str, output_col: str
) -> DataFrame:
    """Apply ``steps`` to ``input_col`` in order and store the result in ``output_col``.

    Each step runs in its own projection, so its result is computed once no matter how often the
    next step references it.
    """
    for step in steps:
        texts = texts.withColumn(output_col, step(col(input_col)))
        input_col = output_col
    return texts


def clean_texts(
    texts: DataFrame, config: CleaningConfig = CleaningConfig()
) -> DataFrame:
    """Clean ``text`` into ``clean_text`` and list stages that modified it in ``changed_stages``."""
    cleaned = texts
    input_col = "text"
    changed_by_stage = {}
    for stage, steps in config.stages().items():
        output_col = f"_after_{stage}"
        cleaned = apply_steps(cleaned, steps, input_col, output_col)
        changed_by_stage[stage] = col(output_col) != col(input_col)
        input_col = output_col
    return cleaned.select(
        *texts.columns,
        col(input_col).alias("clean_text"),
        when(col("text").isNotNull(), get_matching_names(changed_by_stage)).alias(
            "changed_stages"
        ),
    )


def count_vocabulary_usage(notes: DataFrame) -> DataFrame:
    """Count replacements in ``text`` and affected notes per business and dictionary term."""
    dictionaries = {
        "currency": vocabulary.CURRENCIES,
        "unit": vocabulary.UNITS,
        "abbreviation": vocabulary.ABBREVIATIONS,
    }
    kind_by_term = {
        term: kind
        for kind, dictionary in dictionaries.items()
        for term, replacement in dictionary.items()
        if term != replacement
    }
    terms = F.filter(
        vocabulary.extract_dictionary_words(col("text")),
        lambda term: term.isin(*kind_by_term),
    )
    return count_elements(notes, ["business_id"], terms, "term", "notes").select(
        "business_id",
        "term",
        constant_map(kind_by_term)[col("term")].alias("kind"),
        "occurrences",
        "notes",
    )
