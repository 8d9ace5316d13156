"""Regex-based extraction of amounts, bank codes and other entities from text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract,
    replace,
    rtrim,
    size,
    struct,
    when,
)

from ledgerloom.functions.characters import (
    DIGIT,
    SPACE,
    WORD_END,
    WORD_START,
    find_matches,
    split_keeping_matches,
)
from ledgerloom.functions.number_words import words_to_numbers
from ledgerloom.functions.patterns import (
    DATE,
    EMAIL,
    DECIMAL_NUMBER,
    GROUPED_DIGITS,
    IFSC,
)
from ledgerloom.functions.vocabulary import normalize_currency

# Entity labels and their patterns.
ENTITY_PATTERNS = {
    "IFSC": IFSC,
    "TRANSACTION_ID": f"(?=T){WORD_START}TXN{DIGIT}{{6,}}+{WORD_END}",
    "DATE": DATE,
    "MONEY": f"[₹$]{SPACE}?{DECIMAL_NUMBER}",
    "EMAIL": EMAIL,
}

# A number with a currency symbol before or after it. Digits without a symbol also match, outside
# the capture group, so that a long list of numbers is scanned once rather than once per digit.
_AMOUNT = rf"([₹$]\.? ?{DECIMAL_NUMBER}|{DECIMAL_NUMBER} ?[₹$])|{GROUPED_DIGITS}"


def extract_money_mentions(texts: DataFrame) -> DataFrame:
    """Return one row per amount in ``text``, in digits or words, with a 1-based ``mention_no``."""
    normalized_text = words_to_numbers(normalize_currency(col("text")))
    mentions = array_remove(find_matches(normalized_text, _AMOUNT, 1), "")
    amount_text = replace(regexp_extract("_mention", DECIMAL_NUMBER, 0), lit(","))
    return texts.select("*", posexplode(mentions).alias("_place", "_mention")).select(
        *texts.drop("text").columns,
        (col("_place") + 1).alias("mention_no"),
        when(col("_mention").contains("₹"), "INR").otherwise("USD").alias("currency"),
        amount_text.cast("double").alias("amount"),
    )


def extract_pattern_entities(
    texts: DataFrame, keys: Sequence[str], patterns: Mapping[str, str] = ENTITY_PATTERNS
) -> DataFrame:
    """Return one row per label and match in ``text``, with ``start_pos`` and no trailing dots.

    Spark does not expose match offsets, so positions are running sums over the lengths of the
    matches and the gaps between them. Only the matches and those lengths are shuffled.
    """
    text, segment = col("text"), col("_piece")
    labeled_splits = (
        struct(
            lit(label).alias("label"),
            split_keeping_matches(text, pattern).alias("_pieces"),
        )
        for label, pattern in patterns.items()
    )
    is_gap = col("_place") % 2 == 0
    is_nul_char = ~is_gap & (segment == "")
    offset_window = Window.partitionBy(*keys, "label").orderBy("_place")
    return (
        texts.select(*keys, inline(array(*labeled_splits)))
        .where(size("_pieces") > 1)
        .select(*keys, "label", posexplode("_pieces").alias("_place", "_piece"))
        .select(
            *keys,
            "label",
            "_place",
            when(is_nul_char, 1).otherwise(length(segment)).alias("_length"),
            when(~is_gap & ~is_nul_char, rtrim(segment, lit("."))).alias("entity_text"),
        )
        .withColumn(
            "start_pos", F.sum("_length").over(offset_window) - col("_length") + 1
        )
        .where(col("entity_text").isNotNull())
        .select(*keys, "label", col("start_pos").cast("int"), "entity_text")
    )
