"""Text normalization rules for symbols, numbers, punctuation, repeated words and capitalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    get,
    initcap,
    left,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    split,
    substr,
    transform,
)

from ledgerloom.functions.characters import (
    DIGIT,
    SPACE,
    WORD_CHARACTERS,
    WORD_START,
    find_matches,
    replace_in_order,
    squeeze_space,
)
from ledgerloom.functions.columns import let
from ledgerloom.functions.patterns import DATE

# Punctuation that is meaningful in business text.
_ALLOWED_PUNCTUATION = ".,!?$₹:;'\\-/\"@"
_EMOJI_RUN = r"[\x{10000}-\x{10FFFF}]++"

# An amount typed twice, without and then with separators: 25000000 2,50,00,000 ₹. The groups
# have two or three digits, and the last has three.
_DUPLICATED_AMOUNT = (
    f"(?={DIGIT}){WORD_START}({DIGIT}{{5,}}+)[{SPACE},]++{DIGIT}{{1,3}},{DIGIT}{{2,3}}"
    f"(?:(?:,{DIGIT}{{2}}(?!{DIGIT}))*+,{DIGIT}{{3}})++{SPACE}*₹?"
)
_GROUPED_RUPEES = f"₹{SPACE}?{DIGIT}{{1,3}}(?:,{DIGIT}{{2,3}}){{2,}}+"

_NUMBER_AND_PUNCTUATION_RULES = [
    (DATE, "<DATE>"),
    (_DUPLICATED_AMOUNT, "₹$1"),
    (_GROUPED_RUPEES, ""),
    (r"([!?.,])\1++", "$1"),
    (f"[^a-zA-Z0-9{SPACE}{_ALLOWED_PUNCTUATION}<>%()+]++", ""),
    (rf"[:!?](?<=[a-zA-Z0-9].)(?={SPACE}|\z)", " $0"),
]

_SPACE_AROUND_PUNCTUATION = ' (?:(?=[?!:;,.)"])|(?<=[("] ))'
_SENTENCE = r"(?:[^.!?]++|[.!?](?! ))++(?:[.!?] )?|[.!?] "


def strip_symbols(text: Column) -> Column:
    """Keep only letters, numbers, underscores, whitespace and allowed punctuation."""
    return regexp_replace(
        text, f"[^{WORD_CHARACTERS}{SPACE}{_ALLOWED_PUNCTUATION}]++", ""
    )


def mark_emoji(text: Column) -> Column:
    """Replace each run of code points above U+FFFF with ``<EMOJI>``."""
    return regexp_replace(text, _EMOJI_RUN, "<EMOJI>")


def count_emoji_runs(text: Column) -> Column:
    return regexp_count(text, lit(_EMOJI_RUN))


def tidy_figures_and_marks(text: Column) -> Column:
    return drop_doubled_number(tidy_characters(text))


def tidy_characters(text: Column) -> Column:
    """Mask dates, deduplicate amounts and punctuation, and collapse whitespace.

    Also removes disallowed characters, including non-ASCII letters.
    """
    return squeeze_space(replace_in_order(text, _NUMBER_AND_PUNCTUATION_RULES))


def drop_doubled_number(text: Column) -> Column:
    """Drop the extra word when ``PAN Number`` expands to ``permanent account number Number``."""
    return regexp_replace(
        text, "(?i)permanent account number number", "permanent account number"
    )


def drop_repeated_words(text: Column) -> Column:
    """Deduplicate consecutive tokens, ignoring case, and join them with single spaces."""

    def deduplicate_tokens(token_arrays: Column) -> Column:
        lowered = token_arrays[1]
        return F.filter(
            token_arrays[0],
            lambda _, i: ~get(lowered, i).eqNullSafe(get(lowered, i - 1)),
        )

    def build_token_arrays(normalized: Column) -> Column:
        return array(split(normalized, " "), split(lower(normalized), " "))

    return array_join(
        let(let(squeeze_space(text), build_token_arrays), deduplicate_tokens), " "
    )


def capitalize_sentences(text: Column) -> Column:
    """Title-case the first character of each sentence and lowercase the rest."""

    def capitalize(sentence: Column) -> Column:
        first = left(sentence, lit(1))
        rest = substr(lower(sentence), length(lower(first)) + 1)
        return concat(initcap(first), rest)

    return array_join(transform(find_matches(text, _SENTENCE), capitalize), "")


def polish_sentences(text: Column) -> Column:
    """Drop repeated words, remove extra spaces around punctuation, and capitalize sentences."""
    return capitalize_sentences(
        regexp_replace(drop_repeated_words(text), _SPACE_AROUND_PUNCTUATION, "")
    )
