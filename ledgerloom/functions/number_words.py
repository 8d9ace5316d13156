"""Conversion of number phrases to digits, supporting Indian and international multipliers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    coalesce,
    concat,
    get,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_replace,
    rpad,
    split,
    transform,
    when,
)

from ledgerloom.functions.characters import (
    any_word_pattern,
    find_matches,
    rewrite_matches,
    squeeze_space,
)
from ledgerloom.functions.columns import constant_map

_ZERO_TO_NINETEEN = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen "
    "fifteen sixteen seventeen eighteen nineteen"
).split()
_TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()

SMALL_WORDS = dict(zip(_ZERO_TO_NINETEEN + _TENS, [*range(20), *range(20, 100, 10)]))

# Multiplier words and their number of zeros.
MULTIPLIER_ZEROS = {
    "hundred": 2,
    "thousand": 3,
    "lakh": 5,
    "lakhs": 5,
    "lac": 5,
    "lacs": 5,
    "million": 6,
    "crore": 7,
    "crores": 7,
    "billion": 9,
}

_DECIMAL_PRECISION = 38
_DECIMAL_TYPE = f"decimal({_DECIMAL_PRECISION}, 0)"
_EDGE_PUNCTUATION = "[,.!?;:'\"]*+"


def _token_pattern(pattern: str) -> str:
    return f"{_EDGE_PUNCTUATION}{pattern}{_EDGE_PUNCTUATION}(?![^ ])"


_MULTIPLIER = any_word_pattern(MULTIPLIER_ZEROS)
NUMBER_WORD = _token_pattern(any_word_pattern([*SMALL_WORDS, *MULTIPLIER_ZEROS]))
_NUMERIC_TOKEN = _token_pattern(r"[₹$]?[0-9]++(?:\.[0-9]++)?")
_NUMBER_PHRASE = f"(?<![^ ])(?:{_NUMERIC_TOKEN} {_token_pattern(_MULTIPLIER)}|{NUMBER_WORD}(?: {NUMBER_WORD})*+)"


def words_to_numbers(text: Column) -> Column:
    """Convert number phrases to digits and collapse whitespace to single spaces.

    ``₹15 crore`` becomes ``₹150000000`` and ``two hundred thousand`` becomes ``200000``. Without
    a multiplier, each bare word is converted separately, so ``twenty five`` becomes ``20 5``.
    """
    return rewrite_matches(squeeze_space(text), _NUMBER_PHRASE, _phrase_to_digits)


def _phrase_to_digits(phrase: Column) -> Column:
    return (
        when(phrase.rlike("[0-9]"), _convert_scaled_number(phrase))
        .when(
            phrase.contains(" ") & phrase.rlike(_MULTIPLIER),
            _convert_compound_number(phrase),
        )
        .otherwise(_convert_separate_numbers(phrase))
    )


def _convert_scaled_number(phrase: Column) -> Column:
    """Scale a number by shifting the decimal point in the string, which is exact at any length."""
    multiplier = lower(regexp_extract(phrase, "[A-Za-z]+", 0))
    fraction = regexp_extract(phrase, r"[0-9]\.([0-9]+)", 1)
    shifted = concat(
        regexp_extract(phrase, "[₹$]?[0-9]+", 0),
        rpad(fraction, constant_map(MULTIPLIER_ZEROS, "int")[multiplier], "0"),
    )
    return _strip_leading_zeros(shifted)


def _convert_compound_number(phrase: Column) -> Column:
    """Parse number words from left to right, keeping one subtotal per power of ten.

    ``SMALL_WORDS`` accumulate in subtotal 0. A multiplier consumes the sum of all lower subtotals,
    or 1 if there are none, and adds the product to its own. The result is the sum of the subtotals.
    The highest subtotal is stored in billions, so that no phrase is long enough to overflow.
    """
    max_power = max(MULTIPLIER_ZEROS.values())
    factors = {
        word: 10 ** (zeros % max_power) for word, zeros in MULTIPLIER_ZEROS.items()
    }
    values = constant_map({**SMALL_WORDS, **factors}, _DECIMAL_TYPE)
    powers = constant_map({**dict.fromkeys(SMALL_WORDS, 0), **MULTIPLIER_ZEROS}, "int")
    null_decimal = lit(None).cast(_DECIMAL_TYPE)

    def null_safe_add(left: Column, right: Column) -> Column:
        return coalesce(left + right, left, right)

    def sum_below(subtotals: Column, power: Column | int, default: int) -> Column:
        return coalesce(
            aggregate(F.slice(subtotals, 1, power), null_decimal, null_safe_add),
            lit(default),
        )

    def accumulate_word(subtotals: Column, word: Column) -> Column:
        power = powers[word]
        product = sum_below(subtotals, power, default=1) * values[word]
        return concat(
            array_repeat(null_decimal, power),
            array(null_safe_add(get(subtotals, power), product)),
            F.slice(subtotals, power + 2, max_power),
        )

    def format_total(subtotals: Column) -> Column:
        ones = lpad(
            sum_below(subtotals, max_power, default=0).cast("string"),
            _DECIMAL_PRECISION + max_power,
            "0",
        )
        billions = null_safe_add(
            get(subtotals, max_power),
            F.left(ones, lit(_DECIMAL_PRECISION)).cast(_DECIMAL_TYPE),
        )
        return concat(billions.cast("string"), F.right(ones, lit(max_power)))

    words = find_matches(lower(phrase), "[a-z]+")
    return _strip_leading_zeros(
        aggregate(
            words,
            array_repeat(null_decimal, max_power + 1),
            accumulate_word,
            format_total,
        )
    )


def _strip_leading_zeros(number: Column) -> Column:
    return regexp_replace(number, r"\A([₹$]?)0+(?=[0-9])", "$1")


def _convert_separate_numbers(phrase: Column) -> Column:
    digits = constant_map({word: str(value) for word, value in SMALL_WORDS.items()})
    tokens = transform(
        split(phrase, " "), lambda word: coalesce(digits[lower(word)], word)
    )
    return array_join(tokens, " ")
