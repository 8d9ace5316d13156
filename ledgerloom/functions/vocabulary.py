"""Dictionaries of Indian small-business shorthand, each applied in one scan of the text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, concat, lit, lower, rtrim, transform

from ledgerloom.functions.characters import (
    WORD,
    WORD_START,
    any_word_pattern,
    find_matches,
    rewrite_matches,
    whole_word_pattern,
)
from ledgerloom.functions.columns import constant_map
from ledgerloom.functions.patterns import ADJACENT_EMAILS, REST_OF_EMAIL

# Currency words and their symbols.
CURRENCIES = {
    "rs": "₹",
    "rupee": "₹",
    "rupees": "₹",
    "inr": "₹",
    "dollar": "$",
    "dollars": "$",
    "usd": "$",
    "bucks": "$",
}

# Units of measure and their spelled-out forms.
UNITS = {
    "pcs": "pieces",
    "nos": "units",
    "ltr": "liters",
    "kg": "kilograms",
    "gm": "grams",
    "gms": "grams",
    "ml": "milliliters",
    "dozen": "12 units",
}

# Trade, banking and address abbreviations, in order of precedence.
ABBREVIATIONS = {
    "qty": "quantity",
    "mrp": "maximum retail price",
    "mfg": "manufacturing",
    "exp": "expiry",
    "gst": "goods and services tax",
    "amt": "amount",
    "dob": "date of birth",
    "upi": "unified payments interface",
    "sms": "message",
    "od": "outstanding",
    "emi": "equated monthly installment",
    "emis": "equated monthly installment",
    "cust": "customer",
    "customer": "customer",
    "txn": "transaction",
    "ref": "reference",
    "ac": "account",
    "account": "account",
    "crm": "customer relationship management",
    "acc": "account",
    "ifsc": "indian financial system code",
    "kyc": "know your customer",
    "pan": "permanent account number",
    "hno": "house number",
    "s/o": "son of",
}

_DOT_BEFORE_WORD = rf"\.(?={WORD})"

# Only "s/o" can begin outside an email address and end inside one.
_NOT_IN_EMAIL = f"(?!(?<=/.){REST_OF_EMAIL})"

_CURRENCY_WORD = (
    f"{whole_word_pattern(CURRENCIES)}(?:(?<=[rR][sS])(?<![aA]..){_DOT_BEFORE_WORD})?"
)

# "ac" and "account" consume a trailing dot that precedes a word. This removes the word boundary,
# so a lower-precedence abbreviation after the dot no longer matches as a whole word.
_ACCOUNT = f"{WORD_START}(?i:ac|account)"
_AFTER_ACCOUNT = list(ABBREVIATIONS)[list(ABBREVIATIONS).index("account") + 1 :]
_ABBREVIATION = (
    f"{whole_word_pattern(ABBREVIATIONS)}{_NOT_IN_EMAIL}"
    rf"(?<!{_ACCOUNT}\.{any_word_pattern(_AFTER_ACCOUNT)})(?:(?<={_ACCOUNT}){_DOT_BEFORE_WORD})?"
)


def normalize_currency(text: Column) -> Column:
    """Replace currency words with symbols, e.g. ``Rs.500`` becomes ``₹500``."""
    return _replace_from_dictionary(text, _CURRENCY_WORD, CURRENCIES)


def spell_out_units(text: Column) -> Column:
    """Expand units that appear as whole words; ``5kg`` is left unchanged."""
    return _replace_from_dictionary(text, whole_word_pattern(UNITS), UNITS)


def expand_abbreviations(text: Column, protected: str | None = None) -> Column:
    """Expand abbreviations, skipping email addresses and matches of ``protected``."""
    skip_pattern = f"{protected}|{ADJACENT_EMAILS}" if protected else ADJACENT_EMAILS
    return _replace_from_dictionary(
        text, f"{skip_pattern}|{_ABBREVIATION}", ABBREVIATIONS
    )


def extract_dictionary_words(text: Column) -> Column:
    """Return lowercased dictionary matches, excluding abbreviations inside email addresses."""
    abbreviations = find_matches(
        text,
        f"{ADJACENT_EMAILS}|({whole_word_pattern(ABBREVIATIONS)}){_NOT_IN_EMAIL}",
        1,
    )
    currencies_and_units = find_matches(text, whole_word_pattern(CURRENCIES | UNITS))
    return transform(
        concat(array_remove(abbreviations, ""), currencies_and_units), lower
    )


def _replace_from_dictionary(
    text: Column, pattern: str, dictionary: Mapping[str, str]
) -> Column:
    lookup = constant_map(dictionary)
    return rewrite_matches(
        text, pattern, lambda match: lookup[lower(rtrim(match, lit(".")))]
    )
