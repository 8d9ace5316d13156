"""Text segmentation into sentences, token windows and search terms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    concat_ws,
    length,
    lit,
    lower,
    octet_length,
    replace,
    sha2,
    split,
    transform,
)

from ledgerloom.functions.characters import NOT_SPACE, SPACE, find_matches, trim_space

WINDOW_TOKENS = 512
OVERLAP_TOKENS = 50

# Matches an alphanumeric run, or any other single non-whitespace character.
WORD_OR_PUNCTUATION = rf"[\p{{L}}\p{{N}}]++|{NOT_SPACE}"


def split_sentences(text: Column) -> Column:
    """Split on whitespace after ``.!?``, keeping trimmed sentences longer than one character."""
    parts = transform(split(text, f"{SPACE}(?<=[.!?]{SPACE}){SPACE}*+"), trim_space)
    return F.filter(parts, lambda part: length(part) > 1)


def joined(sentences: Column) -> Column:
    """Join non-null sentences with single spaces. A null array returns an empty string."""
    return concat_ws(" ", sentences)


def text_hash(sentences: Column) -> Column:
    """Compute the SHA-256 hash used as the join key between a chunk and its embedding."""
    return sha2(joined(sentences), 256)


def token_windows(
    tokens: Column, size: int = WINDOW_TOKENS, overlap: int = OVERLAP_TOKENS
) -> Column:
    """Return sliding windows of up to ``size`` tokens, with a stride of ``size - overlap``.

    Tokens are separated by single spaces, in the input and in each window. The regex captures a
    window in a lookahead and then consumes one stride, so no token array is materialized.
    """
    if not 0 <= overlap < size:
        raise ValueError("The overlap must be at least 0 and smaller than the window.")
    window = f"[^ ]++(?: [^ ]++){{0,{size - 1}}}+"
    stride = f"(?:[^ ]++ ?){{1,{size - overlap}}}+"
    return find_matches(tokens, f"(?=({window})){stride}", 1)


def count_tokens(window: Column) -> Column:
    """Count the tokens in a non-empty string delimited by single spaces."""
    return octet_length(window) - octet_length(replace(window, lit(" "))) + 1


def extract_lowercase_tokens(text: Column, char_class: str) -> Column:
    """Extract maximal runs of characters in ``char_class`` as lowercase tokens.

    Tokens are extracted first, because lowercasing can introduce characters outside the class.
    """
    joined_tokens = lower(array_join(find_matches(text, f"[{char_class}]++"), " "))
    return array_remove(split(joined_tokens, " "), "")


def extract_search_terms(text: Column) -> Column:
    """Extract lowercase runs of letters, marks and numbers; no stemming or stop word removal."""
    return extract_lowercase_tokens(text, r"\p{L}\p{M}\p{N}")
