"""Unicode character classes and the basic text operations built on them.

Java's built-in ``\\w``, ``\\b``, ``\\d`` and ``\\s`` are ASCII-only, and their Unicode mode treats
combining marks as word characters. Patterns in this package use the classes below instead.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    split,
    substring,
    transform,
    trim,
    when,
)

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    " \t\n\x0b\x0c\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"
NOT_SPACE = r"\P{IsWhite_Space}"
DIGIT = r"\p{Nd}"
WORD_CHARACTERS = r"\p{L}\p{N}_"
WORD = f"[{WORD_CHARACTERS}]"

# Java's lookbehind steps by full code points only if the pattern contains one above U+FFFF. The
# letter U+10000 is included to force that; the class would match it anyway.
WORD_START = f"(?<![{WORD_CHARACTERS}\U00010000])"
WORD_END = f"(?!{WORD})"

_SPLIT_MARKER = "\x00"


def trim_space(text: Column) -> Column:
    return when(_has_visible_ends(text), text).otherwise(btrim(text, lit(WHITE_SPACE)))


def trim_to_null(text: Column) -> Column:
    """Trim the text, returning null if it is blank."""
    trimmed = empty_to_null(btrim(text, lit(WHITE_SPACE)))
    return when(_has_visible_ends(text), text).otherwise(trimmed)


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return ~text.rlike(NOT_SPACE).eqNullSafe(True)


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def squeeze_space(text: Column) -> Column:
    """Collapse consecutive whitespace into a single space, and trim."""
    return trim(regexp_replace(text, f"{SPACE}(?:{SPACE}++|(?<! ))", " "))


def find_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Return all regex matches, from left to right."""
    return regexp_extract_all(text, lit(pattern), group)


def replace_in_order(text: Column, rules: Iterable[tuple[str, str]]) -> Column:
    """Apply ``(pattern, replacement)`` rules sequentially, each to the previous result."""
    for pattern, replacement in rules:
        text = regexp_replace(text, pattern, replacement)
    return text


def split_keeping_matches(text: Column, pattern: str) -> Column:
    """Split text into ``[non-match, match, ..., match, non-match]`` in a single scan.

    Split points are marked with NUL characters. A NUL already in the input is returned as an empty
    match, so ``pattern`` must not match NUL or the empty string.
    """
    return split(
        regexp_replace(
            text, f"({pattern})|{_SPLIT_MARKER}", f"{_SPLIT_MARKER}$1{_SPLIT_MARKER}"
        ),
        _SPLIT_MARKER,
    )


def rewrite_matches(
    text: Column, pattern: str, rewrite: Callable[[Column], Column]
) -> Column:
    """Replace each match with ``rewrite(match)``, keeping the match if the result is null."""

    def rewrite_segment(segment: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, segment)
            .when(segment == "", _SPLIT_MARKER)
            .otherwise(coalesce(rewrite(segment), segment))
        )

    return array_join(
        transform(split_keeping_matches(text, pattern), rewrite_segment), ""
    )


def any_word_pattern(words: Iterable[str]) -> str:
    """Build a case-insensitive regex matching any of the given lowercase ASCII words.

    Words are grouped by first letter so that Java does not try every word at every position.
    """
    suffixes_by_initial = defaultdict(list)
    for word in sorted(words, reverse=True):
        suffixes_by_initial[word[0]].append(word[1:])
    branches = (
        f"{initial}(?:{'|'.join(suffixes)})"
        for initial, suffixes in suffixes_by_initial.items()
    )
    return f"(?i:{'|'.join(branches)})"


def whole_word_pattern(words: Iterable[str]) -> str:
    """Build a regex matching any of the words between word boundaries."""
    return f"{WORD_START}{any_word_pattern(words)}{WORD_END}"


def _has_visible_ends(text: Column) -> Column:
    """Check for visible ASCII at both ends, a common case that is far cheaper to test than trim."""
    last_byte = substring(text.cast("binary"), -1, 1)
    return text.between("!", "~") & last_byte.between(lit(b"!"), lit(b"~"))
