"""Plain-text extraction: HTML stripping, Unicode normalization and RTF cleanup.

These functions evaluate their argument several times, so pass a plain column reference.
"""

from __future__ import annotations

import html
import re
import unicodedata
from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    concat,
    left,
    length,
    octet_length,
    regexp_replace,
    substring_index,
    when,
)

from ledgerloom.functions.characters import DIGIT, SPACE, WORD_START, replace_in_order
from ledgerloom.functions.spans import Spans

# Matches comments, script and style elements including their content, and then any other tag.
_HTML_MARKUP = (
    r"(?is)<(?:!--.*?-->|(script|style)(?=[\s/>])[^>]*+>.*?</\1\s*+>|[a-z/!?][^>]*+>)"
)

# A comment, script or style opened after the last closing delimiter of its type is treated as a
# plain tag. Each pattern skips to that delimiter and shortens later openers to plain tags, so that
# they do not each scan the rest of the text.
_UNCLOSED_OPENERS = [
    r"(?s)(\A.*-->)|(<!)-++",
    r"(?is)(\A.*</script\s*+>)|(<s)cript(?=[\s/>])",
    r"(?is)(\A.*</style\s*+>)|(<s)tyle(?=[\s/>])",
]

# RTF destinations; control words and braces; and what remains after stripping those: two forms of
# Unicode escape, and the font name from a leading font table.
_RTF_DESTINATION = r"\{\\\*\\[^}]++\}"
_RTF_CONTROL = rf"\\[a-z]++{DIGIT}*+|[{{}}]"
_RTF_RESIDUE = [
    f"uc0u{DIGIT}++",
    f"(?=u){WORD_START}u{DIGIT}{{4}}",
    rf"\A(?i:Helvetica);[{SPACE};]*+",
]

# The same markup for text split into parts, each followed by whitespace or the end of the text. A
# destination is replaced with a brace to separate a preceding control word from the following text.
HTML_SPANS = Spans(
    [
        ("<!--", "-->"),
        (r"<script(?![^\s/>])", ">", r"</script\s*+>"),
        (r"<style(?![^\s/>])", ">", r"</style\s*+>"),
        ("<[a-z/!?]", ">"),
    ]
)
RTF_SPANS = Spans([(r"\{\\\*\\(?!\})", r"\}")], filler="}")


def decode_entities(text: Column) -> Column:
    """Decode HTML5 character references, non-recursively."""
    return _apply_python_fallback(text, _unescape, needed=text.contains("&"))


def normalize_unicode(text: Column, form: str) -> Column:
    """Convert text to the given Unicode normalization form."""
    is_not_ascii = octet_length(text) > length(text)
    return _apply_python_fallback(
        text, partial(unicodedata.normalize, form), needed=is_not_ascii
    )


def strip_tags(text: Column) -> Column:
    """Remove HTML markup, preserving any ``<`` that does not open a tag."""
    head, tail = _split_after_last(text, ">")
    simplified = replace_in_order(
        head, ((pattern, "$1$2") for pattern in _UNCLOSED_OPENERS)
    )
    head = when(text.rlike("(?i)<(?:!--|script|style)"), simplified).otherwise(head)
    return concat(regexp_replace(head, _HTML_MARKUP, ""), tail)


def strip_rtf(text: Column) -> Column:
    head, tail = _split_after_last(text, "}")
    without_controls = concat(
        regexp_replace(head, f"{_RTF_DESTINATION}|{_RTF_CONTROL}", ""),
        regexp_replace(tail, _RTF_CONTROL, ""),
    )
    return replace_in_order(
        without_controls, ((pattern, "") for pattern in _RTF_RESIDUE)
    )


def _unescape(text: str) -> str:
    """Unescape HTML, first truncating decimal references to eight significant digits.

    Python rejects integers with thousands of digits, and eight already exceed the Unicode range.
    """
    return html.unescape(re.sub(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*", r"&#\1", text))


def _split_after_last(text: Column, delimiter: str) -> tuple[Column, Column]:
    """Split after the last closing ``delimiter``, so unclosed openers never scan the tail."""
    tail = substring_index(text, delimiter, -1)
    return left(text, length(text) - length(tail)), tail


def _apply_python_fallback(
    text: Column, convert: Callable[[str], str], needed: Column
) -> Column:
    """Apply a conversion that Spark lacks in a UDF, sending only the texts that need it."""

    @arrow_udf("string")
    def convert_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [value and convert(value) for value in texts.to_pylist()], pa.string()
        )

    return coalesce(convert_batch(when(needed, text)), text)
