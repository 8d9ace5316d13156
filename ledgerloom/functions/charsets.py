"""Charset detection and decoding in the JVM. Undecodable bytes become U+FFFD and never raise."""

from __future__ import annotations

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    shiftright,
    substr,
    substring,
    translate,
    unhex,
    when,
)

from ledgerloom.functions.columns import let

UTF_8 = "utf-8"
UTF_16LE = "utf-16le"
UTF_16BE = "utf-16be"
WINDOWS_1252 = "windows-1252"

BYTE_ORDER_MARKS = {
    UTF_8: codecs.BOM_UTF8,
    UTF_16LE: codecs.BOM_UTF16_LE,
    UTF_16BE: codecs.BOM_UTF16_BE,
}

# Bytes needed past the end of a range to complete any character that starts within it.
LOOKAHEAD_BYTES = 3

# Patterns matching hex-encoded high and low surrogates.
_SURROGATES = {
    UTF_16LE: ("..D[89AB]", "..D[C-F]"),
    UTF_16BE: ("D[89AB]..", "D[C-F].."),
}

# Windows-1252 differs from Latin-1, which Spark can decode, only in these bytes.
_WINDOWS_ONLY = bytes(range(0x80, 0xA0))


def detect_bom_encoding(content: Column) -> Column:
    """Return the encoding indicated by a leading byte-order mark (BOM), or null if absent."""
    return coalesce(*(when(_has_bom(content, name), name) for name in BYTE_ORDER_MARKS))


def detect_encoding(content: Column) -> Column:
    """Detect the encoding from the BOM, falling back to UTF-8 if valid, then Windows-1252."""
    return coalesce(
        detect_bom_encoding(content),
        when(is_valid_utf8(content.cast("string")), UTF_8).otherwise(WINDOWS_1252),
    )


def decode(content: Column, encoding: Column) -> Column:
    """Decode bytes using an encoding from ``detect_encoding``, stripping any BOM."""
    return (
        when(encoding == UTF_8, decode_utf8(content))
        .when(encoding == UTF_16LE, _decode_utf16(content, UTF_16LE))
        .when(encoding == UTF_16BE, _decode_utf16(content, UTF_16BE))
        .otherwise(_decode_windows_1252(content))
    )


def decode_utf8(content: Column) -> Column:
    return make_valid_utf8(_strip_bom(content, UTF_8).cast("string"))


def is_utf8_range(content: Column, start: Column, length: Column) -> Column:
    """Check whether a byte range, as defined in ``decode_range``, is valid UTF-8.

    A file is valid UTF-8 if and only if all its ranges are.
    """
    return is_valid_utf8(
        _slice_at_char_boundaries(content, start, length, lit(UTF_8)).cast("string")
    )


def decode_range(
    content: Column, start: Column, length: Column, encoding: Column
) -> Column:
    """Decode the characters that begin within the ``length`` bytes at file offset ``start``.

    ``content`` holds those bytes plus ``LOOKAHEAD_BYTES`` more. A BOM is prepended to every range
    but the first, so that the range's own first character cannot be stripped as a BOM.
    """
    bom_cases = (
        when(encoding == name, lit(bom)) for name, bom in BYTE_ORDER_MARKS.items()
    )
    bom = coalesce(when(start > 0, coalesce(*bom_cases)), lit(b""))
    with_bom = concat(bom, _slice_at_char_boundaries(content, start, length, encoding))
    return let(with_bom, lambda range_bytes: decode(range_bytes, encoding))


def _slice_at_char_boundaries(
    content: Column, start: Column, length: Column, encoding: Column
) -> Column:
    def next_boundary(offset: Column) -> Column:
        def skip_match(offset: Column, max_bytes: int, pattern: str) -> Column:
            matched_hex = regexp_extract(
                F.hex(substr(content, offset + 1, lit(max_bytes))), pattern, 0
            )
            return offset + shiftright(F.length(matched_hex), 1)

        boundary = when(start + offset == 0, offset)
        boundary = boundary.when(
            encoding == UTF_8, skip_match(offset, LOOKAHEAD_BYTES, r"\A(?:[89AB].)*")
        )
        aligned_offset = offset + ((start + offset) % 2).cast("int")
        for name, (_, low) in _SURROGATES.items():
            boundary = boundary.when(
                encoding == name, skip_match(aligned_offset, 2, rf"\A(?:{low}|..\z)")
            )
        return boundary.otherwise(offset)

    slice_start = next_boundary(lit(0))
    return substr(content, slice_start + 1, next_boundary(length) - slice_start)


def _decode_utf16(content: Column, encoding: str) -> Column:
    """Decode UTF-16, first replacing lone surrogates or an odd last byte, on which Spark raises."""
    high, low = _SURROGATES[encoding]
    valid_units = f"(?:{high}{low}|(?!{high}|{low})....)*+"
    invalid_unit = rf"(?:{high}..\z|....|..)"
    repaired = regexp_replace(
        F.hex(_strip_bom(content, encoding)),
        rf"\G({valid_units}){invalid_unit}",
        "$1" + "\ufffd".encode(encoding).hex(),
    )
    return F.decode(unhex(repaired), encoding)


def _decode_windows_1252(content: Column) -> Column:
    return translate(
        F.decode(content, "iso-8859-1"),
        _WINDOWS_ONLY.decode("iso-8859-1"),
        _WINDOWS_ONLY.decode(WINDOWS_1252, errors="replace"),
    )


def _has_bom(content: Column, encoding: str) -> Column:
    bom = BYTE_ORDER_MARKS[encoding]
    return substring(content, 1, len(bom)) == lit(bom)


def _strip_bom(content: Column, encoding: str) -> Column:
    start = when(
        _has_bom(content, encoding), len(BYTE_ORDER_MARKS[encoding]) + 1
    ).otherwise(1)
    return substr(content, start)
