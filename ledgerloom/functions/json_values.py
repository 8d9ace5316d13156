"""Strict parsing of JSON message bodies.

Fields are parsed as variants, which preserve whether a value was a string, a number or an array. A
field declared as a string would silently accept all three.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json(text: Column, schema: str) -> Column:
    """Parse JSON with ``schema``. Fields that are missing or do not match the schema are null."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value.

    Spark stops parsing after the first value and ignores trailing content. To detect that, the text
    is wrapped in an array followed by a sentinel, which must be parsed as the second element.
    """
    sentinel = xxhash64(text).cast("string")
    array_json = concat(lit("["), text, lit(","), sentinel, lit("]"))
    return get(parse_json(array_json, "array<string>"), 1).eqNullSafe(sentinel)


def is_json_object(text: Column) -> Column:
    return is_json(text) & text.rlike(r"\A[ \t\r\n]*\{")


def json_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_scalar(value: Column) -> Column:
    """Cast a JSON string, number or boolean to string. Nulls, arrays and objects return null."""
    return when(~schema_of_variant(value).contains("<"), value.cast("string"))


def json_integer(value: Column) -> Column:
    """Parse a quoted or unquoted 64-bit integer, returning null for any other value."""
    text = value.cast("string")
    is_integer = schema_of_variant(value).isin("BIGINT", "STRING") & text.rlike(
        r"\A[+-]?[0-9]+\z"
    )
    return when(is_integer, text.try_cast("bigint"))
