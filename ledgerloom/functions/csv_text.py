"""Parsing of CSV stored in a column, where each value has its own header and number of cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    is_valid_utf8,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    transform,
    when,
)

from ledgerloom.functions.characters import find_matches

QUOTED_CELL_PATTERN = '"(?:[^"]++|"")*+"'

# A quote opens a quoted cell only at the start of a cell, and only if it is closed. Any other
# quote is a literal character, as in: 5" pipe.
RECORD_PATTERN = rf'(?:[^"\r\n]++|(?<![^,\n]){QUOTED_CELL_PATTERN}|"|\r(?!\n))++'
_CELL_PATTERN = f"((?:{QUOTED_CELL_PATTERN})?+[^,]*+),"


def is_readable_csv(content: Column) -> Column:
    """Check whether the content is non-null, non-empty and valid UTF-8."""
    return (
        content.isNotNull()
        & (length(content) > 0)
        & is_valid_utf8(content.cast("string"))
    )


def split_csv_records(text: Column) -> Column:
    """Split CSV text into non-empty records, preserving line breaks inside quoted cells."""
    return find_matches(text, RECORD_PATTERN)


def split_csv_blocks(text: Column, max_records: int) -> Column:
    """Split CSV text into blocks of up to ``max_records`` records."""
    return find_matches(text, rf"(?:{RECORD_PATTERN}(?:\r?\n)*+){{1,{max_records}}}+")


def extract_csv_header(text: Column) -> Column:
    return regexp_extract(text, RECORD_PATTERN, 0)


def split_csv_cells(record: Column) -> Column:
    """Split a record into unquoted cell values. Most have no quotes and need only a plain split."""
    unquoted = transform(
        find_matches(concat(record, lit(",")), _CELL_PATTERN, 1), _unquote
    )
    return when(record.contains('"'), unquoted).otherwise(split(record, ","))


def _unquote(cell: Column) -> Column:
    unquoted = regexp_replace(cell, r'\A"|"(")|"\z', "$1")
    return when(cell.rlike(rf"\A{QUOTED_CELL_PATTERN}\z"), unquoted).otherwise(cell)
