"""Parsing of hand-entered numbers and dates in spreadsheet cells. Expects trimmed values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, coalesce, lit, regexp_replace, when

from ledgerloom.functions.characters import empty_to_null

_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_FINITE_NUMBER_PATTERN = r"\A[0-9]{1,300}+\.?+[0-9]{0,6}+\z"

_YEAR = "((?!0000)[0-9]{4})"
_MONTH = "(0?[1-9]|1[0-2])"
_DAY = "([0-9]{1,2})"

# Supported date formats, in order of precedence: year-month-day, day-month-year,
# month/day/year and day/month/year. Only the matching format's capture groups are populated.
_DATE_FORMATS_PATTERN = (
    rf"(?s)\A(?:{_YEAR}-{_MONTH}-{_DAY}|{_DAY}-{_MONTH}-{_YEAR}"
    rf"|{_MONTH}/{_DAY}/{_YEAR}|{_DAY}/{_MONTH}/{_YEAR}|.*+)\z"
)
_YMD_REPLACEMENT = "$1$6$9$12-$2$5$7$11-$3$4$8$10"


def parse_number(cell: Column) -> Column:
    """Parse a finite decimal number. Anything else (``1,250``, ``7.5d``, ``NaN``) returns null."""
    value = cell.try_cast("double")
    is_number = cell.rlike(_FINITE_NUMBER_PATTERN) | (
        cell.rlike(_NUMBER_PATTERN) & (F.abs(value) < math.inf)
    )
    return when(is_number, value)


def number_or_zero(cell: Column) -> Column:
    """Parse the cell as a number, defaulting to 0.0 if it is invalid. Nulls are preserved."""
    return when(cell.isNotNull(), coalesce(parse_number(cell), lit(0.0)))


def parse_date(cell: Column) -> Column:
    """Parse a date using the first matching format (``03/04/2024`` is 4 March), or return null.

    The format is selected by regex, because trying parsers in sequence incurs an exception for
    each failed attempt.
    """
    reordered = btrim(
        regexp_replace(cell, _DATE_FORMATS_PATTERN, _YMD_REPLACEMENT), lit("-")
    )
    return empty_to_null(reordered).try_cast("date")
