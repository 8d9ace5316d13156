"""Embedding vector validation, written without lambdas so that Spark can use code generation."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    greatest,
    lit,
    size,
    when,
)

from ledgerloom.conventions import INDEX_DIMENSION


def get_vector_error(
    vector: Column, dimension: int = INDEX_DIMENSION, allow_zero: bool = True
) -> Column:
    """Return the first validation error for a vector, or null if it is valid.

    Checks run in order: ``missing``, ``invalid_values``, ``wrong_dimension`` and, unless
    ``allow_zero`` is set, ``zero_vector``.
    """
    # When no NaN is found, array_contains returns null rather than false if an element is null.
    has_only_numbers = array_contains(vector, lit(math.nan).cast("float")).eqNullSafe(
        False
    )
    max_abs = greatest(array_max(vector), -array_min(vector))
    error = (
        when(vector.isNull() | (size(vector) == 0), "missing")
        .when(~has_only_numbers | (max_abs == math.inf), "invalid_values")
        .when(size(vector) != dimension, "wrong_dimension")
    )
    return error if allow_zero else error.when(max_abs == 0, "zero_vector")


def is_valid_vector(
    vector: Column, dimension: int = INDEX_DIMENSION, allow_zero: bool = True
) -> Column:
    return get_vector_error(vector, dimension, allow_zero).isNull()
