"""General helpers for building column expressions."""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    concat_ws,
    explode,
    from_json,
    get,
    isnotnull,
    lit,
    sha1,
    sort_array,
    split,
    transform,
    when,
)

MAX_FOLDER_NAME_LENGTH = 64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how many times ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def prevent_pushdown(value: Column) -> Column:
    """Wrap a top-level column to block predicate pushdown through it.

    Spark pushes a filter on an ordinary derived column below its projection, which re-evaluates
    all the underlying parsing. Filters on generator output are not pushed down.
    """
    return explode(array(value))


def constant_map(entries: Mapping[str, Any], value_type: str = "string") -> Column:
    """Build a map literal with string keys that Spark can constant-fold."""
    return from_json(lit(json.dumps(entries)), f"map<string, {value_type}>")


def null_to_empty_array(values: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(values, array())


def deduplicate_by_field(items: Column, field: str, ascending: bool = True) -> Column:
    """Sort structs whose first field is ``field``, and keep the first per non-null field value."""

    def keep_first_per_key(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: ~item[field].eqNullSafe(get(sorted_items, i - 1)[field]),
        )

    return let(sort_array(items, ascending), keep_first_per_key)


def all_not_null(values: Iterable[Column | str]) -> Column:
    """Check whether all values are non-null."""
    return reduce(operator.and_, map(isnotnull, values))


def get_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true, in input order. Names must not contain commas."""
    joined_names = concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
    return array_remove(split(joined_names, ","), "")


def safe_folder_name(value: Column) -> Column:
    """Return ``value`` if it is a filesystem-safe name, otherwise its SHA-1 digest."""
    is_safe = value.rlike(rf"\A[A-Za-z0-9_./-]{{1,{MAX_FOLDER_NAME_LENGTH}}}\z")
    return when(is_safe, value).otherwise(sha1(value))
