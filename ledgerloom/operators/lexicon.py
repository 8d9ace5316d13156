"""Lexicon lookups for words in array columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    explode,
    map_from_entries,
    struct,
    when,
)

from ledgerloom.functions.columns import constant_map
from ledgerloom.operators.relational import collect_if_small, join_skewed

MOST_INLINED_TERMS = 10_000

Lookup = Callable[[Column], Column]


def with_lookup(
    rows: DataFrame,
    keys: Sequence[str],
    words: Column,
    lexicon: DataFrame,
    attribute: str,
) -> tuple[DataFrame, Lookup]:
    """Return the rows and a function mapping each of ``words`` to its ``attribute``, or null.

    A small lexicon is inlined into the plan as a literal to avoid a shuffle. A larger one is
    joined, and each row, identified by ``keys``, gets a map of the entries for its own words.
    """
    entries = lexicon.where(col(attribute).isNotNull()).select("term", attribute)
    collected = collect_if_small(entries, MOST_INLINED_TERMS)
    if collected is not None:
        values_by_term = dict(collected)
        literal_map = constant_map(
            values_by_term, entries.schema[attribute].dataType.simpleString()
        )
        # Most words miss, so check membership first: Spark hashes a set but scans a map linearly.
        return rows, lambda word: when(word.isin(*values_by_term), literal_map[word])
    map_column = f"_{attribute}_by_word"
    row_terms = rows.select(*keys, explode(array_distinct(words)).alias("term"))
    lookup_maps = (
        join_skewed(row_terms, entries, ["term"])
        .groupBy(*keys)
        .agg(
            map_from_entries(collect_list(struct("term", attribute))).alias(map_column)
        )
    )
    return (
        rows.join(lookup_maps, list(keys), "left"),
        lambda word: col(map_column)[word],
    )


def get_stopwords(lexicon: DataFrame) -> DataFrame:
    return lexicon.where("is_stopword").select("term", "is_stopword")
