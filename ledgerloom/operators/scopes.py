"""Scope filters that restrict which index entries a saved search can return.

An entry is in scope if it matches every non-null filter exactly and
``from_time <= indexed_at < to_time``. A null time bound means unbounded.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, concat, explode, lit, struct

EXACT_FILTERS = ["business_id", "business_region", "data_type"]
REQUEST_SCOPE = [*EXACT_FILTERS, "from_time", "to_time"]
ENTRY_SCOPE = [*EXACT_FILTERS, "indexed_at"]


def scope_struct() -> Column:
    """Pack a request's filters into a ``scope`` struct to avoid name clashes with entry columns."""
    return struct(*REQUEST_SCOPE).alias("scope")


def in_scope() -> Column:
    """Return a predicate that checks a row's entry columns against its ``scope``."""
    predicate = in_period(col("indexed_at"))
    for name in EXACT_FILTERS:
        filter_value = col("scope")[name]
        predicate &= filter_value.isNull() | (filter_value == col(name))
    return predicate


def join_in_scope(
    entries: DataFrame, requests: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join entry rows to request rows on ``keys``, keeping matches within the request's ``scope``.

    The business is part of the join key, so a request for one business never joins another's rows.
    Each entry is emitted twice: with its business key, and with a wildcard key for requests that
    have no business filter.
    """
    wildcard = lit("")
    entry_key, scope_key = (
        concat(lit("="), c) for c in ("business_id", "scope.business_id")
    )
    return (
        entries.withColumn("_audience", explode(array(wildcard, entry_key)))
        .join(
            requests.withColumn("_audience", coalesce(scope_key, wildcard)),
            [*keys, "_audience"],
        )
        .where(in_scope())
        .drop("_audience")
    )


def in_period(timestamp: Column) -> Column:
    start = col("scope.from_time")
    end = col("scope.to_time")
    return (start.isNull() | (start <= timestamp)) & (end.isNull() | (timestamp < end))


def scope_mask(requests: pa.Table, entries: pa.Table) -> np.ndarray:
    """Evaluate ``in_scope`` within a task, as a boolean mask of shape (requests, entries)."""
    bounds = np.iinfo(np.int64)
    indexed_at = _to_int_array(entries["indexed_at"], 0)
    mask = _to_int_array(requests["from_time"], bounds.min)[:, None] <= indexed_at
    mask &= indexed_at < _to_int_array(requests["to_time"], bounds.max)[:, None]
    for name in EXACT_FILTERS:
        values = requests[name].drop_null().unique()
        codes = _to_int_array(pc.index_in(requests[name], values), -1)[:, None]
        mask &= (codes < 0) | (
            codes == _to_int_array(pc.index_in(entries[name], values), -1)
        )
    return mask


def _to_int_array(column: pa.ChunkedArray, fill_value: int) -> np.ndarray:
    return column.cast(pa.int64()).fill_null(fill_value).to_numpy()
