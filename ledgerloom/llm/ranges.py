"""Range partitioning with bounds that are stable across Spark jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    col,
    collect_list,
    from_json,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

SAMPLE_KEYS_PER_RANGE = 2_000
MAX_SAMPLE_KEYS = 1_000_000


def with_range_partition_id(
    df: DataFrame, order_col: str, num_ranges: int, ties: Sequence[str] = ()
) -> DataFrame:
    """Add a ``range`` id that is non-decreasing by ``order_col`` and then ``ties``, nulls first.

    Ranges have roughly equal row counts, and a skewed ``order_col`` value is split by the
    tie-breaker columns in ``ties``. Unlike with ``repartitionByRange``, the bounds are known before
    any shuffle, so per-range totals do not require persisting the shuffled rows.
    """
    key = struct(order_col, *ties)
    bounds = _sample_range_bounds(df.select(key.alias("key")), num_ranges)

    def advance_index(index: Column, stride: Column) -> Column:
        return when(get(bounds, index + stride - 1) <= key, index + stride).otherwise(
            index
        )

    # Binary search for the number of bounds less than or equal to the key.
    strides = lit([1 << bit for bit in reversed(range(num_ranges.bit_length()))])
    return df.withColumn("range", aggregate(strides, lit(0), advance_index))


def _sample_range_bounds(keys: DataFrame, num_ranges: int) -> Column:
    """Sample the keys and return the lower bounds of all but the first range as a constant array."""
    sample_size = min(SAMPLE_KEYS_PER_RANGE * num_ranges, MAX_SAMPLE_KEYS)
    sample = keys.sample(sample_size / max(keys.count(), sample_size), seed=0)
    sorted_keys = col("drawn")
    lower_bounds = transform(
        sequence(lit(1), lit(num_ranges)),
        lambda range_id: get(
            sorted_keys, (range_id / num_ranges * size(sorted_keys)).cast("int")
        ),
    )
    (bounds_json,) = (
        sample.agg(sort_array(collect_list("key")).alias("drawn"))
        .select(to_json(array_compact(lower_bounds)))
        .first()
    )
    return from_json(lit(bounds_json), ArrayType(keys.schema["key"].dataType))
