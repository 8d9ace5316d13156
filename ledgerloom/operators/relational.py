"""Join, deduplication and ranking helpers that are robust to data skew."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    posexplode_outer,
    size,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from ledgerloom.session import checkpointed

MOST_BROADCAST_BYTES = 64 * 1024 * 1024


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def exploded(
    rows: DataFrame, values: Column | str, place: str, element_col: str
) -> DataFrame:
    """Explode an array into one row per element, with its 0-based index in the column ``place``.

    With a plain explode, Spark infers a filter for empty arrays and pushes it down towards the
    scan, which evaluates a derived array twice. An outer explode avoids this.
    """
    return rows.select("*", posexplode_outer(values).alias(place, element_col)).where(
        col(place).isNotNull()
    )


def collect_if_small(rows: DataFrame, limit: int) -> list[Row] | None:
    """Collect all rows if there are at most ``limit``; else return None, and the caller must join."""
    collected = rows.take(limit + 1)
    return collected if len(collected) <= limit else None


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Estimate the size of a checkpointed DataFrame and add a broadcast hint if it is small.

    Adaptive query execution would make the same choice, but only after shuffling the large side.
    """
    (is_small,) = rows.agg(_is_small(rows)).first()
    return broadcast(rows) if is_small else rows


def checkpoint_with_metrics(rows: DataFrame, *metrics: Column) -> tuple:
    """Return the checkpointed DataFrame, whether it can be broadcast, and the ``metrics`` values.

    All metrics are observed while the checkpoint is written, so no extra Spark job is needed.
    """
    observation = Observation()
    aliased_metrics = (
        metric.alias(f"_{index}")
        for index, metric in enumerate([_is_small(rows), *metrics])
    )
    return (
        checkpointed(rows.observe(observation, *aliased_metrics)),
        *observation.get.values(),
    )


def checkpoint_lookup(rows: DataFrame) -> DataFrame:
    """Checkpoint a lookup table for use in joins, adding a broadcast hint if it is small."""
    lookup, is_small = checkpoint_with_metrics(rows)
    return broadcast(lookup) if is_small else lookup


def join_skewed(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join in a way that lets adaptive query execution split hot keys in ``rows``.

    Spark splits a skewed partition only if both sides are shuffled for the join itself. That does
    not hold when ``lookup`` was just aggregated by the same keys, or when the next step groups by
    them. Adding a hash of the keys as a join key forces dedicated shuffles with the same result.
    """
    key_hash = xxhash64(*keys)
    return (
        rows.withColumn("_key_hash", key_hash)
        .join(lookup.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key according to ``order``, with any additional ``aggregates``.

    Partial aggregation means each task shuffles one row per key, however many duplicates it reads.
    """
    value_cols = [
        name for name in rows.columns if name not in keys and name not in aggregates
    ]
    return (
        rows.groupBy(*keys)
        .agg(
            max_by(struct(*value_cols), struct(*order)).alias("_latest"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .select(*keys, "_latest.*", *aggregates)
    )


def latest_per_key_in_batches(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate each Arrow batch, keeping the latest row per key according to ``order``.

    This substitutes for the partial aggregation that stateful operators lack before their shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by([(name, "ascending") for name in order])
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_place", [np.arange(len(batch))]
            )
            last_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_place", "max")]
            )
            yield batch.take(last_indices["_place_max"].to_numpy())

    return rows.mapInArrow(deduplicate_batches, rows.schema)


def count_elements(
    rows: DataFrame,
    keys: Sequence[str],
    values: Column,
    element_col: str,
    row_count_col: str,
) -> DataFrame:
    """Count each non-null array element's ``occurrences`` and the rows containing it, per key.

    Each array's distinct elements are appended to it to provide the row count. Both counts can then
    be aggregated map-side, whereas a distinct count would shuffle every (row, element) pair.
    """
    values_with_distinct = concat("_values", array_distinct("_values"))
    is_occurrence = col("_place") < col("_size")
    return (
        rows.select(*keys, values.alias("_values"))
        .withColumn("_size", size("_values"))
        .select(
            *keys,
            "_size",
            posexplode(values_with_distinct).alias("_place", element_col),
        )
        .where(col(element_col).isNotNull())
        .groupBy(*keys, element_col)
        .agg(
            count_if(is_occurrence).alias("occurrences"),
            count_if(~is_occurrence).alias(row_count_col),
        )
    )


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str = "hit_rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in ``rank_col``.

    Each task keeps only ``k`` rows per group before the shuffle, so no task receives a whole group.
    Spark does this itself up to its window group limit threshold; above it, groups are salted and
    limited per bucket first.
    """
    conf = rows.sparkSession.conf

    def limit_per_group(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return df.withColumn(rank_col, row_number).where(col(rank_col) <= k)

    if k > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        num_buckets = int(conf.get("spark.sql.shuffle.partitions"))
        rows = limit_per_group(
            rows, *keys, pmod(xxhash64(*rows.columns), num_buckets)
        ).drop(rank_col)
    return limit_per_group(rows, *keys)


def with_row_numbers(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Number each group's rows from 1, like ``row_number``, spreading large groups across tasks."""
    partitioned = _range_partition(rows, keys, order)
    preceding_partitions = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy("_range", *keys)
        .agg(count("*").alias("_rows"), F.min("_place").alias("_first"))
        .select(
            "_range",
            *keys,
            (
                coalesce(F.sum("_rows").over(preceding_partitions), lit(0))
                - col("_first")
            ).alias("_shift"),
        )
    )
    return partitioned.join(offsets, ["_range", *keys]).select(
        *rows.columns, (col("_place") + col("_shift") + 1).alias(name)
    )


def with_lag(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    name: str,
) -> DataFrame:
    """Add the previous row's value, like ``lag``, spreading large groups across tasks.

    ``value_col`` must not contain nulls.
    """
    partitioned = _range_partition(rows, keys, order)
    boundary_values = (
        partitioned.groupBy("_range", *keys)
        .agg(max_by(value_col, "_place").alias("_last"))
        .select(
            "_range",
            *keys,
            lag("_last")
            .over(Window.partitionBy(*keys).orderBy("_range"))
            .alias("_carried"),
        )
        .where(col("_carried").isNotNull())
    )
    lag_in_partition = lag(value_col).over(
        Window.partitionBy("_range", *keys).orderBy("_place")
    )
    return partitioned.join(boundary_values, ["_range", *keys], "left").select(
        *rows.columns, coalesce(lag_in_partition, "_carried").alias(name)
    )


def _is_small(rows: DataFrame) -> Column:
    row_bytes = octet_length(to_json(struct(*rows.columns))) + 8 * len(rows.columns)
    return coalesce(F.sum(row_bytes), lit(0)) <= MOST_BROADCAST_BYTES


def _range_partition(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Sort rows into evenly sized range partitions. A group may span several partitions.

    Partition boundaries are sampled, so the checkpoint keeps them stable for all downstream reads.
    """
    return checkpointed(
        rows.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
