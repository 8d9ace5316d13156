"""Partition and sort rows before writing so that later lookups can skip most files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

BUCKET_COLUMN = "lookup_bucket"
NUM_BUCKETS = 16


def cluster_by_partition(df: DataFrame, folder: str, *sort_columns: str) -> DataFrame:
    """Rebalance by the partition column ``folder`` and sort. Large partitions span many tasks."""
    return df.hint("rebalance", folder).sortWithinPartitions(folder, *sort_columns)


def partition_by_bucket(
    df: DataFrame, key: str, *sort_columns: str, buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Hash-bucket a high-cardinality ``key`` for a table partitioned by ``BUCKET_COLUMN``."""
    return cluster_by_partition(
        df.withColumn(BUCKET_COLUMN, hash_bucket(col(key), buckets)),
        BUCKET_COLUMN,
        key,
        *sort_columns,
    )


def look_up(
    df: DataFrame, key: str, value: str, buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Return one key's rows from a ``partition_by_bucket`` table, pruning all other partitions."""
    in_bucket = col(BUCKET_COLUMN) == hash_bucket(lit(value), buckets)
    return df.where(in_bucket & (col(key) == value)).drop(BUCKET_COLUMN)


def hash_bucket(value: Column, buckets: int) -> Column:
    return pmod(xxhash64(value), buckets).cast("int")
