"""Helpers for reading a corpus, keying its documents, and sampling labelled training data."""

from __future__ import annotations

import posixpath

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from ledgerloom.operators.relational import checkpoint_lookup, broadcast_if_small
from ledgerloom.sources.inputs import repartition_if_small, table_path

MAX_LABELLED = 30_000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        spark.read.parquet(table_path(data_dir, "documents")), ["doc_id"]
    )


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and the given binary (0 or 1) label column, aliased as ``label``."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return labels.select("doc_id", col(label_col).alias("label"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def assign_fold(n_folds: int) -> Column:
    """Return a fold index below ``n_folds`` for holdout splits, based only on ``doc_id``."""
    return crc32(col("doc_id").cast("string")) % n_folds


def doc_key() -> Column:
    """Build a composite key of id and text hash to distinguish documents with null or reused ids.

    Keys sort by id, with nulls last.
    """
    return struct(
        col("doc_id").isNull().alias("lacks_id"),
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ).alias("doc_key")


def nest_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_key`` and nest the input in ``row`` to avoid clashes with temporary columns."""
    return docs.select(doc_key(), struct("*").alias("row"))


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join with ``rejected`` on ``doc_key``. Text is not shuffled if ``rejected`` is small."""
    rejected_keys = checkpoint_lookup(rejected.select("doc_key").distinct())
    return nest_rows(docs).join(rejected_keys, "doc_key", "left_anti").select("row.*")


def with_stored_order(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and an ``order`` based on Parquet file name and row index.

    A sorted table is written in this order, but Spark does not preserve it on read. Input not read
    directly from Parquet keeps its current row order; evaluate that result only once.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
        with_metadata = docs.select(
            "doc_id", "text", metadata["file_name"], metadata["row_index"]
        )
    except AnalysisException:
        return docs.select(
            "doc_id", "text", monotonically_increasing_id().alias("order")
        )
    file_names = sorted({posixpath.basename(path) for path in docs.inputFiles()})
    file_offsets = docs.sparkSession.createDataFrame(
        pa.table(
            {
                "file": pa.array(file_names, pa.string()),
                "first": np.arange(len(file_names)) << 32,
            }
        )
    )
    return (
        with_metadata.toDF("doc_id", "text", "file", "row")
        .join(broadcast_if_small(file_offsets), "file", "left")
        .select("doc_id", "text", (col("first") + col("row")).alias("order"))
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_labelled: int
) -> DataFrame:
    """Sample up to ``max_labelled`` ids by hash, as ``doc_id``, ``text`` and a boolean ``label``.

    Null labels and ids are ignored. An id with conflicting labels is treated as positive.
    """
    sampled_labels = (
        labels.where(col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col("label").cast("boolean")).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    return docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
