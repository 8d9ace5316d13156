"""Object store access, backed by a table of versions or a folder of one bucket's files by key."""

from __future__ import annotations

from functools import partial
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    explode_outer,
    inline_outer,
    least,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ledgerloom.functions.charsets import LOOKAHEAD_BYTES
from ledgerloom.operators.csv_files import in_pieces
from ledgerloom.operators.processors import FileFetcher
from ledgerloom.operators.relational import join_skewed, checkpoint_with_metrics
from ledgerloom.operators.storage import fetch_contents
from ledgerloom.session import get_shuffle_partitions
from ledgerloom.sources import csv_ranges
from ledgerloom.sources.folders import Folder
from ledgerloom.sources.inputs import read_table

StoreFormat = Literal["parquet", "files"]

RANGE_BYTES = 8 * 1024 * 1024


def list_store(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    store_format: StoreFormat = "parquet",
) -> DataFrame:
    """List all object versions without their content. Folder listings have no bucket name."""
    if not _is_folder(location, store_format):
        return read_table(spark, data_dir, "stored_objects", location).drop("content")
    return (
        Folder.at(spark, location)
        .listing(spark)
        .select(xxhash64("key"), "key", "modified", "size")
        .toDF("object_id", "s3_key", "last_modified", "size_bytes")
    )


def open_store(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    store_format: StoreFormat = "parquet",
) -> FileFetcher:
    """Return a file fetcher for the store. A folder store accesses only the requested files."""
    if _is_folder(location, store_format):
        return partial(_read_folder_contents, Folder.at(spark, location))

    def fetch_from_table(files: DataFrame, is_csv: Column) -> DataFrame:
        objects = read_table(spark, data_dir, "stored_objects", location)
        content = col("content")
        start = col("range_start").cast("int")
        range_content = substr(content, start + 1, lit(RANGE_BYTES + LOOKAHEAD_BYTES))
        ranges = _split_text_ranges(
            fetch_contents(files, objects), length(content), is_csv
        )
        return in_pieces(
            ranges.withColumn("content", coalesce(range_content, content)), is_csv
        )

    return fetch_from_table


def _is_folder(location: str | None, store_format: StoreFormat) -> bool:
    if store_format != "parquet" and not (store_format == "files" and location):
        raise ValueError(
            "A store is a 'parquet' table, or 'files' with the folder as location."
        )
    return store_format == "files"


def _read_folder_contents(
    folder: Folder, files: DataFrame, is_csv: Column
) -> DataFrame:
    size, start = col("_size"), col("range_start")
    is_large_csv = is_csv & (size > RANGE_BYTES)
    repartitioned = files.repartition(
        get_shuffle_partitions(files.sparkSession), *files.columns
    )
    existing, _, large_csv_count = checkpoint_with_metrics(
        repartitioned.withColumn("_size", folder.size_of("s3_key")).where(
            size.isNotNull()
        ),
        count_if(is_large_csv),
    )
    span = array(zeroifnull(start), least(start + RANGE_BYTES + LOOKAHEAD_BYTES, size))
    splits = _split_text_ranges(
        existing.where(~is_large_csv), size, is_csv
    ).withColumns({"spans": array(span), "rows_before": lit(0).cast("bigint")})
    if large_csv_count:
        boundaries = _compute_csv_splits(
            folder, existing.where(is_large_csv).groupBy("s3_key").agg(F.max(size))
        )
        csv_splits = join_skewed(existing.where(is_large_csv), boundaries, ["s3_key"])
        splits = splits.unionByName(csv_splits, allowMissingColumns=True)
    return folder.with_content(splits, "s3_key").drop("_size")


def _split_text_ranges(files: DataFrame, size: Column, is_csv: Column) -> DataFrame:
    """Explode large text files into one row per ``range_start``, which is null for other files."""
    starts = sequence(lit(0).cast("bigint"), size - 1, lit(RANGE_BYTES))
    start = explode_outer(when(~is_csv & (size > RANGE_BYTES), starts))
    return files.select(
        "*", start.alias("range_start"), lit(RANGE_BYTES).alias("range_bytes")
    )


def _compute_csv_splits(folder: Folder, sizes: DataFrame) -> DataFrame:
    """Return one row per split for each key and size. Only small range summaries are aggregated."""
    splits_type = to_arrow_type(DataType.fromDDL(csv_ranges.SPLITS_SCHEMA))

    @arrow_udf(csv_ranges.SPLITS_SCHEMA)
    def compute_splits(outlines: pa.Array, sizes: pa.Array) -> pa.Array:
        splits = map(csv_ranges.pieces_of, outlines.to_pylist(), sizes.to_pylist())
        return pa.array(list(splits), splits_type)

    end = least(col("start") + RANGE_BYTES, "size")
    outline = folder.inspect(
        csv_ranges.outline_range, csv_ranges.OUTLINE_SCHEMA, "s3_key", "start", end
    )
    return (
        sizes.toDF("s3_key", "size")
        .withColumn(
            "start", explode(sequence(lit(0), col("size") - 1, lit(RANGE_BYTES)))
        )
        .repartition(get_shuffle_partitions(sizes.sparkSession), "s3_key", "start")
        .withColumn("outline", outline)
        .groupBy("s3_key", "size")
        .agg(sort_array(collect_list(struct("start", "outline"))).alias("ranges"))
        .select("s3_key", inline_outer(compute_splits("ranges.outline", "size")))
    )
