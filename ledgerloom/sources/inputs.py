"""Readers for the service's inputs: Parquet tables, queues and search documents."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Literal
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from ledgerloom.conventions import ROW_KEY
from ledgerloom.operators.routing import WORKER_ROUTES
from ledgerloom.operators.work_messages import as_deliveries
from ledgerloom.sources.envelopes import read_envelopes
from ledgerloom.sources.filesystem import Location
from ledgerloom.sources.mailbox import WorkQueue
from ledgerloom.sources.outputs import OutputTable
from ledgerloom.sources.schemas import TABLE_SCHEMAS

QueueFormat = Literal["parquet", "envelopes", "routed"]

MIN_SPLIT_BYTES = 4 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, location: str | None = None
) -> DataFrame:
    """Read an input table from ``location`` if given, or from its default path in ``data_dir``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        location or table_path(data_dir, name)
    )


def read_repartitioned(
    spark: SparkSession, data_dir: str, name: str, location: str | None = None
) -> DataFrame:
    """Read an input table, repartitioning it if needed to parallelize expensive per-row work."""
    df = read_table(spark, data_dir, name, location)
    return repartition_if_small(
        df, ROW_KEY if "row_no" in df.columns else df.columns[:1]
    )


def repartition_if_small(df: DataFrame, row_key: Sequence[str]) -> DataFrame:
    """Repartition a Parquet table by ``row_key`` if its scan has too few tasks to use most cores."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    if (
        len(files) >= cores
        or sum(_estimate_scan_tasks(spark, file) for file in files) >= 0.75 * cores
    ):
        return df
    return df.repartition(cores, *row_key)


def read_queue(
    spark: SparkSession,
    data_dir: str,
    name: str,
    location: str | None = None,
    queue_format: QueueFormat = "parquet",
) -> DataFrame:
    """Read queue deliveries from a table, a folder of JSON envelopes, or the router's output."""
    if queue_format == "parquet":
        return read_repartitioned(spark, data_dir, name, location).drop(
            "message_attributes"
        )
    if queue_format == "envelopes" and location:
        return read_envelopes(spark, location).withColumn("queue_name", lit(name))
    if queue_format == "routed" and location:
        messages_df = WorkQueue(spark, location).read()
        return as_deliveries(messages_df.where(col("route").isin(WORKER_ROUTES)))
    raise ValueError(
        "A queue is a 'parquet' table, or 'envelopes' or 'routed' with a location."
    )


def read_entries(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Read search documents from a job's output at ``location``, or else from ``search_entries``."""
    if location and OutputTable(spark, location).exists():
        columns = StructType.fromDDL(TABLE_SCHEMAS["search_entries"]).names
        return OutputTable.open(spark, location).read().select(*columns)
    return read_repartitioned(spark, data_dir, "search_entries", location)


def _estimate_scan_tasks(spark: SparkSession, file: str) -> int:
    """Estimate a Parquet file's scan tasks, limited by its row groups and the minimum split size."""
    location = Location(spark, unquote(file))
    return min(location.row_groups(), math.ceil(location.size() / MIN_SPLIT_BYTES))
