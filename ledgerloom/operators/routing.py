"""Routing of notified files by size and data type, and of notifications by region and tier."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    lit,
    lower,
    regexp_extract,
    try_sum,
    when,
)

from ledgerloom.conventions import (
    BATCH_PROCESSING,
    FAILED,
    RECEIVED,
    ROUTED,
    UPLOAD_KEY,
)
from ledgerloom.functions.characters import empty_to_null
from ledgerloom.functions.columns import constant_map
from ledgerloom.operators.notifications import (
    EVENT_VALIDATION_ERROR,
    JSON_DECODE_ERROR,
    PATH_FORMAT_ERROR,
)
from ledgerloom.operators.relational import latest_per_key

SIZE_THRESHOLD = 10 * 1024 * 1024
WORKER_ROUTES = ["sales", "inventory", "marketing"]
BATCH_ROUTE = "batch"
UNRECOGNIZED_TYPE = "UNRECOGNIZED_TYPE"

# The regions and subscription tiers that have an intake queue.
REGIONS = ["guntur", "hyderabad", "vizag"]
TIERS = ["free", "basic", "pro"]
UNASSIGNED = "unassigned"

FILE_COLUMNS = [
    *UPLOAD_KEY,
    "business_region",
    "subscription_type",
    "data_type",
    "file_name",
    "file_format",
    "file_size",
    "bucket_name",
    "s3_key",
]
ARRIVAL_ORDER = ["received_at", "delivery_id", "record_no"]

# Operator-facing names of the two steps that can fail.
_PARSE_STEP = "route_file"
_DISPATCH_STEP = "_route_to_worker_queue"

_ERROR_MESSAGES = {
    JSON_DECODE_ERROR: "The message body is not JSON",
    EVENT_VALIDATION_ERROR: "The message body is not a complete storage notification",
    PATH_FORMAT_ERROR: "The key is not region/tier/business/data_type/file_name",
    UNRECOGNIZED_TYPE: "No worker handles the data type in this key",
}


def get_latest_notifications(records: DataFrame) -> DataFrame:
    """Return the latest valid notification per upload, with a ``notifications`` count."""
    valid_df = records.where(col("error_code").isNull()).select(
        *FILE_COLUMNS, *ARRIVAL_ORDER
    )
    return latest_per_key(valid_df, UPLOAD_KEY, ARRIVAL_ORDER, notifications=count("*"))


def with_route(files: DataFrame, size_threshold: int = SIZE_THRESHOLD) -> DataFrame:
    """Add ``status`` and ``route``, routing large files to batch and the rest by data type."""
    route = _route(size_threshold)
    return files.withColumns({"status": routed_status(route), "route": route})


def routed_status(route: Column) -> Column:
    """Return a file's status after routing."""
    status = when(route == BATCH_ROUTE, BATCH_PROCESSING).when(route.isNull(), FAILED)
    return status.otherwise(ROUTED)


def get_routing_failures(
    records: DataFrame, size_threshold: int = SIZE_THRESHOLD
) -> DataFrame:
    """Return error records, with payloads, for malformed messages or keys and unroutable files."""
    routing_error = when(_route(size_threshold).isNull(), UNRECOGNIZED_TYPE)
    error_code = col("error_code")
    context = when(error_code == UNRECOGNIZED_TYPE, _DISPATCH_STEP).otherwise(
        _PARSE_STEP
    )
    return (
        records.withColumn("error_code", coalesce(error_code, routing_error))
        .where(error_code.isNotNull())
        .select(
            "delivery_id",
            "record_no",
            lit("Error").alias("status"),
            context.alias("context"),
            "error_code",
            "s3_key",
            col("body").alias("payload"),
            concat_ws(": ", constant_map(_ERROR_MESSAGES)[error_code], "s3_key").alias(
                "message"
            ),
        )
    )


def as_work_messages(routed_df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Build the worker message for each file, including its ``route`` (null if unroutable)."""
    return routed_df.select(
        col("business_id").alias("company"),
        col("upload_timestamp").alias("event_time"),
        "data_type",
        "business_region",
        col("subscription_type").alias("subscription"),
        "file_name",
        "file_size",
        "file_format",
        "s3_key",
        col("bucket_name").alias("bucket"),
        lit(RECEIVED).alias("status"),
        "route",
        *extra_columns,
    )


def assign_intake_queues(
    records: DataFrame, regions: Sequence[str] = REGIONS, tiers: Sequence[str] = TIERS
) -> DataFrame:
    """Keep object-created events and derive ``region``, ``tier`` and ``queue_name`` from keys."""
    key_pattern = r"\A({})/({})/".format(
        *("|".join(map(re.escape, n)) for n in (regions, tiers))
    )
    queue_name = concat("region", lit("-"), "tier", lit("-file-processing-queue"))
    return (
        records.where(col("event_name").startswith("ObjectCreated:"))
        .withColumn("region", empty_to_null(regexp_extract("s3_key", key_pattern, 1)))
        .withColumn("tier", empty_to_null(regexp_extract("s3_key", key_pattern, 2)))
        .withColumn("queue_name", coalesce(queue_name, lit(UNASSIGNED)))
    )


def summarize_queue_loads(assigned_df: DataFrame) -> DataFrame:
    """Return the record count, distinct object count and total bytes per intake queue."""
    return assigned_df.groupBy("queue_name").agg(
        count("*").alias("records"),
        count_distinct("bucket_name", "s3_key").alias("objects"),
        try_sum("file_size").alias("total_bytes"),
    )


def _route(size_threshold: int) -> Column:
    data_type = lower("data_type")
    return when(col("file_size") > size_threshold, BATCH_ROUTE).when(
        data_type.isin(WORKER_ROUTES), data_type
    )
