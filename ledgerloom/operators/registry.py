"""Operations on the file registry (one row per upload) and its status transitions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    lit,
    lower,
    max_by,
    percentile_approx,
    unix_seconds,
    when,
)

from ledgerloom.conventions import (
    BATCH_PROCESSING,
    FAILED,
    PARTIALLY_PROCESSED,
    PROCESSED,
    RECEIVED,
    ROUTED,
    UPLOAD_KEY,
)
from ledgerloom.functions.columns import constant_map, null_to_empty_array
from ledgerloom.functions.times import add_days, seconds_between
from ledgerloom.operators.relational import (
    join_skewed,
    latest_per_key,
    with_lag,
    with_row_numbers,
)

REGISTRY_COLUMNS = [
    *UPLOAD_KEY,
    "data_type",
    "business_region",
    "subscription_type",
    "file_name",
    "file_size",
    "file_format",
    "s3_key",
    "bucket_name",
    "status",
    "ttl",
]

# Maps each non-terminal status to its allowed next statuses.
STATUS_TRANSITIONS = {
    RECEIVED: [ROUTED, BATCH_PROCESSING, FAILED],
    ROUTED: [PROCESSED, PARTIALLY_PROCESSED, FAILED],
    BATCH_PROCESSING: [PROCESSED, PARTIALLY_PROCESSED, FAILED],
}
UPDATE_ORDER = ["updated_at", "update_id"]
QUEUE_RETENTION_DAYS = 4
LATENCY_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}


def as_registry_rows(files: DataFrame) -> DataFrame:
    """Convert file notification records that have a ``status`` to registry rows with no TTL."""
    return files.withColumn("ttl", lit(None).cast("bigint")).select(*REGISTRY_COLUMNS)


def with_change_kind(
    merged: DataFrame, existing: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Mark each row of a merged registry as ``inserted``, ``replaced`` or ``kept``."""
    existing_keys = existing.select(*UPLOAD_KEY, lit("replaced").alias("change_kind"))
    changes = (
        incoming.select(*UPLOAD_KEY)
        .join(existing_keys, UPLOAD_KEY, "left")
        .fillna({"change_kind": "inserted"})
    )
    return merged.join(changes, UPLOAD_KEY, "left").fillna({"change_kind": "kept"})


def get_status_updated_rows(registry: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return the registry rows matching ``statuses`` with their new ``status``. Inserts no rows."""
    updated_rows = registry.drop("status").join(
        statuses.select(*UPLOAD_KEY, "status"), UPLOAD_KEY
    )
    return updated_rows.select(*registry.columns)


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return each upload's latest update and ``updates`` count. The input must be deduplicated."""
    return latest_per_key(updates, UPLOAD_KEY, UPDATE_ORDER, updates=count("*"))


def apply_updates(registry: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per upload in either table, with its updated ``status`` and an ``outcome``.

    Updates never register a new file: the registry columns are null for ``not_found`` rows.
    """
    latest_updates = get_latest_updates(updates.distinct()).select(
        *UPLOAD_KEY, col("new_status").alias("requested_status"), "updates"
    )
    is_registered = col("status").isNotNull()
    outcome = when(~is_registered, "not_found").when(
        col("updates").isNull(), "untouched"
    )
    return registry.join(latest_updates, UPLOAD_KEY, "full").withColumns(
        {
            "old_status": col("status"),
            "status": when(is_registered, coalesce("requested_status", "status")),
            "updates": coalesce("updates", lit(0)),
            "outcome": outcome.otherwise("applied"),
        }
    )


def count_transitions(registry: DataFrame, updates: DataFrame) -> DataFrame:
    """Count each status transition and flag whether the lifecycle allows it."""
    history = updates.withColumnRenamed("new_status", "to_status").distinct()
    transition_counts = (
        with_lag(history, UPLOAD_KEY, UPDATE_ORDER, "to_status", "from_status")
        .groupBy(*UPLOAD_KEY, "from_status", "to_status")
        .count()
    )
    return (
        join_skewed(
            transition_counts, registry.select(*UPLOAD_KEY, "status"), UPLOAD_KEY
        )
        .groupBy(coalesce("from_status", "status").alias("from_status"), "to_status")
        .agg(
            F.sum("count").alias("transitions"),
            count_distinct(*UPLOAD_KEY).alias("files"),
        )
        .withColumn("allowed", is_allowed_transition())
    )


def is_allowed_transition() -> Column:
    """Check whether the lifecycle allows the transition from ``from_status`` to ``to_status``."""
    allowed_statuses = null_to_empty_array(
        constant_map(STATUS_TRANSITIONS, "array<string>")[col("from_status")]
    )
    return array_contains(allowed_statuses, col("to_status"))


def number_by_region_tier(registry: DataFrame) -> DataFrame:
    """Assign each file a gapless ``seq_no`` within its ``region_tier``, in upload order."""
    files = registry.select(
        concat_ws("/", "business_region", "subscription_type").alias("region_tier"),
        *UPLOAD_KEY,
        "s3_key",
        "status",
    )
    return with_row_numbers(
        files, ["region_tier"], ["upload_timestamp", "business_id"], "seq_no"
    ).select("region_tier", "seq_no", *UPLOAD_KEY, "s3_key", "status")


def with_file_type(registry: DataFrame) -> DataFrame:
    return registry.withColumn("file_type", lower("file_format"))


def summarize_files_by_type(registry: DataFrame) -> DataFrame:
    """Summarize file count, size, upload time range and latest file per business and file type."""
    return (
        with_file_type(registry)
        .groupBy("business_id", "file_type")
        .agg(
            count("*").alias("files"),
            F.sum("file_size").alias("total_bytes"),
            F.min("upload_timestamp").alias("first_upload"),
            F.max("upload_timestamp").alias("last_upload"),
            max_by("s3_key", "upload_timestamp").alias("latest_key"),
            max_by("status", "upload_timestamp").alias("latest_status"),
        )
    )


def seconds_to_live(now: datetime) -> Column:
    """Return the seconds from ``now`` until a row's ``ttl``, or null if it never expires."""
    return col("ttl") - unix_seconds(lit(now))


def filter_unexpired(registry: DataFrame, now: datetime | Column) -> DataFrame:
    return registry.where(col("ttl").isNull() | (col("ttl") > unix_seconds(lit(now))))


def stalled_files(
    registry: DataFrame,
    updates: DataFrame,
    work_messages: DataFrame,
    now: datetime,
    idle_days: int = QUEUE_RETENTION_DAYS,
) -> DataFrame:
    """Return unexpired files that have been idle in a non-terminal status for over ``idle_days``.

    ``work_messages`` holds the upload key of each valid work message and may contain duplicates.
    """
    queued_uploads = work_messages.select(
        *UPLOAD_KEY, lit(True).alias("has_work_message")
    ).distinct()
    return (
        filter_unexpired(registry, now)
        .join(latest_per_key(updates, UPLOAD_KEY, UPDATE_ORDER), UPLOAD_KEY, "left")
        .select(
            *UPLOAD_KEY,
            "s3_key",
            coalesce("new_status", "status").alias("status"),
            coalesce("updated_at", "upload_timestamp").alias("last_activity"),
        )
        .where(col("status").isin(*STATUS_TRANSITIONS))
        .where(add_days(col("last_activity"), idle_days) < lit(now))
        .join(queued_uploads, UPLOAD_KEY, "left")
        .fillna({"has_work_message": False})
    )


def estimate_processing_latency(
    registry: DataFrame, updates: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate percentiles of the seconds from upload to first completion, per tier and data type.

    The rank error of each percentile is at most ``files / accuracy``.
    """
    completions = (
        updates.where(col("new_status").isin(PROCESSED, PARTIALLY_PROCESSED))
        .groupBy(*UPLOAD_KEY)
        .agg(F.min("updated_at").alias("completed_at"))
    )
    latency = seconds_between(col("upload_timestamp"), col("completed_at"))
    quantiles = percentile_approx(latency, list(LATENCY_QUANTILES.values()), accuracy)
    return (
        registry.join(completions, UPLOAD_KEY)
        .groupBy("subscription_type", lower("data_type").alias("data_type"))
        .agg(
            count("*").alias("files"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(LATENCY_QUANTILES)
            ),
        )
    )
