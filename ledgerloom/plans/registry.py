"""File registry maintenance, access paths, and processing status reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerloom.conventions import RECEIVED, SNAPSHOT_TIME, UPLOAD_KEY
from ledgerloom.functions.columns import safe_folder_name
from ledgerloom.operators import layout, registry
from ledgerloom.operators.notifications import parse_notifications, with_file_metadata
from ledgerloom.operators.relational import join_skewed
from ledgerloom.operators.routing import get_latest_notifications
from ledgerloom.operators.work_messages import check_work_messages
from ledgerloom.session import checkpointed, run_concurrently
from ledgerloom.sources import service_tables
from ledgerloom.sources.inputs import read_repartitioned, read_table
from ledgerloom.sources.outputs import OutputFolder


def upsert_file_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the notified files into the ``registry`` table as received (last write wins).

    Returns the merged registry with each row's change type relative to the input registry.
    """
    known_files = _read_registry(spark, data_dir)
    messages = read_repartitioned(spark, data_dir, "upload_messages")
    records = with_file_metadata(parse_notifications(messages))
    received = get_latest_notifications(records).withColumn("status", lit(RECEIVED))
    table, incoming = run_concurrently(
        spark,
        lambda: service_tables.file_registry_table(
            OutputFolder(spark, output_dir), known_files
        ),
        lambda: checkpointed(registry.as_registry_rows(received)),
    )
    return registry.with_change_kind(
        table.upsert(incoming).read(), known_files, incoming
    )


def apply_status_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the latest status update to each registered file and return the outcome per key.

    Writes ``updated_registry`` and, for files that are not registered, ``unmatched_updates``.
    """
    output = OutputFolder(spark, output_dir)
    known_files = _read_registry(spark, data_dir)
    updates = _read_updates(spark, data_dir)
    applied = checkpointed(registry.apply_updates(known_files, updates))
    registered = applied.where(col("outcome") != "not_found").select(
        *known_files.columns
    )
    unmatched = join_skewed(updates, known_files, UPLOAD_KEY, "left_anti").distinct()
    run_concurrently(
        spark,
        lambda: output.table("updated_registry").replace(registered),
        lambda: output.table("unmatched_updates").replace(unmatched),
    )
    return applied.select(
        *UPLOAD_KEY, "old_status", "requested_status", "status", "updates", "outcome"
    )


def audit_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count file status transitions, flagging those the lifecycle does not allow."""
    return registry.count_transitions(
        _read_registry(spark, data_dir), _read_updates(spark, data_dir)
    )


def files_by_region_tier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Number the files within each region and tier in upload order, for pagination.

    Writes ``files_by_region_tier``, with one partition per pair; see ``read_region_tier``.
    """
    numbered = registry.number_by_region_tier(_read_registry(spark, data_dir))
    with_partition_key = numbered.withColumn(
        "folder", safe_folder_name(col("region_tier"))
    )
    output = OutputFolder(spark, output_dir)
    written = output.publish(
        "files_by_region_tier", with_partition_key, partition_by=["folder"]
    )
    return written.drop("folder")


def read_region_tier(
    spark: SparkSession, output_dir: str, region: str, tier: str
) -> DataFrame:
    """Read one region and tier from ``files_by_region_tier``, scanning only its partition."""
    files = OutputFolder(spark, output_dir).read("files_by_region_tier")
    return files.where(col("folder") == safe_folder_name(lit(f"{region}/{tier}"))).drop(
        "folder"
    )


def files_by_business_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize files by business and file type, including the latest file in each group.

    Writes the registry as ``files_by_business_type``; see ``read_business_files``.
    """
    known_files = _read_registry(spark, data_dir)
    typed_files = registry.with_file_type(known_files)
    output = OutputFolder(spark, output_dir)
    output.table("files_by_business_type", partition_by=[layout.BUCKET_COLUMN]).replace(
        layout.partition_by_bucket(
            typed_files, "business_id", "file_type", "upload_timestamp"
        )
    )
    return registry.summarize_files_by_type(known_files)


def read_business_files(
    spark: SparkSession, output_dir: str, business_id: str, file_type: str
) -> DataFrame:
    """Read a business's files of one type from its bucket of ``files_by_business_type``."""
    files = OutputFolder(spark, output_dir).read("files_by_business_type")
    return layout.look_up(files, "business_id", business_id).where(
        col("file_type") == file_type
    )


def expire_registry_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Write the rows whose TTL has not expired to ``live_registry`` and return them."""
    output = OutputFolder(spark, output_dir)
    unexpired = output.publish(
        "live_registry", registry.filter_unexpired(_read_registry(spark, data_dir), now)
    )
    seconds_left = registry.seconds_to_live(now).alias("seconds_left")
    return unexpired.select(*UPLOAD_KEY, "s3_key", "status", seconds_left)


def find_stalled_files(
    spark: SparkSession, data_dir: str, *, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Find files stuck in a non-terminal status for longer than the queue's retention period."""
    valid_messages = check_work_messages(
        read_repartitioned(spark, data_dir, "work_messages")
    ).where("is_valid")
    return registry.stalled_files(
        _read_registry(spark, data_dir),
        _read_updates(spark, data_dir),
        valid_messages,
        now,
    )


def approx_processing_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the time from upload to completion, per tier and data type."""
    return registry.estimate_processing_latency(
        _read_registry(spark, data_dir), _read_updates(spark, data_dir)
    )


def _read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "file_registry")


def _read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "status_updates")
