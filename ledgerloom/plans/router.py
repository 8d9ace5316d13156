"""Router jobs that turn storage notifications into registry rows and work messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerloom.conventions import UPLOAD_KEY
from ledgerloom.functions.object_keys import KEY_PARTS
from ledgerloom.operators import routing
from ledgerloom.operators.layout import cluster_by_partition
from ledgerloom.operators.notifications import parse_notifications, with_file_metadata
from ledgerloom.operators.registry import as_registry_rows
from ledgerloom.operators.work_messages import MESSAGE_KEY
from ledgerloom.session import cached, checkpointed, run_concurrently
from ledgerloom.sources import service_tables
from ledgerloom.sources.inputs import (
    QueueFormat,
    read_queue,
    read_repartitioned,
    read_table,
)
from ledgerloom.sources.outputs import OutputFolder

_RECORD_COLUMNS = [
    "event_time",
    "event_name",
    "bucket_name",
    "s3_key",
    "file_size",
    "version_id",
]


def route_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    queue: str | None = None,
    queue_format: QueueFormat = "parquet",
    registry: str | None = None,
    size_threshold: int = routing.SIZE_THRESHOLD,
) -> DataFrame:
    """Register and route every notified file, and return each one's ``status`` and ``route``.

    Files above ``size_threshold`` go to the batch tier and the rest to the worker for their data
    type. Writes ``registry``, ``rejected_notifications``, and ``work_messages`` (JSON Lines,
    partitioned by route). A rerun adds no duplicate messages.
    """
    messages = read_queue(spark, data_dir, "upload_messages", queue, queue_format)
    known_files = read_table(spark, data_dir, "file_registry", registry)
    return run_router(
        OutputFolder(spark, output_dir), messages, known_files, size_threshold
    )


def run_router(
    output: OutputFolder,
    messages: DataFrame,
    known_files: DataFrame,
    size_threshold: int,
) -> DataFrame:
    """Run the router on DataFrames, seeding the registry from ``known_files`` if it is missing.

    A file whose work message is unchanged keeps the status set by its worker. All other files are
    registered before their messages are sent.
    """
    work_queue = service_tables.work_messages(output)

    def route_files() -> tuple[DataFrame, DataFrame]:
        with cached(with_file_metadata(parse_notifications(messages))) as records:
            files = routing.get_latest_notifications(records).select(
                *routing.FILE_COLUMNS
            )
            failures = routing.get_routing_failures(records, size_threshold)
            routed, _ = run_concurrently(
                output.spark,
                lambda: checkpointed(routing.with_route(files, size_threshold)),
                lambda: service_tables.rejected_notifications(output).upsert(failures),
            )
        return routed, work_queue.news(routing.as_work_messages(routed))

    (routed, new_messages), registry = run_concurrently(
        output.spark,
        route_files,
        lambda: service_tables.file_registry_table(output, known_files),
    )
    changed = routed
    if work_queue.exists():
        new_messages = checkpointed(new_messages)
        keys = new_messages.select(*MESSAGE_KEY, lit(True)).toDF(*UPLOAD_KEY, "is_news")
        changed = routed.join(keys, UPLOAD_KEY, "left").where(
            "is_news OR route IS NULL"
        )
    registry.upsert(as_registry_rows(changed))
    work_queue.send(new_messages)
    return routed


def parse_upload_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten notifications into one row per record; an invalid message yields one error row."""
    return _read_notification_records(spark, data_dir).select(
        "delivery_id", "record_no", *_RECORD_COLUMNS, "error_code"
    )


def extract_file_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive region, tier, business, data type, file name and format from each record's key."""
    return with_file_metadata(
        _read_notification_records(spark, data_dir).where(col("error_code").isNull())
    ).select(
        "delivery_id",
        "record_no",
        "s3_key",
        "upload_timestamp",
        *KEY_PARTS,
        "file_format",
        "error_code",
    )


def routing_errors(
    spark: SparkSession, data_dir: str, *, size_threshold: int = routing.SIZE_THRESHOLD
) -> DataFrame:
    """List every routing failure with its payload, for operators to inspect and replay."""
    return routing.get_routing_failures(
        with_file_metadata(_read_notification_records(spark, data_dir)), size_threshold
    )


def split_region_tier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fan out object-created records by region and tier, and return the load on each queue.

    Writes ``intake_queues``, partitioned by region and tier, and ``unassigned_records``.
    """
    output = OutputFolder(spark, output_dir)
    records = _read_notification_records(spark, data_dir).select(
        "delivery_id", "record_no", *_RECORD_COLUMNS
    )
    has_queue = col("queue_name") != routing.UNASSIGNED
    with cached(
        cluster_by_partition(routing.assign_intake_queues(records), "queue_name")
    ) as assigned:
        queued = output.publish(
            "intake_queues", assigned.where(has_queue), partition_by=["region", "tier"]
        )
        unassigned = output.publish("unassigned_records", assigned.where(~has_queue))
    return routing.summarize_queue_loads(queued.unionByName(unassigned))


def _read_notification_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_notifications(read_repartitioned(spark, data_dir, "upload_messages"))
