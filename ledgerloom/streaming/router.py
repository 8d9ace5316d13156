"""Streaming jobs that convert storage notifications into work messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    timestamp_millis,
    unix_micros,
    when,
    zeroifnull,
)

from ledgerloom.conventions import UPLOAD_KEY
from ledgerloom.functions.times import add_days
from ledgerloom.operators import routing
from ledgerloom.operators.notifications import parse_notifications, with_file_metadata
from ledgerloom.operators.registry import QUEUE_RETENTION_DAYS
from ledgerloom.operators.relational import (
    latest_per_key_in_batches,
    checkpoint_with_metrics,
)
from ledgerloom.session import cached, run_concurrently
from ledgerloom.sources import service_tables
from ledgerloom.sources.history import read_before_batch, merge_latest_records
from ledgerloom.sources.outputs import OutputFolder, OutputTable
from ledgerloom.streaming.feeds import FeedSource, Feed, Stream, run_streams


def stream_route_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = Feed(),
    size_threshold: int = routing.SIZE_THRESHOLD,
) -> DataFrame:
    """Route uploads as their notifications arrive, and return the registry.

    Redeliveries are counted but do not produce duplicate work messages. Writes ``registry``,
    ``work_messages`` (partitioned by route) and ``rejected_notifications``.
    """
    output = OutputFolder(spark, output_dir)
    registry = service_tables.per_upload_table(output, "registry")
    notifications = feed.open(
        output, data_dir, "upload_messages", ["message_attributes"]
    )
    run_streams(build_router_stream(notifications, registry, size_threshold))
    return registry.read().select(
        *UPLOAD_KEY, "s3_key", "file_size", "status", "route", "notifications"
    )


def build_router_stream(
    notifications: FeedSource,
    state_table: OutputTable,
    size_threshold: int,
    tells_all: bool = False,
) -> Stream:
    """Build a stream that upserts each file's latest notification into ``state_table``.

    A work message is sent whenever that notification changes. If ``tells_all`` is set, files that
    never had a route also produce a message, marked as withdrawn.
    """
    output = notifications.output

    def route_batch(messages: DataFrame, batch_id: int | None) -> None:
        with cached(with_file_metadata(parse_notifications(messages))) as records:
            files, _ = merge_latest_records(
                state_table,
                batch_id,
                routing.get_latest_notifications(records),
                routing.ARRIVAL_ORDER,
                routing.FILE_COLUMNS,
                notifications=F.sum("notifications"),
            )
            routed = routing.with_route(files, size_threshold)
            change = col("change")
            should_publish = col("route").isNotNull() | tells_all
            outgoing = routed.where(
                (change == "corrected") | (change == "new") & should_publish
            )
            outgoing = routing.as_work_messages(outgoing)
            failures = routing.get_routing_failures(records, size_threshold)
            run_concurrently(
                output.spark,
                lambda: state_table.upsert(routed.drop("change"), batch_id),
                lambda: service_tables.rejected_notifications(output).upsert(
                    failures, batch_id
                ),
                lambda: service_tables.work_messages(output).post(outgoing, batch_id),
            )

    return notifications.into(route_batch)


def stream_admit_notifications(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = Feed(),
    horizon_days: int = QUEUE_RETENTION_DAYS,
    size_threshold: int = routing.SIZE_THRESHOLD,
) -> DataFrame:
    """Deduplicate and route messages within the queue's retention; return each delivery's verdict.

    The watermark trails the latest delivery by ``horizon_days``. Message ids are evicted from
    Spark's state store once the watermark passes them by another ``horizon_days``, so the data read
    per batch does not grow with history. The verdict is ``passed``, ``repeat`` (a duplicate of a
    passed delivery) or ``late`` (too late to deduplicate). Deliveries without a message id always
    pass.

    Writes ``verdicts``, ``late_deliveries`` (with payloads), ``rejected_notifications`` and
    ``work_messages`` (one message per routed record, with the delivery id as its revision).
    """
    output = OutputFolder(spark, output_dir)
    verdicts = output.table("verdicts")
    high_water_table = output.table("newest_delivery")
    received_at = col("received_at")
    has_passed = col("verdict") == "passed"

    def process_batch(
        deliveries: DataFrame, deduplicated: DataFrame, batch_id: int | None
    ) -> None:
        event_times = deliveries.select(unix_micros(received_at).alias("micros"))
        prior_rows = read_before_batch(
            high_water_table, batch_id, like=event_times
        ).collect()
        high_water_mark = lit(prior_rows[0].micros if prior_rows else None).cast(
            "bigint"
        )
        verdict = (
            when(col("message_id").isNull() | col("is_first"), "passed")
            .when(
                unix_micros(add_days(received_at, horizon_days)) <= high_water_mark,
                "late",
            )
            .otherwise("repeat")
        )
        deduplicated = deduplicated.select("delivery_id", lit(True).alias("is_first"))
        classified = deliveries.join(deduplicated, "delivery_id", "left").withColumn(
            "verdict", verdict
        )
        classified, _, max_micros = checkpoint_with_metrics(
            classified.drop("is_first"),
            greatest(F.max(unix_micros(received_at)), high_water_mark),
        )
        high_water_df = spark.range(0, 1, 1, 1).select(
            lit(max_micros).cast("bigint").alias("micros")
        )
        late = classified.where(col("verdict") == "late").drop("verdict")
        passed = classified.where(has_passed).drop("message_attributes")
        with cached(with_file_metadata(parse_notifications(passed))) as records:
            routed = routing.with_route(
                records.where(col("error_code").isNull()), size_threshold
            )
            routed = routed.where(col("route").isNotNull())
            messages = routing.as_work_messages(
                routed, col("delivery_id").alias("revision")
            )
            failures = routing.get_routing_failures(records, size_threshold)
            summary = classified.join(
                routed.groupBy("delivery_id").count(), "delivery_id", "left"
            )
            file_count = zeroifnull("count").cast("int").alias("files_routed")
            summary = summary.select(
                "delivery_id", "message_id", "received_at", "verdict", file_count
            )
            run_concurrently(
                spark,
                lambda: service_tables.work_messages(output).post(messages, batch_id),
                lambda: service_tables.rejected_notifications(output).upsert(
                    failures, batch_id
                ),
                lambda: output.table("late_deliveries").append(late, batch_id),
                lambda: verdicts.append(summary, batch_id),
                lambda: high_water_table.replace(high_water_df, batch_id),
            )

    source = feed.open(output, data_dir, "upload_messages", replay_order="delivery_id")
    run_streams(
        source.with_signals(
            deduplicate_deliveries(source.rows, horizon_days), process_batch
        )
    )
    return verdicts.read()


def deduplicate_deliveries(deliveries: DataFrame, horizon_days: int) -> DataFrame:
    """Deduplicate deliveries by message id within the watermark, dropping late rows and null ids.

    Each task emits only its latest delivery per id, which is late only if all the others are.
    """
    # The watermark starts at the epoch, so clamp earlier times or even a first delivery is late.
    received_at = greatest("received_at", timestamp_millis(lit(1))).alias("received_at")
    keyed_deliveries = deliveries.select(
        "message_id", "delivery_id", received_at
    ).dropna()
    return (
        latest_per_key_in_batches(
            keyed_deliveries, ["message_id"], ["received_at", "delivery_id"]
        )
        .withWatermark("received_at", f"{horizon_days} days")
        .dropDuplicatesWithinWatermark(["message_id"])
    )
