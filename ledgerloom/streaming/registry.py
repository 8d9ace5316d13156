"""Streaming jobs that process status updates for registered files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, greatest, lit, struct

from ledgerloom.conventions import SNAPSHOT_TIME, UPLOAD_KEY
from ledgerloom.operators import lifecycle
from ledgerloom.operators.lifecycle import ALERT_KEY, STEP_KEY
from ledgerloom.operators.registry import (
    QUEUE_RETENTION_DAYS,
    UPDATE_ORDER,
    get_latest_updates,
)
from ledgerloom.operators.relational import join_skewed
from ledgerloom.session import checkpointed, run_concurrently
from ledgerloom.sources import service_tables
from ledgerloom.sources.filesystem import Location
from ledgerloom.sources.history import History
from ledgerloom.sources.inputs import read_table
from ledgerloom.sources.outputs import OutputFolder
from ledgerloom.streaming.feeds import Feed, run_streams


def stream_file_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = Feed(),
) -> DataFrame:
    """Maintain and return each registered file's status, handling late and duplicate updates.

    Writes ``registry``, ``applied_updates`` and, for unregistered files, ``unmatched_updates``.
    """
    output = OutputFolder(spark, output_dir)
    default_columns = {
        "updated_at": lit(None).cast("timestamp"),
        "update_id": lit(None).cast("bigint"),
        "updates": lit(0).cast("bigint"),
    }
    initial = read_table(spark, data_dir, "file_registry").withColumns(default_columns)
    registry = service_tables.file_registry_table(output, initial)
    applied = output.table("applied_updates", located_by="upload_timestamp")
    unmatched = output.table("unmatched_updates", located_by="upload_timestamp")

    def merge_batch(updates: DataFrame, batch_id: int | None) -> None:
        updates = checkpointed(updates.distinct())
        history = History(updates.select(*UPLOAD_KEY).distinct(), batch_id)
        seen_updates = history.of(applied, like=updates).union(
            history.of(unmatched, like=updates)
        )
        files, new_updates = run_concurrently(
            spark,
            lambda: checkpointed(history.of(registry, like=initial)),
            lambda: checkpointed(updates.join(seen_updates, "update_id", "left_anti")),
        )
        run_concurrently(
            spark,
            lambda: registry.upsert(
                _merge_status_updates(files, new_updates), batch_id
            ),
            lambda: applied.append(
                new_updates.join(files, UPLOAD_KEY, "left_semi"), batch_id
            ),
            lambda: unmatched.append(
                new_updates.join(files, UPLOAD_KEY, "left_anti"), batch_id
            ),
        )

    feed.consume(output, data_dir, "status_updates", merge_batch)
    return registry.read().select(*UPLOAD_KEY, "status", "updated_at", "updates")


def stream_lifecycle_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = Feed(),
    registry: str | None = None,
    idle_days: int = QUEUE_RETENTION_DAYS,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Maintain and return alerts for illegal status transitions and stalled files.

    Timeouts in Spark's state store flag an unfinished file even if it receives no updates. The
    clock advances monotonically with the updates' event times up to ``now``, where a bounded run
    ends; in a long-running stream it is capped only by the current time. A late update is inserted
    in order into the status history, and any alerts it invalidates are retracted. A stalled file's
    alert is also retracted when the file expires.

    Writes ``lifecycle_alerts``, ``status_steps``, ``watched_files`` (a snapshot of the registry
    at first startup) and ``unmatched_updates`` (updates for files outside that snapshot).
    """
    output = OutputFolder(spark, output_dir)
    registered = read_table(spark, data_dir, "file_registry", registry)
    registered = registered.select(*UPLOAD_KEY, "status", "ttl")
    watched = service_tables.per_upload_table(output, "watched_files")
    steps = output.table("status_steps", STEP_KEY, located_by="upload_timestamp")
    alerts = output.table("lifecycle_alerts", ALERT_KEY, located_by="upload_timestamp")
    unmatched = output.table("unmatched_updates", ["update_id"])

    def process_batch(
        updates: DataFrame, files_to_check: DataFrame, batch_id: int | None
    ) -> None:
        history = History(files_to_check, batch_id)
        if history.is_empty and all(
            table.exists() for table in (steps, alerts, unmatched)
        ):
            return
        files = checkpointed(
            history.of(watched, like=registered).join(history.arrived, UPLOAD_KEY)
        )
        initial_steps = lifecycle.build_initial_steps(files)
        prior_steps = checkpointed(
            initial_steps.union(history.of(steps, like=initial_steps))
        )
        matched_updates = join_skewed(updates, files, UPLOAD_KEY, "left_semi")
        unmatched_updates = join_skewed(updates, files, UPLOAD_KEY, "left_anti")
        changed_steps = checkpointed(
            lifecycle.compute_changed_steps(prior_steps, matched_updates)
        )

        def refresh_alerts() -> None:
            latest = files.join(
                lifecycle.get_latest_steps(prior_steps.union(changed_steps)), UPLOAD_KEY
            )
            new_alerts = lifecycle.stall_alerts(latest, idle_days)
            new_alerts = new_alerts.union(lifecycle.illegal_step_alerts(changed_steps))
            stored_alerts = history.of(alerts, like=new_alerts).select(*ALERT_KEY)
            is_outdated = (col("alert") == lifecycle.STALLED) | col(
                "update_id"
            ).isNotNull()
            outdated = stored_alerts.join(changed_steps, STEP_KEY, "left").where(
                is_outdated
            )
            alerts.upsert(new_alerts, batch_id, withdraw=checkpointed(outdated))

        run_concurrently(
            spark,
            refresh_alerts,
            lambda: steps.upsert(changed_steps, batch_id),
            lambda: unmatched.upsert(unmatched_updates.distinct(), batch_id),
        )

    if not watched.exists():
        watched.replace(registered)
    clock_path = f"{output.path}/clock"
    Location(spark, clock_path).create_folder()
    source = feed.open(output, data_dir, "status_updates")
    files_to_check = lifecycle.files_to_review(
        source.rows,
        spark.readStream.schema(registered.schema).parquet(*watched.live_folders()),
        spark.readStream.schema("clock timestamp").parquet(clock_path),
        current_timestamp() if source.interval else lit(now),
        idle_days,
        keys=watched.read().count() // lifecycle.FILES_PER_KEY + 1,
    )
    stream = source.with_signals(files_to_check, process_batch)
    run_streams(stream)
    if not stream.is_endless:
        spark.range(0, 1, 1, 1).select(lit(now).alias("clock")).write.parquet(
            clock_path, "append"
        )
        run_streams(stream)
    return alerts.read()


def _merge_status_updates(files: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the updated files. Stale updates are counted but do not change the status."""
    latest_updates = get_latest_updates(updates).select(
        *UPLOAD_KEY,
        struct(*UPDATE_ORDER, col("new_status").alias("status")).alias("newest"),
        col("updates").alias("added"),
    )
    latest_state = greatest("newest", struct(*UPDATE_ORDER, "status"))
    changes = {name: latest_state[name] for name in (*UPDATE_ORDER, "status")}
    return (
        files.join(latest_updates, UPLOAD_KEY)
        .withColumns({**changes, "updates": col("updates") + col("added")})
        .select(*files.columns)
    )
