"""Track each file's status transitions as numbered steps, with timers that trigger a review.

A late update can land anywhere in an unbounded history, so steps are stored in a table. The state
store holds only four numbers per file, and only while the file can still time out.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    pmod,
    struct,
    timestamp_micros,
    timestamp_millis,
    timestamp_seconds,
    unix_micros,
    unix_millis,
    when,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState

from ledgerloom.conventions import UPLOAD_KEY
from ledgerloom.functions.times import add_days
from ledgerloom.operators.registry import (
    STATUS_TRANSITIONS,
    UPDATE_ORDER,
    is_allowed_transition,
    filter_unexpired,
)
from ledgerloom.operators.relational import (
    join_skewed,
    latest_per_key_in_batches,
    latest_per_key,
    with_row_numbers,
)

ILLEGAL_STEP, STALLED = "illegal_step", "stalled"
STEP_KEY = [*UPLOAD_KEY, "step_no"]
ALERT_KEY = [*UPLOAD_KEY, "alert", "step_no"]

# Python call overhead is far higher per state key than per file, so files share state keys.
FILES_PER_KEY = 128

# Timers are in epoch milliseconds. This sentinel is later than the year 9999.
_MAX_TIMESTAMP = 2**48
_MIN_LONG = -(2**63)
_FILE_KEY = ["business_id", "uploaded"]
_TIMER_COLUMNS = ["issued", "update_id", "idle_at", "expires_at"]
_STATE_SCHEMA = """
    business_id array<string>, uploaded array<long>, issued array<long>, update_id array<long>,
    idle_at array<long>, expires_at array<long>"""
_DUE_FILES_SCHEMA = "business_id string, uploaded long, clock long"


def build_initial_steps(files: DataFrame) -> DataFrame:
    """Build step 0 from each registered file's status, leaving the update columns null."""
    return files.select(
        *UPLOAD_KEY,
        lit(0).alias("step_no"),
        lit(None).cast("timestamp").alias("updated_at"),
        lit(None).cast("bigint").alias("update_id"),
        lit(None).cast("string").alias("from_status"),
        col("status").alias("to_status"),
    )


def compute_changed_steps(steps: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the steps that are new or renumbered after merging ``updates`` into the history.

    ``steps`` holds the existing history, from step 0, of the files in ``updates``. Steps before a
    file's earliest update are unchanged, so in-order updates renumber nothing.
    """
    sort_key = struct(*UPDATE_ORDER)
    update_columns = [*UPLOAD_KEY, *UPDATE_ORDER, "to_status"]
    earliest = updates.groupBy(*UPLOAD_KEY).agg(F.min(sort_key).alias("earliest"))
    steps = join_skewed(steps, earliest, UPLOAD_KEY)
    is_unchanged = sort_key < col("earliest")
    last_unchanged = get_latest_steps(
        steps.where(is_unchanged).select(*STEP_KEY, "to_status")
    )
    new_steps = updates.withColumnRenamed("new_status", "to_status").select(
        *update_columns
    )
    affected_steps = (
        steps.where(~is_unchanged).select(*update_columns).union(new_steps).distinct()
    )
    numbered = join_skewed(
        with_row_numbers(affected_steps, UPLOAD_KEY, UPDATE_ORDER, "later_by"),
        last_unchanged.drop("to_status"),
        UPLOAD_KEY,
    ).withColumn("step_no", (col("step_no") + col("later_by")).cast("int"))
    previous_steps = (
        numbered.select(*last_unchanged.columns)
        .union(last_unchanged)
        .toDF(*STEP_KEY, "from_status")
    )
    return numbered.join(
        previous_steps.withColumn("step_no", col("step_no") + 1), STEP_KEY
    ).select(*STEP_KEY, *UPDATE_ORDER, "from_status", "to_status")


def get_latest_steps(steps: DataFrame) -> DataFrame:
    return latest_per_key(steps, UPLOAD_KEY, ["step_no"])


def illegal_step_alerts(steps: DataFrame) -> DataFrame:
    return _build_alerts(
        steps.where(~is_allowed_transition()), ILLEGAL_STEP, col("updated_at")
    )


def stall_alerts(files: DataFrame, idle_days: int) -> DataFrame:
    """Return alerts for files idle too long, given their latest step, ``ttl`` and ``clock``."""
    idle_at = add_days(coalesce("updated_at", "upload_timestamp"), idle_days)
    active_files = filter_unexpired(files, col("clock")).where(
        col("to_status").isin(*STATUS_TRANSITIONS)
    )
    stalled = active_files.where(idle_at < col("clock")).withColumns(
        {"from_status": col("to_status"), "to_status": lit(None).cast("string")}
    )
    return _build_alerts(stalled, STALLED, idle_at)


def files_to_review(
    updates: DataFrame,
    files: DataFrame,
    ticks: DataFrame,
    now: Column,
    idle_days: int,
    keys: int,
) -> DataFrame:
    """Combine three streams and emit updated, idle or expired files with the current ``clock``.

    ``clock`` is the watermark. It advances with update times, in whole milliseconds and capped at
    ``now``, and with ``ticks``. Late updates are never dropped. ``keys`` is the number of state
    keys that files are hashed into, and must not change when the stream resumes.
    """

    def build_event_columns(
        status: str, active_at: str, order: list, expiry: Column, event_time: Column
    ) -> list:
        idle_at = unix_millis(add_days(col(active_at), idle_days))
        idle_at = when(col(status).isin(*STATUS_TRANSITIONS), idle_at).otherwise(
            _MAX_TIMESTAMP
        )
        return [
            "business_id",
            unix_micros("upload_timestamp"),
            *order,
            idle_at,
            expiry,
            event_time,
        ]

    min_long = lit(_MIN_LONG)
    max_timestamp = lit(_MAX_TIMESTAMP)
    epoch = timestamp_millis(lit(0))
    expiry = greatest(least("ttl", max_timestamp), lit(0)) * 1000 - 1
    update_order = [unix_micros("updated_at"), "update_id"]
    event_time = least("updated_at", now)
    events = (
        updates.select(
            *build_event_columns(
                "new_status", "updated_at", update_order, max_timestamp, event_time
            )
        )
        .union(
            files.select(
                *build_event_columns(
                    "status", "upload_timestamp", [min_long, min_long], expiry, epoch
                )
            )
        )
        .union(
            ticks.select(
                lit(""),
                min_long,
                min_long,
                min_long,
                max_timestamp,
                max_timestamp,
                "clock",
            )
        )
        .toDF(*_FILE_KEY, *_TIMER_COLUMNS, "clock")
    )
    is_update = (col("issued") > min_long).alias("is_update")
    deduplicated = latest_per_key_in_batches(
        events.select("*", is_update), [*_FILE_KEY, "is_update"], _TIMER_COLUMNS
    )
    watermarked = deduplicated.withWatermark("clock", "0 seconds")
    # Spark has already read the event times, so overwrite them to keep it from dropping late rows.
    future_event_time = timestamp_seconds(lit(2**33)).alias(
        "clock", metadata=watermarked.schema["clock"].metadata
    )
    return (
        watermarked.select(*_FILE_KEY, *_TIMER_COLUMNS, future_event_time)
        .withColumn("state_key", pmod(xxhash64(*_FILE_KEY), keys))
        .groupBy("state_key")
        .applyInPandasWithState(
            _update_timers,
            _DUE_FILES_SCHEMA,
            _STATE_SCHEMA,
            "append",
            "EventTimeTimeout",
        )
        .select("business_id", timestamp_micros("uploaded"), timestamp_millis("clock"))
        .toDF(*UPLOAD_KEY, "clock")
    )


def _update_timers(
    _: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update each file's idle and expiry timers and emit the files due for review.

    The idle timer follows the latest update, and a file is evicted once no timer is pending. The
    state key times out at the earliest timer among its files. A late update for an evicted file
    may set a spurious timer, which only costs an extra review.
    """
    file_states = {row[:2]: row[2:] for row in zip(*state.get)} if state.exists else {}
    due_files = set()
    pending_files = []
    watermark_ms = state.getCurrentWatermarkMs()
    for frame in frames:
        for row in zip(
            *(frame[name].tolist() for name in (*_FILE_KEY, *_TIMER_COLUMNS))
        ):
            file_key, event = row[:2], row[2:]
            previous = file_states.get(file_key, event)
            file_states[file_key] = *max(previous, event)[:-1], min(
                previous[-1], event[-1]
            )
            if event[0] > _MIN_LONG:
                due_files.add(file_key)
    for file_key, (issued, update_id, *timers) in file_states.items():
        pending_timers = [
            timer if timer >= watermark_ms else _MAX_TIMESTAMP for timer in timers
        ]
        if pending_timers != timers:
            due_files.add(file_key)
        if min(pending_timers) < _MAX_TIMESTAMP:
            pending_files.append((*file_key, issued, update_id, *pending_timers))
    if pending_files:
        state.update(tuple(map(list, zip(*pending_files))))
        state.setTimeoutTimestamp(max(min(min(row[-2:]) for row in pending_files), 1))
    elif state.exists:
        state.remove()
    if due_files:
        yield pd.DataFrame(list(due_files), columns=_FILE_KEY).assign(
            clock=watermark_ms
        )


def _build_alerts(steps: DataFrame, alert_type: str, alert_at: Column) -> DataFrame:
    alerts = steps.withColumns({"alert": lit(alert_type), "alert_at": alert_at})
    return alerts.select(*ALERT_KEY, "from_status", "to_status", "alert_at")
