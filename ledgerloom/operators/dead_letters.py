"""Dead-letter detection and retention for messages that fail repeatedly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ledgerloom.functions.times import add_days
from ledgerloom.operators.relational import top_per_group

MAX_ATTEMPTS = 2

# Dead-letter retention period in days, by queue type.
RETENTION_DAYS = {"upload": 7, "work": 14}


def dead_letters(
    failures: DataFrame,
    queue_col: str,
    retention_days: Column | int,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Return one row per queue and message with at least ``max_attempts`` failures.

    ``failures`` has one row per failed delivery; rows without a message ID cannot be correlated
    and are ignored. ``delivery_id`` and ``dead_at`` come from the failure that reached
    ``max_attempts``, and ``expires_at`` is ``retention_days`` after ``dead_at``.
    """
    message_key = [queue_col, "message_id"]
    failures = failures.where(col("message_id").isNotNull()).select(
        *message_key, "received_at", "delivery_id"
    )
    ranked_failures = top_per_group(
        failures, message_key, ["received_at", "delivery_id"], max_attempts, "attempt"
    )
    totals = failures.groupBy(*message_key).agg(
        count("*").alias("failures"), F.min("received_at").alias("first_failed_at")
    )
    return totals.join(
        ranked_failures.where(col("attempt") == max_attempts), message_key
    ).select(
        *message_key,
        "failures",
        "first_failed_at",
        col("received_at").alias("dead_at"),
        add_days(col("received_at"), retention_days).alias("expires_at"),
        "delivery_id",
    )
