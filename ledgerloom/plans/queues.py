"""Reports on the queues: invalid messages, dead letters, and attributes fit for a log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerloom.conventions import SNAPSHOT_TIME, UPLOAD_KEY
from ledgerloom.functions.columns import constant_map
from ledgerloom.operators.dead_letters import RETENTION_DAYS, dead_letters
from ledgerloom.operators.notifications import parse_notifications
from ledgerloom.operators.privacy import redact_attributes
from ledgerloom.operators.relational import union_all
from ledgerloom.operators.work_messages import check_work_messages
from ledgerloom.session import checkpointed
from ledgerloom.sources.inputs import read_repartitioned
from ledgerloom.sources.outputs import OutputFolder


def validate_work_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each work message against its schema, and name every field that is wrong."""
    return check_work_messages(
        read_repartitioned(spark, data_dir, "work_messages")
    ).select("delivery_id", "is_valid", "errors", *UPLOAD_KEY, "s3_key", "file_size")


def dead_letter_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Collect the messages of both queues that failed twice, and tell which are still retained.

    Writes the retained ones to ``dead_letters``.
    """
    uploads = parse_notifications(
        read_repartitioned(spark, data_dir, "upload_messages")
    )
    work = check_work_messages(read_repartitioned(spark, data_dir, "work_messages"))
    failures = {
        "upload": uploads.where(col("error_code").isNotNull()),
        "work": work.where(~col("is_valid")),
    }
    failed = checkpointed(
        union_all(
            rows.select(
                lit(kind).alias("queue_kind"),
                "message_id",
                "received_at",
                "delivery_id",
                "body",
            )
            for kind, rows in failures.items()
        )
    )
    retention = constant_map(RETENTION_DAYS, "int")[col("queue_kind")]
    dead = checkpointed(
        dead_letters(failed, "queue_kind", retention)
        .join(
            failed.select("queue_kind", "delivery_id", "body"),
            ["queue_kind", "delivery_id"],
        )
        .select(
            "queue_kind",
            "message_id",
            "failures",
            "first_failed_at",
            "dead_at",
            col("body").alias("payload"),
            (col("expires_at") > lit(now)).alias("retained"),
        )
    )
    OutputFolder(spark, output_dir).table("dead_letters").replace(
        dead.where("retained")
    )
    return dead


def redact_message_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact each upload message's attributes by name and by content, so they can be logged."""
    return redact_attributes(read_repartitioned(spark, data_dir, "upload_messages"))
