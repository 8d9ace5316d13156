"""Validate and convert work messages, the file notifications that the router sends to workers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    lower,
    sha1,
    struct,
    to_json,
    when,
    xxhash64,
)

from ledgerloom.conventions import UPLOAD_KEY
from ledgerloom.functions.columns import prevent_pushdown, get_matching_names
from ledgerloom.functions.json_values import (
    is_json_object,
    json_integer,
    json_scalar,
    json_string,
    parse_json,
)
from ledgerloom.functions.times import JSON_TIME_OPTIONS, parse_iso_timestamp
from ledgerloom.operators.relational import latest_per_key

# Required message fields, mapped to their output columns.
MESSAGE_FIELDS = {
    "company": "business_id",
    "event_time": "upload_timestamp",
    "business_region": "business_region",
    "subscription": "subscription_type",
    "data_type": "data_type",
    "file_format": "file_format",
    "file_size": "file_size",
    "bucket": "bucket_name",
    "s3_key": "s3_key",
    "status": "announced_status",
}
MESSAGE_KEY = ["company", "event_time"]
DELIVERY_ORDER = ["received_at", "delivery_id"]

# Router messages are deduplicated by highest revision. The WITHDRAWN route acts as a tombstone.
REVISION_ORDER = ["revision", "s3_key", "file_size"]
WITHDRAWN = "withdrawn"


def check_work_messages(messages: DataFrame) -> DataFrame:
    """Validate messages, adding ``is_valid``, ``errors`` and the parsed fields.

    ``errors`` holds the sorted names of the invalid fields, or just ``body`` if the body is not a
    JSON object. The parsed fields are null unless the whole message is valid.
    """
    body = col("body")
    message = col("_message")
    fields = col("_fields")
    size = json_integer(message["file_size"])
    values = {name: json_scalar(message[name]) for name in MESSAGE_FIELDS} | {
        "event_time": parse_iso_timestamp(json_string(message["event_time"])),
        "file_size": when(size > 0, size),
    }
    invalid_fields = get_matching_names(
        {name: fields[name].isNull() for name in sorted(MESSAGE_FIELDS)}
    )
    errors = when(is_json_object(body), invalid_fields).otherwise(array(lit("body")))
    is_valid = F.size("errors") == 0
    schema = ", ".join(f"{name} variant" for name in MESSAGE_FIELDS)
    return (
        messages.withColumn("_message", parse_json(body, schema))
        .withColumn(
            "_fields", struct(*(value.alias(name) for name, value in values.items()))
        )
        .withColumn("errors", prevent_pushdown(errors))
        .select(
            *messages.columns,
            is_valid.alias("is_valid"),
            "errors",
            *(
                when(is_valid, fields[name]).alias(column)
                for name, column in MESSAGE_FIELDS.items()
            ),
        )
    )


def get_invalid_messages(checked_messages: DataFrame) -> DataFrame:
    """Return the deliveries that failed validation, with their payload and field errors."""
    return checked_messages.where(~col("is_valid")).select(
        "delivery_id",
        "message_id",
        "queue_name",
        "received_at",
        col("body").alias("payload"),
        "errors",
    )


def get_latest_queued_files(checked_messages: DataFrame) -> DataFrame:
    """Return the latest valid delivery for each upload, with data type and format lowercased."""
    valid_messages = checked_messages.where("is_valid").select(
        *MESSAGE_FIELDS.values(), *DELIVERY_ORDER
    )
    return latest_per_key(
        _lowercase_type_and_format(valid_messages), UPLOAD_KEY, DELIVERY_ORDER
    )


def as_files(work_messages: DataFrame) -> DataFrame:
    """Convert router messages to file records without validating them.

    Extra fields are preserved, and ``written_type`` keeps the data type's casing from the key.
    """
    files = work_messages.withColumnsRenamed(MESSAGE_FIELDS)
    return _lowercase_type_and_format(
        files.withColumn("written_type", col("data_type"))
    )


def as_deliveries(work_messages: DataFrame) -> DataFrame:
    """Convert each message in the router's route folders to a delivery from that route's queue."""
    fields = [name for name in work_messages.columns if name != "route"]
    return work_messages.withColumn(
        "body", to_json(struct(*fields), JSON_TIME_OPTIONS)
    ).select(
        xxhash64("company", "event_time").alias("delivery_id"),
        sha1("body").alias("message_id"),
        col("route").alias("queue_name"),
        col("event_time").alias("received_at"),
        "body",
    )


def _lowercase_type_and_format(files: DataFrame) -> DataFrame:
    return files.withColumns(
        {name: lower(name) for name in ("data_type", "file_format")}
    )
