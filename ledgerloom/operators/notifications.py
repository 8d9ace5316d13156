"""Parse queued JSON storage notifications into one validated record per uploaded object."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    forall,
    isnotnull,
    lit,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from ledgerloom.functions.columns import all_not_null, prevent_pushdown
from ledgerloom.functions.json_values import (
    is_json,
    json_integer,
    json_string,
    parse_json,
)
from ledgerloom.functions.object_keys import parse_key_fields
from ledgerloom.functions.times import parse_iso_timestamp

JSON_DECODE_ERROR = "S3_JSON_DECODE_ERROR"
EVENT_VALIDATION_ERROR = "S3_EVENT_VALIDATION_ERROR"
PATH_FORMAT_ERROR = "S3_PATH_FORMAT_ERROR"

NOTIFICATION_SCHEMA = """
    Records array<struct<
        eventVersion: variant, eventSource: variant, awsRegion: variant, eventTime: variant,
        eventName: variant,
        s3: struct<
            bucket: struct<name: variant, arn: variant>,
            object: struct<
                key: variant, size: variant, eTag: variant, versionId: variant, sequencer: variant
            >>>>"""


def parse_notifications(messages: DataFrame) -> DataFrame:
    """Explode each valid ``body`` into one row per record, with a 1-based ``record_no``.

    An invalid message, including one with only a single invalid record, produces one row with
    ``record_no`` 0 and an ``error_code``. All columns of ``messages`` are preserved.
    """
    body, records = col("body"), col("_records")
    error_code = (
        when(body.isNotNull() & ~is_json(body), JSON_DECODE_ERROR)
        .when((size(records) > 0) & forall(records, isnotnull), None)
        .otherwise(EVENT_VALIDATION_ERROR)
    )
    parsed_records = transform(
        parse_json(body, NOTIFICATION_SCHEMA)["Records"], _flatten_record
    )
    valid_records = when(col("error_code").isNull(), records)
    return (
        messages.withColumn("_records", parsed_records)
        .withColumn("error_code", prevent_pushdown(error_code))
        .select("*", posexplode_outer(valid_records).alias("_place", "_record"))
        .select(
            *messages.columns,
            coalesce(col("_place") + 1, lit(0)).alias("record_no"),
            "_record.*",
            "error_code",
        )
    )


def with_file_metadata(records: DataFrame) -> DataFrame:
    """Add file metadata parsed from each S3 key, or a path format error if the key is too short."""
    path_error = when(col("business_id").isNull(), PATH_FORMAT_ERROR)
    return (
        records.withColumnRenamed("event_time", "upload_timestamp")
        .withColumns(parse_key_fields(col("s3_key")))
        .withColumn("error_code", prevent_pushdown(coalesce("error_code", path_error)))
    )


def _flatten_record(record: Column) -> Column:
    """Extract the fields the service uses, or null if a required field is missing or mistyped."""
    bucket = record["s3"]["bucket"]
    s3_object = record["s3"]["object"]
    output_fields = {
        "event_time": parse_iso_timestamp(json_string(record["eventTime"])),
        "event_name": json_string(record["eventName"]),
        "bucket_name": json_string(bucket["name"]),
        "s3_key": json_string(s3_object["key"]),
        "file_size": json_integer(s3_object["size"]),
    }
    validation_only_fields = [
        record["eventVersion"],
        record["eventSource"],
        record["awsRegion"],
        bucket["arn"],
        s3_object["eTag"],
        s3_object["sequencer"],
    ]
    flattened = struct(
        *(value.alias(name) for name, value in output_fields.items()),
        s3_object["versionId"].cast("string").alias("version_id"),
    )
    return when(
        all_not_null(
            [*output_fields.values(), *map(json_string, validation_only_fields)]
        ),
        flattened,
    )
