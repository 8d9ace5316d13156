import json
import posixpath
import re
from datetime import datetime, timedelta, timezone
from functools import cache

from ledgerloom.conventions import SNAPSHOT_TIME
from tests.support import group_rows, get_key, select_columns, get_latest_by_key

UPLOAD_KEY = "business_id upload_timestamp"
S3_KEY_FIELDS = "business_region subscription_type business_id data_type file_name"
RECORD_COLUMNS = "event_time event_name bucket_name s3_key file_size version_id"
INVALID_JSON = object()


def parse_json_body(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return (
            None if body is None else json.loads(body, parse_constant=reject_constant)
        )
    except ValueError:
        return INVALID_JSON


def get_nested_field(document, path):
    for name in path.split("."):
        document = document.get(name) if isinstance(document, dict) else None
    return document


def parse_integer(value):
    is_integer = type(value) in (int, str) and re.fullmatch("[+-]?[0-9]+", str(value))
    return int(value) if is_integer and -(2**63) <= int(value) < 2**63 else None


def parse_timestamp(value):
    try:
        parsed = datetime.fromisoformat(value)
    except (TypeError, ValueError):
        return None
    tz_aware = parsed.replace(tzinfo=parsed.tzinfo or timezone.utc)
    return tz_aware.astimezone(timezone.utc) if ":" in value else None


def parse_s3_key(key):
    parts = key.split("/")
    if len(parts) < 5:
        return dict.fromkeys(f"{S3_KEY_FIELDS} file_format".split())
    extension = posixpath.splitext(parts[4])[1]
    return dict(zip(S3_KEY_FIELDS.split(), parts)) | {
        "file_format": extension[1:].lower()
    }


def flatten_record(record):
    string_paths = (
        "eventName s3.bucket.name s3.object.key eventVersion eventSource awsRegion s3.bucket.arn "
        "s3.object.eTag s3.object.sequencer"
    )
    values = [get_nested_field(record, path) for path in string_paths.split()]
    event_time = parse_timestamp(get_nested_field(record, "eventTime"))
    size = parse_integer(get_nested_field(record, "s3.object.size"))
    if (
        event_time is None
        or size is None
        or not all(isinstance(value, str) for value in values)
    ):
        return None
    return dict(
        zip(
            RECORD_COLUMNS.split(),
            (
                event_time,
                *values[:3],
                size,
                get_nested_field(record, "s3.object.versionId"),
            ),
        )
    )


@cache
def records_of(tables):
    rows = []
    for message in tables.upload_messages:
        document = parse_json_body(message["body"])
        raw_records = get_nested_field(document, "Records")
        records = (
            [flatten_record(record) for record in raw_records]
            if isinstance(raw_records, list)
            else []
        )
        if records and all(records):
            for record_no, record in enumerate(records, 1):
                metadata = parse_s3_key(record["s3_key"]) | {
                    "upload_timestamp": record["event_time"]
                }
                rows.append(
                    message
                    | record
                    | metadata
                    | {"record_no": record_no, "error_code": None}
                )
        else:
            code = (
                "S3_JSON_DECODE_ERROR"
                if document is INVALID_JSON
                else "S3_EVENT_VALIDATION_ERROR"
            )
            rows.append(
                message
                | dict.fromkeys(RECORD_COLUMNS.split())
                | {"record_no": 0, "error_code": code}
            )
    return rows


def get_records_with_valid_keys(tables):
    return [
        record for record in records_of(tables) if record.get("business_id") is not None
    ]


def decide_route(record):
    if record["file_size"] > 10485760:
        return {"status": "BatchProcessing", "route": "batch"}
    if record["data_type"].lower() in ("sales", "inventory", "marketing"):
        return {"status": "Routed", "route": record["data_type"].lower()}
    return {"status": "Failed", "route": None}


def parse_upload_events(tables):
    return [
        select_columns(row, f"delivery_id record_no {RECORD_COLUMNS} error_code")
        for row in records_of(tables)
    ]


def extract_file_metadata(tables):
    for row in records_of(tables):
        if row["record_no"]:
            code = "S3_PATH_FORMAT_ERROR" if row["business_id"] is None else None
            columns = f"delivery_id record_no s3_key upload_timestamp {S3_KEY_FIELDS} file_format"
            yield select_columns(row, columns) | {"error_code": code}


def route_uploads(tables):
    columns = (
        f"{UPLOAD_KEY} business_region subscription_type data_type file_name file_format file_size "
        "bucket_name s3_key"
    )
    latest = get_latest_by_key(
        get_records_with_valid_keys(tables),
        UPLOAD_KEY,
        "received_at delivery_id record_no",
    )
    return [
        select_columns(record, columns) | decide_route(record)
        for record in latest.values()
    ]


def routing_errors(tables):
    for row in records_of(tables):
        code, context = row["error_code"], "route_file"
        if not code and row["business_id"] is None:
            code = "S3_PATH_FORMAT_ERROR"
        elif not code and not decide_route(row)["route"]:
            code = "UNRECOGNIZED_TYPE"
            context = "_route_to_worker_queue"
        if code:
            yield select_columns(row, "delivery_id record_no") | dict(
                status="Error",
                context=context,
                error_code=code,
                s3_key=row["s3_key"],
                payload=row["body"],
            )


def split_region_tier(tables):
    def get_queue_name(key):
        match = re.match("(guntur|hyderabad|vizag)/(free|basic|pro)/", key)
        return f"{match[1]}-{match[2]}-file-processing-queue" if match else "unassigned"

    created_events = (
        row | {"queue": get_queue_name(row["s3_key"])}
        for row in records_of(tables)
        if (row["event_name"] or "").startswith("ObjectCreated:")
    )
    for (queue,), rows in group_rows(created_events, "queue").items():
        yield {
            "queue_name": queue,
            "records": len(rows),
            "objects": len(group_rows(rows, "bucket_name s3_key")),
            "total_bytes": sum(row["file_size"] for row in rows),
        }


@cache
def deliveries_of(tables):
    field_to_column = {
        "company": "business_id",
        "bucket": "bucket_name",
        "subscription": "subscription_type",
        **{
            name: name
            for name in "s3_key business_region data_type file_format status".split()
        },
    }
    rows = []
    for message in tables.work_messages:
        body = parse_json_body(message["body"])
        values = {name: get_nested_field(body, name) for name in field_to_column}
        event_time = parse_timestamp(get_nested_field(body, "event_time"))
        size = parse_integer(get_nested_field(body, "file_size"))
        errors = [
            name
            for name in field_to_column
            if not isinstance(values[name], (str, int, float))
        ]
        errors += ["event_time"] * (event_time is None) + ["file_size"] * (
            (size or 0) <= 0
        )
        fields = {
            field_to_column[name]: v if isinstance(v, str) else json.dumps(v)
            for name, v in values.items()
        }
        fields |= {"upload_timestamp": event_time, "file_size": size}
        validation = {
            "is_valid": not errors,
            "errors": sorted(errors) if type(body) is dict else ["body"],
        }
        rows.append(
            message | validation | (dict.fromkeys(fields) if errors else fields)
        )
    return rows


def validate_work_messages(tables):
    columns = f"delivery_id is_valid errors {UPLOAD_KEY} s3_key file_size"
    return [select_columns(row, columns) for row in deliveries_of(tables)]


def build_failure_histories(failures, key_columns):
    for key, group in group_rows(failures, key_columns).items():
        if None not in key and len(group) > 1:
            first, second, *_ = sorted(
                group, key=lambda row: get_key(row, "received_at delivery_id")
            )
            timestamps = {
                "first_failed_at": first["received_at"],
                "dead_at": second["received_at"],
            }
            yield select_columns(first, key_columns) | {
                "failures": len(group)
            } | timestamps, second["body"]


def dead_letter_messages(tables):
    queues = [
        ("upload", 7, [row for row in records_of(tables) if row["error_code"]]),
        ("work", 14, [row for row in deliveries_of(tables) if row["errors"]]),
    ]
    for kind, retention_days, failures in queues:
        for history, payload in build_failure_histories(failures, "message_id"):
            retained = history["dead_at"] + timedelta(retention_days) > SNAPSHOT_TIME
            yield {
                "queue_kind": kind,
                **history,
                "payload": payload,
                "retained": retained,
            }
