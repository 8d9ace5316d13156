from datetime import timedelta

from ledgerloom.conventions import SNAPSHOT_TIME
from tests.expected.messages import UPLOAD_KEY, deliveries_of, route_uploads
from tests.support import group_rows, get_key, select_columns

NOW = int(SNAPSHOT_TIME.timestamp())
REGISTRY_COLUMNS = (
    f"{UPLOAD_KEY} data_type business_region subscription_type file_name file_size file_format s3_key "
    "bucket_name status ttl"
)


def index_registry_by_upload(tables):
    return {get_key(file, UPLOAD_KEY): file for file in tables.file_registry}


def get_status_histories(tables):
    unique_updates = {
        update["update_id"]: update for update in tables.status_updates
    }.values()
    return group_rows(
        sorted(
            unique_updates, key=lambda update: get_key(update, "updated_at update_id")
        ),
        UPLOAD_KEY,
    )


def upsert_file_registry(tables):
    rows = {
        key: file | {"change_kind": "kept"}
        for key, file in index_registry_by_upload(tables).items()
    }
    for file in route_uploads(tables):
        kind = "replaced" if get_key(file, UPLOAD_KEY) in rows else "inserted"
        rows[get_key(file, UPLOAD_KEY)] = file | {
            "status": "Received",
            "ttl": None,
            "change_kind": kind,
        }
    return [
        select_columns(row, f"{REGISTRY_COLUMNS} change_kind") for row in rows.values()
    ]


def apply_status_updates(tables):
    files = index_registry_by_upload(tables)
    updates = get_status_histories(tables)
    for key in files.keys() | updates.keys():
        old_status = files[key]["status"] if key in files else None
        requested_status = updates[key][-1]["new_status"] if updates[key] else None
        outcome = (
            "not_found"
            if old_status is None
            else "applied" if updates[key] else "untouched"
        )
        yield dict(zip(UPLOAD_KEY.split(), key)) | {
            "old_status": old_status,
            "requested_status": requested_status,
            "status": requested_status if outcome == "applied" else old_status,
            "updates": len(updates[key]),
            "outcome": outcome,
        }


def audit_status_transitions(tables):
    updates = get_status_histories(tables)
    transitions = []
    for key, file in index_registry_by_upload(tables).items():
        statuses = [file["status"], *(update["new_status"] for update in updates[key])]
        transitions += [
            {"file": key, "old": old, "new": new}
            for old, new in zip(statuses, statuses[1:])
        ]
    for (old, new), group in group_rows(transitions, "old new").items():
        is_routing = old == "Received" and new in (
            "Routed",
            "BatchProcessing",
            "Failed",
        )
        is_terminal = new in ("Processed", "Partially Processed", "Failed")
        yield {
            "from_status": old,
            "to_status": new,
            "transitions": len(group),
            "files": len(group_rows(group, "file")),
            "allowed": is_routing
            or (old in ("Routed", "BatchProcessing") and is_terminal),
        }


def files_by_region_tier(tables):
    sorted_files = sorted(
        tables.file_registry, key=lambda f: get_key(f, "upload_timestamp business_id")
    )
    keyed_files = (
        f | {"pair": f"{f['business_region']}/{f['subscription_type']}"}
        for f in sorted_files
    )
    for (region_tier,), files in group_rows(keyed_files, "pair").items():
        for seq_no, file in enumerate(files, 1):
            yield {"region_tier": region_tier, "seq_no": seq_no} | select_columns(
                file, f"{UPLOAD_KEY} s3_key status"
            )


def files_by_business_type(tables):
    sorted_files = sorted(
        tables.file_registry, key=lambda file: file["upload_timestamp"]
    )
    keyed_files = (
        file | {"file_type": file["file_format"].lower()} for file in sorted_files
    )
    for files in group_rows(keyed_files, "business_id file_type").values():
        yield select_columns(files[0], "business_id file_type") | {
            "files": len(files),
            "total_bytes": sum(file["file_size"] for file in files),
            "first_upload": files[0]["upload_timestamp"],
            "last_upload": files[-1]["upload_timestamp"],
            "latest_key": files[-1]["s3_key"],
            "latest_status": files[-1]["status"],
        }


def expire_registry_rows(tables):
    for file in tables.file_registry:
        seconds_left = None if file["ttl"] is None else file["ttl"] - NOW
        if seconds_left is None or seconds_left > 0:
            yield select_columns(file, f"{UPLOAD_KEY} s3_key status") | {
                "seconds_left": seconds_left
            }


def stalled(tables):
    updates = get_status_histories(tables)
    for file in expire_registry_rows(tables):
        key = get_key(file, UPLOAD_KEY)
        status, last_activity = get_key(file, "status upload_timestamp")
        if updates[key]:
            status, last_activity = get_key(updates[key][-1], "new_status updated_at")
        is_pending = status in ("Received", "Routed", "BatchProcessing")
        if is_pending and SNAPSHOT_TIME - last_activity > timedelta(days=4):
            yield select_columns(file, f"{UPLOAD_KEY} s3_key") | dict(
                status=status, last_activity=last_activity
            )


def find_stalled_files(tables):
    deliveries_by_upload = group_rows(deliveries_of(tables), UPLOAD_KEY)
    for file in stalled(tables):
        yield file | {
            "has_work_message": get_key(file, UPLOAD_KEY) in deliveries_by_upload
        }


def compute_latencies(tables):
    updates, rows = get_status_histories(tables), []
    for key, file in index_registry_by_upload(tables).items():
        completions = [
            u
            for u in updates[key]
            if u["new_status"] in ("Processed", "Partially Processed")
        ]
        if completions:
            seconds = (
                completions[0]["updated_at"] - file["upload_timestamp"]
            ).total_seconds()
            rows.append(
                file | {"data_type": file["data_type"].lower(), "seconds": seconds}
            )
    groups = group_rows(rows, "subscription_type data_type")
    return {key: [row["seconds"] for row in group] for key, group in groups.items()}
