from datetime import timedelta

from tests.expected import annotation, files, messages, registry, sales, search
from tests.expected.messages import UPLOAD_KEY
from tests.expected.text import cleaned
from tests.support import group_rows, get_key, select_columns


def stream_route_uploads(tables):
    records_by_upload = group_rows(
        messages.get_records_with_valid_keys(tables), UPLOAD_KEY
    )
    for file in messages.route_uploads(tables):
        count = {"notifications": len(records_by_upload[get_key(file, UPLOAD_KEY)])}
        yield select_columns(
            file, f"{UPLOAD_KEY} s3_key file_size status route"
        ) | count


def stream_file_status(tables):
    histories = registry.get_status_histories(tables)
    for key, file in registry.index_registry_by_upload(tables).items():
        *_, latest_update = {
            "new_status": file["status"],
            "updated_at": None,
        }, *histories[key]
        state = dict(
            status=latest_update["new_status"], updated_at=latest_update["updated_at"]
        )
        yield select_columns(file, UPLOAD_KEY) | state | {
            "updates": len(histories[key])
        }


def stream_worker_queue(tables):
    for file in files.worked_files(tables):
        if get_key(file, "data_type file_format") == ("sales", "csv"):
            result = file | {"status": file["ending"]}
            yield select_columns(
                result, f"{UPLOAD_KEY} status error_code rows_read rows_stored"
            )


def get_load_outcome(tables, file):
    target, stored_count = None, 0
    hashes = [chunk["text_hash"] for chunk in files.build_subword_chunks(tables, file)]
    if "text" in file:
        target, stored_count = "documents", len(hashes)
    elif not file["error_code"] and file["data_type"] in (
        "sales",
        "inventory",
        "marketing",
    ):
        target, stored_count = get_key(file, "data_type rows_stored")
    return {
        "status": file["ending"],
        "error_code": file["error_code"],
        "target": target,
        "records_stored": stored_count,
        "text_hashes": hashes,
    }


def stream_announced_files(tables):
    for file in files.worked_files(tables):
        yield select_columns(
            file, f"{UPLOAD_KEY} data_type file_format"
        ) | get_load_outcome(tables, file)


def stream_uploads_end_to_end(tables):
    for file in messages.route_uploads(tables):
        if file["data_type"].lower() not in ("sales", "inventory", "marketing"):
            result = {"ending": "Failed", "error_code": "UNRECOGNIZED_TYPE"}
        elif file["file_size"] <= 0:
            result = {"ending": "Failed", "error_code": "INVALID_MESSAGE"}
        else:
            result = files.process_file(tables, file)
        registry_status = (
            file["status"] if result["ending"] == "Skipped" else result["ending"]
        )
        outcome = get_load_outcome(tables, result) | {
            "registry_status": registry_status
        }
        yield select_columns(file, f"{UPLOAD_KEY} s3_key route") | outcome


def stream_lifecycle_alerts(tables):
    def build_alert(file, *values):
        columns = "alert step_no from_status to_status alert_at".split()
        return select_columns(file, UPLOAD_KEY) | dict(zip(columns, values))

    histories = registry.get_status_histories(tables)
    audit = registry.audit_status_transitions(tables)
    allowed_transitions = {
        get_key(row, "from_status to_status") for row in audit if row["allowed"]
    }
    for key, file in registry.index_registry_by_upload(tables).items():
        status = file["status"]
        for step_no, update in enumerate(histories[key], 1):
            transition = (status, update["new_status"])
            status = update["new_status"]
            if transition not in allowed_transitions:
                yield build_alert(
                    file, "illegal_step", step_no, *transition, update["updated_at"]
                )
    for file in registry.stalled(tables):
        update_count = len(histories[get_key(file, UPLOAD_KEY)])
        stalled_at = file["last_activity"] + timedelta(4)
        yield build_alert(
            file, "stalled", update_count, file["status"], None, stalled_at
        )


def stream_load_sales(tables):
    for rows in group_rows(sales.distinct_rows(tables), UPLOAD_KEY).values():
        total = sum((row["total_sales"] for row in sales.get_valid_rows(rows)), 0.0)
        summary = rows[0] | sales.outcome(rows) | {"total_sales": total}
        yield select_columns(
            summary,
            f"{UPLOAD_KEY} rows_stored rows_skipped rows_failed total_sales status",
        )


def stream_dead_letters(tables):
    failures = [row for row in messages.deliveries_of(tables) if row["errors"]]
    for history, _ in messages.build_failure_histories(
        failures, "queue_name message_id"
    ):
        yield history | {"expires_at": history["dead_at"] + timedelta(days=14)}


def stream_index_notes(tables):
    for note in tables.business_notes:
        tokens = cleaned(note["text"] or "")[0].split()
        for batch_id, window in enumerate(annotation.sliding_windows(tokens), 1):
            sentences = annotation.split_into_sentences(" ".join(window))
            yield {
                "doc_id": note["doc_id"],
                "batch_id": batch_id,
                **select_columns(
                    note, "business_id business_region subscription_type data_type"
                ),
                "sentence_count": len(sentences),
                "text_hash": annotation.digest(" ".join(sentences)),
            }


def stream_noise_profiles(tables):
    for (business_id,), chunks in group_rows(
        tables.tagged_chunks, "business_id"
    ).items():
        (latest_timestamp,), latest_chunks = max(
            group_rows(chunks, "upload_timestamp").items()
        )
        words = annotation.noise_words(latest_chunks)
        yield dict(
            business_id=business_id,
            last_updated=latest_timestamp,
            chunks=len(latest_chunks),
            noise_words=words,
        )


def stream_search_results(tables):
    return search.find_nearest_neighbors(tables, scoped=True)
