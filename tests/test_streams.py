"""A stream ends with the brute-force result, whatever the batches, their order and the stops."""

import json
import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom.sources import service_tables
from ledgerloom.sources.history import History
from ledgerloom.sources.outputs import OutputFolder
from ledgerloom.streaming import registry, router, texts, workers
from ledgerloom.streaming.feeds import Feed
from tests.expected import files, messages, sales, streams
from tests.expected import registry as expected_registry
from tests.support import (
    assert_job_matches,
    assert_same_rows,
    read_json_lines,
    get_key,
    select_columns,
    collect_rows,
    count_scanned_rows,
    write_rows,
)


def check_router_tables(output, tables):
    wanted = "business_id upload_timestamp s3_key file_size route"
    mailbox = service_tables.work_messages(output)
    sent = mailbox.read().select("company", "event_time", *wanted.split()[2:])
    routed = (
        select_columns(file, wanted)
        for file in messages.route_uploads(tables)
        if file["route"]
    )
    assert_same_rows(sent.toDF(*wanted.split()), routed)
    rejected = output.read("rejected_notifications").drop("message")
    assert_same_rows(rejected, messages.routing_errors(tables))


def check_status_tables(output, tables):
    known = expected_registry.index_registry_by_upload(tables)
    histories = expected_registry.get_status_histories(tables)
    unmatched = [
        update for key in histories.keys() - known.keys() for update in histories[key]
    ]
    assert_same_rows(output.read("unmatched_updates").select(*unmatched[0]), unmatched)


def check_worker_tables(output, tables):
    assert_same_rows(output.read("sales_records"), files.load_sales_files(tables))
    bad_rows = sum(
        bool(row["reason"])
        for file in files.worked_files(tables)
        for row in file["rows"]
    )
    assert output.read("rejected_sales_rows").count() == bad_rows
    bad_messages = sum(
        not delivery["is_valid"] for delivery in messages.deliveries_of(tables)
    )
    assert output.read("rejected_messages").count() == bad_messages


def check_tables_of_all_workers(output, tables):
    check_worker_tables(output, tables)
    ended = {
        get_key(f, messages.UPLOAD_KEY): f
        for f in streams.stream_announced_files(tables)
    }
    for target in ("inventory", "marketing", "documents"):
        stored = sum(
            file["records_stored"]
            for file in ended.values()
            if file["target"] == target
        )
        assert (
            output.read(target.replace("documents", "text_documents")).count()
            == stored
            > 0
        )
    statuses = {
        key: file["status"]
        for key, file in ended.items()
        if file["status"] != "Skipped"
    }
    restated = (
        file
        | {"status": statuses.get(get_key(file, messages.UPLOAD_KEY), file["status"])}
        for file in tables.file_registry
    )
    assert_same_rows(output.read("registry").drop("first_status"), restated)
    profiled = [
        profile["business_id"]
        for profile in read_json_lines(f"{output.path}/noise_profiles")
    ]
    assert all(
        profiled.count(f["business_id"]) == 1
        for f in ended.values()
        if f["text_hashes"]
    )


def check_tables_of_the_whole_service(output, tables):
    ended = {
        get_key(f, messages.UPLOAD_KEY): f
        for f in streams.stream_uploads_end_to_end(tables)
    }
    targets = {"sales": "sales_records", "documents": "text_documents"}
    for target in ("sales", "inventory", "marketing", "documents"):
        stored = sum(
            file["records_stored"]
            for file in ended.values()
            if file["target"] == target
        )
        assert output.read(targets.get(target, target)).count() == stored > 0
    rows = expected_registry.index_registry_by_upload(tables)
    for file in messages.route_uploads(tables):
        key = get_key(file, messages.UPLOAD_KEY)
        rows[key] = file | {"status": ended[key]["registry_status"], "ttl": None}
    registered = (
        select_columns(row, expected_registry.REGISTRY_COLUMNS) for row in rows.values()
    )
    assert_same_rows(output.read("registry"), registered)
    failed = sum(bool(file["error_code"]) for file in ended.values())
    assert output.read("rejected_files").count() == failed
    profiled = [
        profile["business_id"]
        for profile in read_json_lines(f"{output.path}/noise_profiles")
    ]
    with_text = {file["business_id"] for file in ended.values() if file["text_hashes"]}
    assert sorted(profiled) == sorted(with_text)
    check_router_tables(output, tables)


def check_lifecycle_tables(output, tables):
    check_status_tables(output, tables)
    steps = output.read("status_steps").groupBy("from_status", "to_status").count()
    audit = expected_registry.audit_status_transitions(tables)
    counts = {get_key(row, "from_status to_status transitions") for row in audit}
    assert set(steps.collect()) == counts


def check_sales_tables(output, tables):
    written = collect_rows(output.read("sales_records")) + collect_rows(
        output.read("rejected_sales_rows")
    )
    assert sorted(get_key(row, sales.ROW_KEY) for row in written) == sorted(
        get_key(row, sales.ROW_KEY) for row in sales.distinct_rows(tables)
    )


def check_failed_deliveries(output, tables):
    failed = [
        d | {"payload": d["body"]}
        for d in messages.deliveries_of(tables)
        if d["errors"]
    ]
    kept = output.read("failed_deliveries")
    assert_same_rows(
        kept, (select_columns(delivery, " ".join(kept.columns)) for delivery in failed)
    )


STREAMS = {
    router.stream_route_uploads: ("upload_messages", check_router_tables),
    registry.stream_file_status: ("status_updates", check_status_tables),
    workers.stream_worker_queue: ("work_messages", check_worker_tables),
    workers.stream_announced_files: ("work_messages", check_tables_of_all_workers),
    workers.stream_uploads_end_to_end: (
        "upload_messages",
        check_tables_of_the_whole_service,
    ),
    registry.stream_lifecycle_alerts: ("status_updates", check_lifecycle_tables),
    workers.stream_load_sales: ("raw_sales_rows", check_sales_tables),
    workers.stream_dead_letters: ("work_messages", check_failed_deliveries),
    texts.stream_index_notes: ("business_notes", None),
    texts.stream_noise_profiles: ("tagged_chunks", None),
    texts.stream_search_results: ("search_entries", None),
}


@pytest.mark.concurrent
@pytest.mark.parametrize("stream", STREAMS)
def test_replayed_table(spark, sample, stream):
    assert_job_matches(spark, sample, stream, streams)


@pytest.mark.concurrent
@pytest.mark.parametrize("stream", STREAMS)
def test_shuffled_arrival_with_a_restart_and_a_crash(
    spark, odd, tmp_path_factory, dying_machine, stream
):
    table, check_tables = STREAMS[stream]
    folder = tmp_path_factory.mktemp(stream.__name__)
    inbox = folder / "inbox"
    output = OutputFolder(spark, folder / "output")
    inbox.mkdir()
    rows = Random(1).sample(getattr(odd, table), len(getattr(odd, table)))

    def arrive(part):
        write_rows(inbox / f"{part}.parquet", table, rows[part::3])

    def run():
        return stream(
            spark, odd.path, output.path, feed=Feed(str(inbox), files_per_batch=1)
        )

    arrive(0)
    run()
    arrive(1)
    if stream is texts.stream_index_notes:
        # Spark's own sink commits by itself, so the crash is a batch without a record of its end.
        run()
        for record in (folder / "output" / "note_chunks_progress" / "commits").glob(
            "*1*"
        ):
            record.unlink()
    else:
        with dying_machine(output.path, 1), pytest.raises(
            StreamingQueryException, match="is gone"
        ):
            run()
    arrive(2)
    assert_same_rows(run(), getattr(streams, stream.__name__)(odd))
    if check_tables:
        check_tables(output, odd)


def test_a_replay_comes_in_several_batches_and_is_not_repeated(spark, odd, output_dir):
    for _ in range(2):
        rows = workers.stream_dead_letters(spark, odd.path, output_dir)
        batches = [
            name
            for name in os.listdir(f"{output_dir}/progress/commits")
            if name.isdigit()
        ]
        assert len(batches) == 3
        assert_same_rows(rows, streams.stream_dead_letters(odd))


def test_a_stream_on_a_timer_picks_up_json_lines_until_it_is_stopped(
    spark, odd, tmp_path
):
    (tmp_path / "inbox").mkdir()
    feed = Feed(str(tmp_path / "inbox"), "json", interval="1 second")
    draft = tmp_path / "messages.json"
    lines = (json.dumps(row, default=datetime.isoformat) for row in odd.work_messages)
    draft.write_text("\n".join(lines))
    with ThreadPoolExecutor() as pool:
        running = pool.submit(workers.stream_dead_letters, spark, odd.path, feed=feed)
        while not (spark.streams.active or running.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        draft.rename(tmp_path / "inbox" / draft.name)
        while not any(progress.numInputRows for progress in query.recentProgress):
            query.processAllAvailable()
        query.stop()
    assert_same_rows(running.result(), streams.stream_dead_letters(odd))


def test_bad_lines_of_a_feed_are_quarantined_and_stop_nothing(
    spark, odd, tmp_path, output_dir
):
    """The bad lines are made up for the test."""
    good = [json.dumps(row, default=datetime.isoformat) for row in odd.work_messages]
    bad = {
        good[0][:-9]: "not_a_json_object",
        good[1] + " trailing": "not_a_json_object",
        "[1]": "not_a_json_object",
        '{"delivery_id": 1, "queue_name": "q", "received_at": "soon"}': "wrong_type",
        '{"delivery_id": 1}': "missing_fields",
    }
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "lines.json").write_text("\n".join([*bad, "", *good]))
    feed = Feed(str(tmp_path / "inbox"), "json")
    dead = workers.stream_dead_letters(spark, odd.path, output_dir, feed=feed)
    assert_same_rows(dead, streams.stream_dead_letters(odd))
    quarantine = OutputFolder(spark, output_dir).read("unreadable_lines")
    assert dict(quarantine.select("payload", "reason").collect()) == bad


@pytest.mark.parametrize("key", ["md5(string(id))", "timestamp_seconds(id * 3600)"])
def test_a_look_up_reads_no_more_of_a_history_ten_times_as_long(spark, output_dir, key):
    table = OutputFolder(spark, output_dir).table("t", located_by="key")

    def rows(start, end):
        return spark.range(start, end, 1, 1).selectExpr(f"{key} AS key")

    def scanned():
        return count_scanned_rows(
            History(rows(0, 40), None, ["key"]).of(table, like=rows(0, 0))
        )

    table.append(rows(0, 1000))
    at_first = scanned()
    for start in range(1000, 10_000, 1000):
        table.append(rows(start, start + 1000))
    assert 40 <= scanned() <= 2 * at_first


def test_a_redelivery_sends_no_second_work_message(spark, odd, tmp_path, output_dir):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    again = [
        row | {"delivery_id": row["delivery_id"] + 10_000}
        for row in odd.upload_messages
    ]
    write_rows(inbox / "first.parquet", "upload_messages", odd.upload_messages)
    write_rows(inbox / "again.parquet", "upload_messages", again)
    feed = Feed(str(inbox), files_per_batch=1)
    routed = router.stream_route_uploads(spark, odd.path, output_dir, feed=feed)
    lines = spark.read.text(f"{output_dir}/work_messages", recursiveFileLookup=True)
    assert lines.count() == routed.where("route is not null").count()


@pytest.mark.concurrent
@pytest.mark.parametrize("stream", STREAMS)
def test_nothing_has_arrived_yet(spark, odd, tmp_path_factory, stream):
    rows = stream(
        spark, odd.path, feed=Feed(str(tmp_path_factory.mktemp(stream.__name__)))
    )
    without_updates = SimpleNamespace(
        file_registry=odd.file_registry, status_updates=[]
    )
    follows_updates = STREAMS[stream][0] == "status_updates"
    expected = (
        getattr(streams, stream.__name__)(without_updates) if follows_updates else []
    )
    assert_same_rows(rows, expected)
