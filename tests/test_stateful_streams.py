"""Test streams that keep alert timers and message IDs in Spark's state store, on synthetic rows."""

import os
from datetime import datetime, timedelta, timezone
from itertools import accumulate, count, pairwise

import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom.sources.outputs import OutputFolder
from ledgerloom.streaming.feeds import Feed
from ledgerloom.streaming.registry import stream_lifecycle_alerts
from ledgerloom.streaming.router import stream_admit_notifications
from tests.expected import messages
from tests.support import (
    Tables,
    group_rows,
    make_timestamp,
    read_json_lines,
    get_key,
    collect_rows,
    write_rows,
)

HORIZON = timedelta(days=4)


def read_state_store(spark, output_dir):
    return spark.read.format("statestore").load(f"{output_dir}/progress")


def test_alerts_are_raised_and_cleared_by_time_and_late_updates(
    spark, odd, tmp_path, output_dir
):
    expiries = {
        "quiet": None,
        "busy": None,
        "expiring": int(make_timestamp(20).timestamp()),
    }
    registry_rows = [
        odd.file_registry[0]
        | {
            "business_id": business_id,
            "upload_timestamp": make_timestamp(),
            "status": "Received",
            "ttl": ttl,
        }
        for business_id, ttl in expiries.items()
    ]
    tables = Tables.write(tmp_path / "input", file_registry=registry_rows)
    update_ids = count(1)
    (tmp_path / "inbox").mkdir()

    def run_and_collect_alerts(current_day, *updates):
        for business_id, status, day in updates:
            row = {
                "update_id": next(update_ids),
                "new_status": status,
                "updated_at": make_timestamp(day),
            }
            row |= {"business_id": business_id, "upload_timestamp": make_timestamp()}
            write_rows(
                tmp_path / "inbox" / f"{row['update_id']}.parquet",
                "status_updates",
                [row],
            )
        options = {
            "feed": Feed(str(tmp_path / "inbox")),
            "now": make_timestamp(current_day),
        }
        alerts = collect_rows(
            stream_lifecycle_alerts(spark, tables.path, output_dir, **options)
        )
        return {
            get_key(alert, "business_id alert step_no from_status") for alert in alerts
        }

    illegal_step_alert = ("busy", "illegal_step", 1, "Received")
    assert run_and_collect_alerts(4, ("busy", "Processed", 2)) == {illegal_step_alert}
    ((pending_ids,),) = (
        read_state_store(spark, output_dir)
        .select("value.groupState.business_id")
        .collect()
    )
    assert sorted(pending_ids) == ["expiring", "quiet"]
    stalled_alerts = {
        (business_id, "stalled", 0, "Received") for business_id in ("quiet", "expiring")
    }
    assert run_and_collect_alerts(5) == {illegal_step_alert, *stalled_alerts}
    late_updates = [("busy", "Routed", 1), ("quiet", "Routed", 0.5)]
    assert run_and_collect_alerts(20, *late_updates) == {
        ("quiet", "stalled", 1, "Routed")
    }
    assert read_state_store(spark, output_dir).isEmpty()


def assert_valid_verdicts(output, tables, verdicts):
    deliveries = sorted(tables.upload_messages, key=lambda row: row["delivery_id"])
    verdicts, key_columns = (
        collect_rows(verdicts.orderBy("delivery_id")),
        "delivery_id message_id received_at",
    )
    assert [get_key(row, key_columns) for row in verdicts] == [
        get_key(row, key_columns) for row in deliveries
    ]
    passed_by_id = group_rows(
        (row for row in verdicts if row["verdict"] == "passed"), "message_id"
    )
    for (message_id,), passed_rows in passed_by_id.items():
        time_pairs = pairwise(sorted(row["received_at"] for row in passed_rows))
        assert message_id is None or all(
            later - earlier >= HORIZON for earlier, later in time_pairs
        )
    data_types = ("sales", "inventory", "marketing")
    records = messages.get_records_with_valid_keys(tables)
    routable = (
        r
        for r in records
        if r["file_size"] > 10485760 or r["data_type"].lower() in data_types
    )
    routable = group_rows(routable, "delivery_id")
    for row, max_event_time in zip(
        verdicts, accumulate((row["received_at"] for row in verdicts), max)
    ):
        if row["verdict"] == "late":
            assert max_event_time - row["received_at"] >= HORIZON
        elif row["verdict"] == "repeat":
            assert row["message_id"] is not None and passed_by_id[(row["message_id"],)]
        routed = routable[(row["delivery_id"],)] if row["verdict"] == "passed" else []
        assert row["files_routed"] == len(routed)
    sent_messages = read_json_lines(f"{output.path}/work_messages")
    assert len(sent_messages) == sum(row["files_routed"] for row in verdicts)
    late_deliveries = [
        delivery
        for delivery, row in zip(deliveries, verdicts)
        if row["verdict"] == "late"
    ]
    assert (
        collect_rows(output.read("late_deliveries").orderBy("delivery_id"))
        == late_deliveries
    )
    return {row["verdict"] for row in verdicts}


def test_replayed_table_produces_valid_verdicts(spark, tables, output_dir):
    verdicts_df = stream_admit_notifications(spark, tables.path, output_dir)
    distinct_verdicts = assert_valid_verdicts(
        OutputFolder(spark, output_dir), tables, verdicts_df
    )
    assert {"passed", "repeat"} <= distinct_verdicts


def test_expired_ids_are_evicted_and_recovery_is_idempotent(
    spark, odd, tmp_path, dying_machine
):
    output = OutputFolder(spark, tmp_path / "output")
    input_dir = tmp_path / "inbox"
    rows = []
    input_dir.mkdir()

    def write_batch(week):
        new_messages = [(f"{week}-{n}", make_timestamp(7 * week, n)) for n in range(20)]
        redeliveries = [
            (f"{week - 1}-0", make_timestamp(7 * week - 6)),
            (None, make_timestamp()),
            *new_messages[:3] * 9,
        ]
        old_messages = [
            ("first", make_timestamp()),
            ("zero", datetime.fromtimestamp(0, timezone.utc)),
        ]
        batch_rows = [
            odd.upload_messages[n % len(odd.upload_messages)]
            | {"delivery_id": n, "message_id": message_id, "received_at": received_at}
            for n, (message_id, received_at) in enumerate(
                old_messages + new_messages + redeliveries, len(rows)
            )
        ]
        rows.extend(batch_rows)
        write_rows(input_dir / f"{week}.parquet", "upload_messages", batch_rows)
        mtime = make_timestamp(0, week).timestamp()
        os.utime(input_dir / f"{week}.parquet", (mtime, mtime))

    def run_stream():
        feed = Feed(str(input_dir), files_per_batch=1)
        return stream_admit_notifications(spark, odd.path, output.path, feed=feed)

    for week in range(6):
        write_batch(week)
    with dying_machine(output.path, 15), pytest.raises(
        StreamingQueryException, match="is gone"
    ):
        run_stream()
    tables = Tables.write(tmp_path / "all", upload_messages=rows)
    assert assert_valid_verdicts(output, tables, run_stream()) == {
        "passed",
        "repeat",
        "late",
    }
    assert 20 <= read_state_store(spark, output.path).count() <= 2 * 21
