"""Test router-to-worker delivery: messages are consumed once and corrections replace stored data."""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from itertools import count
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from ledgerloom.plans import router, sales, workers
from ledgerloom.sources import service_tables
from ledgerloom.sources.inputs import read_table
from ledgerloom.sources.outputs import OutputFolder
from ledgerloom.streaming.feeds import Feed
from ledgerloom.streaming.router import stream_route_uploads
from ledgerloom.streaming.workers import stream_uploads_end_to_end, stream_worker_queue
from tests import awkward
from tests.support import (
    Tables,
    make_timestamp,
    read_json_lines,
    collect_rows,
    count_scanned_rows,
    write_rows,
)
from tests.test_folders import SINGLE_SALE_CSV, SALES, put

HUGE_SIZE = 2**40


class Shop:
    """Test harness with a folder store of synthetic files and an inbox of upload notifications."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.ids = count(1)
        self.inbox = folder / "input" / "upload_messages.parquet"
        self.inbox.mkdir(parents=True)
        self.path = Tables.write(
            folder / "input", file_registry=[], word_lexicon=[]
        ).path
        self.output, self.options = OutputFolder(spark, folder / "output"), self.store(
            {}
        )

    def store(self, files):
        return put(self.folder / "store", files)

    def notify(self, *uploads):
        """Write one message to the inbox with a record for each (day, key, size) upload."""
        records = [awkward.make_notification(key, size) for _, key, size in uploads]
        for record, (day, *_) in zip(records, uploads):
            record["eventTime"] = make_timestamp(day).isoformat()
        delivery_id = next(self.ids)
        body = json.dumps({"Records": records})
        row = {
            "delivery_id": delivery_id,
            "received_at": make_timestamp(50, delivery_id),
            "body": body,
        }
        write_rows(self.folder / "draft", "upload_messages", [row])
        (self.folder / "draft").rename(self.inbox / f"{delivery_id}.parquet")

    def run(self, job, **options):
        outcomes_df = job(
            self.spark, self.path, self.output.path, **self.options, **options
        )
        return [
            row["error_code"] or row["records_stored"]
            for row in self.in_order(outcomes_df)
        ]

    def statuses(self):
        return [row["status"] for row in self.in_order(self.output.read("registry"))]

    def in_order(self, files):
        return collect_rows(files.orderBy("upload_timestamp"))


def streamed_corrections(shop, dying_machine):
    def run_stream():
        return shop.run(stream_uploads_end_to_end, feed=Feed(str(shop.inbox)))

    def read_noise_profiles():
        profiles = read_json_lines(f"{shop.output.path}/noise_profiles")
        return {profile["business_id"]: profile["noise_words"] for profile in profiles}

    csv_key, old_key, new_key = (
        f"{SALES}/{name}" for name in ("a.csv", "1.txt", "2.txt")
    )
    solo_key = "a/b/solo/sales/c.txt"
    unknown_type_key = csv_key.replace("sales", "other")
    shop.store(
        {
            csv_key: SINGLE_SALE_CSV,
            old_key: b"older words",
            new_key: b"newer words",
            solo_key: b"lonely",
        }
    )
    shop.notify(
        (1, csv_key, 9),
        (2, csv_key, 9),
        (3, old_key, HUGE_SIZE),
        (4, new_key, 9),
        (5, solo_key, 9),
        (6, csv_key, 9),
    )
    assert run_stream() == [1] * 6
    assert read_noise_profiles() == {"acme": ["newer", "words"], "solo": ["lonely"]}

    shop.store({csv_key: SINGLE_SALE_CSV + SINGLE_SALE_CSV.partition(b"\n")[2]})
    shop.notify(
        (1, csv_key, 9),
        (2, csv_key, HUGE_SIZE),
        (4, new_key, 0),
        (5, f"x{solo_key}", 9),
        (6, unknown_type_key, 9),
    )
    with dying_machine(f"{shop.output.path}/sales_records", 1):
        with pytest.raises(StreamingQueryException, match="is gone"):
            run_stream()
    assert run_stream() == [
        1,
        2,
        1,
        "INVALID_MESSAGE",
        "NOT_FOUND",
        "UNRECOGNIZED_TYPE",
    ]
    assert shop.statuses() == ["Processed"] * 3 + ["Failed"] * 3
    assert shop.output.read("sales_records").count() == 3
    assert read_noise_profiles() == {"acme": ["older", "words"]}


def batch_runs(shop, _):
    csv_key = f"{SALES}/a.csv"
    shop.store({csv_key: SINGLE_SALE_CSV})
    shop.notify((1, csv_key, 9), (2, csv_key, HUGE_SIZE))
    assert shop.run(workers.ingest_uploads_end_to_end) == [1, 0]
    assert shop.run(workers.run_batch_tier) == [1]
    router.route_uploads(shop.spark, shop.path, shop.output.path)
    assert shop.statuses() == ["Processed"] * 2

    shop.store({csv_key: SINGLE_SALE_CSV + SINGLE_SALE_CSV.partition(b"\n")[2]})
    shop.notify((1, csv_key, 9), (3, csv_key, 9))
    assert shop.run(workers.ingest_uploads_end_to_end) == [1, 0, 2]
    assert shop.statuses() == ["Processed"] * 3
    assert shop.output.read("sales_records").count() == 4


def one_route_for_one_worker(shop, _):
    shop.store({f"{SALES}/a.csv": SINGLE_SALE_CSV})
    sales_feed = Feed(f"{shop.folder}/router/work_messages/route=sales", "routed")
    for day in (1, 2):
        shop.notify((day, f"{SALES}/a.csv", 9))
        job_args = shop.spark, shop.path
        stream_route_uploads(
            *job_args, f"{shop.folder}/router", feed=Feed(str(shop.inbox))
        )
        outcomes_df = stream_worker_queue(
            *job_args, shop.output.path, feed=sales_feed, **shop.options
        )
        assert [row["rows_stored"] for row in collect_rows(outcomes_df)] == [1] * day


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "story", [streamed_corrections, batch_runs, one_route_for_one_worker]
)
def test_only_new_and_changed_files_are_fetched(
    spark, tmp_path_factory, dying_machine, story
):
    shop = Shop(spark, tmp_path_factory.mktemp(story.__name__))
    subwords = (
        {"term": term, "is_piece": True} for term in "older newer words lonely".split()
    )
    Tables.write(shop.path, word_lexicon=subwords)
    story(shop, dying_machine)


def test_long_running_router_and_worker_streams_run_concurrently(spark, tmp_path):
    shop = Shop(spark, tmp_path)
    shop.store({f"{SALES}/a.csv": SINGLE_SALE_CSV})
    feed = Feed(str(shop.inbox), interval="1 second")
    commit_path = "output/worker_progress/commits/0"
    with ThreadPoolExecutor() as pool:
        future = pool.submit(shop.run, stream_uploads_end_to_end, feed=feed)
        while not (len(spark.streams.active) == 2 or future.done()):
            time.sleep(0.1)
        shop.notify((1, f"{SALES}/a.csv", 9))
        while not ((tmp_path / commit_path).exists() or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active[:1]:
            query.stop()
    assert future.result() == [1]
    assert not spark.streams.active


def test_message_deduplication_scan_stays_bounded_as_queue_grows(spark, output_dir):
    output = OutputFolder(spark, output_dir)
    queue = service_tables.work_messages(output)

    def make_messages_df(start):
        fields = ["'acme' AS company", "timestamp_seconds(id * 3600) AS event_time"]
        fields += ["'k' AS s3_key", "1L AS file_size", "'sales' AS route"]
        return spark.range(start, start + 100, 1, 1).selectExpr(*fields)

    queue.send(make_messages_df(0))
    baseline_scanned = count_scanned_rows(queue.news(make_messages_df(50)))
    for start in range(200, 1100, 100):
        queue.send(make_messages_df(start))
    assert (
        50 <= count_scanned_rows(queue.news(make_messages_df(50))) <= baseline_scanned
    )
    for expected_count in (1000, 50):
        with queue.unread(output, "anyone") as unread_df:
            assert unread_df.count() == expected_count
        queue.send(queue.news(make_messages_df(50)))


def test_sales_merge_scan_stays_bounded_as_table_grows(spark, odd, output_dir):
    output = OutputFolder(spark, output_dir)
    raw_sales_df = read_table(spark, odd.path, "raw_sales_rows")

    def merge_and_count_scanned_rows(file_name):
        with patch.object(
            sales, "checkpointed", wraps=sales.checkpointed
        ) as checkpoint_spy:
            sales.merge_sales_lines(
                output, raw_sales_df.withColumn("file_name", lit(file_name))
            )
        return count_scanned_rows(checkpoint_spy.call_args_list[0].args[0].select("*"))

    _, _, baseline_scanned, *_, final_scanned = map(
        merge_and_count_scanned_rows, "abbcdeff"
    )
    assert 0 < final_scanned <= baseline_scanned
