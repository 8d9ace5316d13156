"""Test directory-backed object stores and queues. The malformed files and JSON are synthetic."""

import io
import json
import re
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.functions.csv_text import RECORD_PATTERN
from ledgerloom.operators import storage
from ledgerloom.operators.storage import fetch_contents, get_versions_for_keys
from ledgerloom.plans import store, workers
from ledgerloom.sources import csv_ranges, folders, stores
from ledgerloom.sources.envelopes import read_envelopes
from ledgerloom.sources.outputs import OutputFolder
from tests import awkward
from tests.expected import files as expected_files
from tests.support import (
    Tables,
    assert_same_rows,
    make_timestamp,
    get_key,
    get_query_plan,
    collect_rows,
    count_scanned_rows,
)

SALES = "guntur/pro/acme/sales"
SINGLE_SALE_CSV = (
    f"{expected_files.SALES_HEADER}\n2025-01-05,Drinks,Tea,10,2,20,C1,Cash\n".encode()
)
CSV_FRAGMENTS = [*'aé,,"""\n\n\r', "\r\n", ',"', '"\n', "\ufeff"]


def put(folder, files):
    for key, content in files.items():
        Path(folder, key).parent.mkdir(parents=True, exist_ok=True)
        Path(folder, key).write_bytes(content)
    return {"store": str(folder), "store_format": "files"}


def write_work_message_tables(folder, keys, **tables):
    bodies = (
        awkward.make_work_message(
            key, make_timestamp(n).isoformat(), file_format=key[-3:]
        )
        for n, key in enumerate(keys)
    )
    deliveries = [
        {
            "delivery_id": n,
            "queue_name": "q",
            "received_at": make_timestamp(),
            "body": json.dumps(body),
        }
        for n, body in enumerate(bodies)
    ]
    return Tables.write(folder, work_messages=deliveries, file_registry=[], **tables)


def test_outcomes_for_edge_case_file_names_and_sizes(spark, tmp_path):
    existing_files = {
        "_x.csv": (SINGLE_SALE_CSV, "Processed"),
        ".x.csv": (SINGLE_SALE_CSV, "Processed"),
        "_in/a:b *{1} 5%41.csv": (SINGLE_SALE_CSV, "Processed"),
        "empty.csv": (b"", "UNREADABLE"),
        "empty.txt": (b"", "Skipped"),
    }
    missing_names = [
        "gone.csv",
        "_x.csv/y.csv",
        "../" * 5 + "outside.csv",
        "x" * 300 + ".csv",
        "\0.csv",
    ]
    expected = {name: outcome for name, (_, outcome) in existing_files.items()}
    expected |= dict.fromkeys(missing_names, "NOT_FOUND")
    put(tmp_path, {"outside.csv": SINGLE_SALE_CSV})
    files = {
        f"{SALES}/{name}": content for name, (content, _) in existing_files.items()
    }
    options = put(tmp_path / "the store", files)
    tables = write_work_message_tables(
        tmp_path / "input", (f"{SALES}/{name}" for name in expected)
    )

    outcomes_df = workers.run_worker_queue(spark, tables.path, **options).orderBy(
        "upload_timestamp"
    )
    assert [
        row["error_code"] or row["status"] for row in collect_rows(outcomes_df)
    ] == [*expected.values()]
    root_summary = (
        store.list_storage_prefixes(spark, tables.path, **options)
        .where("depth = 0")
        .first()
    )
    assert get_key(root_summary, "objects current_bytes") == (
        5,
        3 * len(SINGLE_SALE_CSV),
    )


def test_accesses_only_files_referenced_by_messages(spark, tmp_path):
    options = put(tmp_path / "store", {f"{SALES}/wanted.csv": SINGLE_SALE_CSV})
    # This symlink loop would make any full listing or scan of the store fail.
    (tmp_path / "store" / SALES / "loop.csv").symlink_to("loop.csv")
    tables = write_work_message_tables(tmp_path / "input", [f"{SALES}/wanted.csv"])
    assert workers.load_sales_files(spark, tables.path, **options).count() == 1


def test_fetch_pushes_down_separate_ranges_for_distant_ids(spark, tmp_path):
    columns = [
        "id AS object_id",
        "string(id) AS s3_key",
        "0 AS last_modified",
        "1 AS size_bytes",
    ]
    objects_df = spark.range(0, 10**6, 1000).selectExpr(*columns, "X'00' AS content")
    objects_df.write.parquet(f"{tmp_path}/t")
    keys_df = spark.createDataFrame([("1000",), ("999000",)], ["s3_key"])
    fetched_df = fetch_contents(keys_df, spark.read.parquet(f"{tmp_path}/t"))
    assert fetched_df.count() == 2
    assert "LessThanOrEqual(object_id,1000)" in get_query_plan(fetched_df)


def test_key_lookup_scan_stays_bounded_as_listing_grows(spark, tmp_path):
    def make_objects_df(start, end):
        num_partitions = max((end - start) // 1000, 1)
        return spark.range(start, end, 1, num_partitions).selectExpr(
            "md5(string(id)) AS s3_key"
        )

    def append_and_count_scanned_rows(start, end):
        writer = make_objects_df(start, end).write.option(
            "parquet.bloom.filter.enabled#s3_key", True
        )
        writer.parquet(f"{tmp_path}/t", mode="append")
        stored_df = spark.read.parquet(f"{tmp_path}/t")
        return count_scanned_rows(
            get_versions_for_keys(stored_df, make_objects_df(0, 40))
        )

    baseline_scanned = append_and_count_scanned_rows(0, 1000)
    assert 40 <= append_and_count_scanned_rows(1000, 10_000) <= 2 * baseline_scanned


@pytest.mark.parametrize("most_listed", [1, 100])
@pytest.mark.parametrize(
    "asked", [[], [None, "", "it's \\ ${x} é", "a", "a"], ["a", "x" * 2000]]
)
def test_key_filter_and_join_return_same_versions(
    spark, monkeypatch, most_listed, asked
):
    def make_keys_df(values):
        return spark.createDataFrame([(value,) for value in values], "s3_key string")

    monkeypatch.setattr(storage, "MOST_LISTED_KEYS", most_listed)
    versions_df = get_versions_for_keys(
        make_keys_df([*asked, "other", None]), make_keys_df(asked)
    )
    assert sorted(key for (key,) in versions_df.collect()) == sorted(
        k for k in asked if k is not None
    )


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(st.sampled_from(CSV_FRAGMENTS), max_size=60).map("".join),
    st.integers(1, 9),
)
def test_csv_splits_preserve_records_and_row_numbers(text, range_bytes):
    def parse_records(content):
        return re.findall(RECORD_PATTERN, content.decode("utf-8-sig"))

    content = text.encode()
    range_summaries = [
        csv_ranges.outline_range(
            io.BytesIO(content), offset, min(offset + range_bytes, len(content))
        )
        for offset in range(0, len(content), range_bytes)
    ]
    numbered_records = []
    for spans, row_offset in csv_ranges.pieces_of(range_summaries, len(content)):
        split_records = parse_records(
            b"".join(content[start:end] for start, end in spans)
        )
        assert split_records[:1] == parse_records(content)[:1]
        numbered_records += enumerate(split_records[1:], row_offset)
    assert numbered_records == list(enumerate(parse_records(content)[1:]))


def test_byte_range_reads_match_whole_file_reads(
    spark, odd, tmp_path, output_dir, monkeypatch
):
    monkeypatch.setattr(stores, "RANGE_BYTES", 40)
    contents = [
        obj["content"]
        for obj in expected_files.filter_csv_objects(odd.stored_objects, "sales")
    ]
    contents = [*filter(None, contents), SINGLE_SALE_CSV * 9 + b"\xff"]
    files = {f"{SALES}/{n}.csv": content for n, content in enumerate(contents)}
    common_fields = {
        "bucket_name": "main",
        "last_modified": make_timestamp(),
        "size_bytes": 1,
    }
    objects = [
        common_fields | {"object_id": n, "s3_key": key, "content": content}
        for n, (key, content) in enumerate(files.items())
    ]
    tables = write_work_message_tables(
        tmp_path / "input", files, stored_objects=objects
    )

    records_df = workers.load_sales_files(
        spark, tables.path, output_dir, **put(tmp_path / "s", files)
    )
    assert_same_rows(records_df, expected_files.load_sales_files(tables))
    outcomes_df = OutputFolder(spark, output_dir).read("file_outcomes")
    assert set(outcomes_df.select("s3_key", "error_code", "rows_read").collect()) == {
        get_key(file, "s3_key error_code rows_read")
        for file in expected_files.worked_files(tables)
    }


def test_read_envelopes_keeps_hidden_empty_and_malformed_input(spark, tmp_path):
    def make_envelope(*bodies):
        return json.dumps(
            {"Records": [{"messageId": body, "body": body} for body in bodies]}
        )

    files = {
        "_a.json": make_envelope("1"),
        ".in/b.json": make_envelope("2", "3")
        + "\n"
        + make_envelope("4")
        + ' {"Records": [{"body": "cut"}',
        "c.json": "",
        "d.json": "[5]",
    }
    put(tmp_path, {name: text.encode() for name, text in files.items()})
    deliveries = collect_rows(
        read_envelopes(spark, str(tmp_path)).orderBy("delivery_id")
    )
    bodies = [delivery["body"] for delivery in deliveries]
    assert sorted(bodies) == [
        "",
        "1",
        "2",
        "3",
        "4",
        "[5]",
        '{"Records": [{"body": "cut"}',
    ]
    assert [body for body in bodies if body in ("2", "3", "4")] == ["2", "3", "4"]


def test_folder_store_requires_location(spark):
    with pytest.raises(ValueError, match="with the folder as location"):
        stores.open_store(spark, "any", None, "files")


def test_paginated_listing_returns_all_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "PAGE_ENTRIES", 7)
    files = {f"{number}.json": b"x" * number for number in range(30)} | {
        "below/last": b""
    }
    put(tmp_path, files)
    listing_df = (
        folders.Folder.at(spark, str(tmp_path)).listing(spark).select("key", "size")
    )
    assert dict(listing_df.collect()) == {
        key: len(content) for key, content in files.items()
    }
