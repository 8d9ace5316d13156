import os
import shutil
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from ledgerloom.sources import outputs
from ledgerloom.sources.outputs import OutputFolder, OutputTable
from tests.support import make_timestamp, get_query_plan, collect_rows


@pytest.fixture
def output(spark, output_dir):
    return OutputFolder(spark, output_dir)


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "name string, amount int"
    ).coalesce(1)


def read_sorted_rows(table, **options):
    return sorted(map(tuple, table.read(**options).collect()))


def test_upsert_replaces_all_rows_with_matching_keys(output, frame):
    table = output.table("t", ["name"])
    table.upsert(frame(("a", 1), ("a", 2), ("b", 3), ("", 4), ("c", 5)))
    table.upsert(frame(("a", None), ("d", 6)), withdraw=frame(("c", 0), ("d", 0)))
    reopened = OutputTable.open(output.spark, table.path)
    assert read_sorted_rows(reopened) == [("", 4), ("a", None), ("b", 3), ("d", 6)]


def test_failed_write_leaves_table_unchanged(output, frame):
    table = output.table("t", ["name"]).upsert(frame(("a", 1)))
    with pytest.raises(PySparkException, match="lost"):
        table.upsert(frame(("a", 2)).where(raise_error("lost").isNull()))
    assert read_sorted_rows(table) == [("a", 1)]
    assert read_sorted_rows(table.upsert(frame(("b", 3)))) == [("a", 1), ("b", 3)]


def test_replayed_batch_is_skipped_and_reads_same_snapshot(output, frame):
    table = (
        output.table("t")
        .append(frame(("a", 1)), batch=0)
        .append(frame(("b", 2)), batch=1)
    )
    table.append(frame(("b", 2)), batch=1)
    assert read_sorted_rows(table) == [("a", 1), ("b", 2)]
    assert read_sorted_rows(table, before_batch=1) == [("a", 1)]
    with pytest.raises(RuntimeError, match="progress is lost"):
        table.append(frame(("c", 3)), batch=0)


def test_compaction_limits_folder_count_and_preserves_rows(output, frame, monkeypatch):
    monkeypatch.setattr(outputs, "MOST_LIVE_FOLDERS", 3)
    rng = Random(0)
    expected = {str(number): number for number in range(3000)}
    table = output.table("t", ["name"]).replace(frame(*expected.items()))
    base_folder = table.live_folders()[0]
    for batch in range(8):
        previous_rows = sorted(expected.items())
        deleted_key, upserted_key = rng.sample("0123", 2)
        table.upsert(
            frame((upserted_key, -batch)), batch, withdraw=frame((deleted_key, 0))
        )
        expected.pop(deleted_key, None)
        expected[upserted_key] = -batch
        assert len(table.live_folders()) <= 3
    assert table.live_folders()[0] == base_folder
    assert read_sorted_rows(table) == sorted(expected.items())
    assert read_sorted_rows(table, before_batch=7) == previous_rows
    active_files = table.read().inputFiles() + table.read(before_batch=7).inputFiles()
    assert table.superseded_folders()
    assert not any(
        f"{folder}/" in file
        for folder in table.superseded_folders()
        for file in active_files
    )
    assert read_sorted_rows(table.compact()) == sorted(expected.items())
    assert len(table.live_folders()) == 1


def test_replace_retains_superseded_files(output, frame):
    table = output.table("t").replace(frame(("a", 1)))
    (old_folder,) = table.live_folders()
    files = os.listdir(old_folder)
    assert read_sorted_rows(table.replace(frame(("b", 2)))) == [("b", 2)]
    assert os.listdir(old_folder) == files
    assert table.superseded_folders() == [old_folder]


def test_hour_filter_is_pushed_down_to_scan(spark, output):
    df = spark.createDataFrame(
        [(make_timestamp(1, -1),), (make_timestamp(1),), (make_timestamp(2),)],
        "at timestamp",
    )
    hour = int(make_timestamp(1).timestamp()) // 3600
    result_df = output.table("t", located_by="at").append(df).read(slots=[hour])
    assert collect_rows(result_df) == [{"at": make_timestamp(1)}]
    assert f"EqualTo(lookup_slot,{hour})" in get_query_plan(result_df)


def test_empty_partitioned_table_preserves_schema(output, frame):
    assert output.publish("t", frame(), partition_by=["name"]).dtypes == frame().dtypes


def test_invalid_operations_raise_errors(output, frame):
    table = output.table("t", ["name"])
    with pytest.raises(FileNotFoundError):
        table.read()
    with pytest.raises(ValueError, match="use upsert"):
        table.append(frame())
    with pytest.raises(ValueError, match="other columns"):
        table.upsert(frame()).upsert(frame().drop("amount"))


def test_reader_sees_external_commits_after_version_gap(spark, tmp_path):
    reader = OutputTable(spark, f"{tmp_path}/t").append(spark.range(1))
    # Table state is cached by path string, so an equivalent path simulates another process.
    writer = (
        OutputTable(spark, f"{tmp_path}/./t")
        .append(spark.range(2))
        .append(spark.range(3))
    )
    for folder in writer.compact(keep=1).superseded_folders():
        shutil.rmtree(folder)
    assert reader.read().count() == 6
