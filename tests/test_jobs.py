"""Tests for job outputs, idempotent reruns, alternative sources and model hooks."""

import json
import sys
from itertools import compress
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.errors import PythonException

from ledgerloom.conventions import SNAPSHOT_TIME
from ledgerloom.operators.annotation import baseline_annotator, load_spacy_annotator
from ledgerloom.plans import (
    annotation,
    indexing,
    queues,
    registry,
    router,
    sales,
    store,
    workers,
)
from ledgerloom.sources import service_tables
from ledgerloom.sources.inputs import read_table
from ledgerloom.sources.outputs import OutputFolder
from tests import awkward
from tests.expected import annotation as expected_annotation
from tests.expected import files as expected_files
from tests.expected import messages as expected_messages
from tests.expected import registry as expected_registry
from tests.expected import sales as expected_sales
from tests.expected.messages import UPLOAD_KEY
from tests.support import (
    Tables,
    assert_same_rows,
    group_rows,
    make_timestamp,
    read_json_lines,
    get_key,
    get_query_plan,
    collect_rows,
)

SALES_KEY = "guntur/pro/acme/sales/day book 100%.csv"
NOTE_KEY = "guntur/pro/acme/marketing/note.txt"
GOOD_ROW = "2025-01-05,Drinks,Tea,10,2.9,20,C1,Cash"
BAD_ROW = "soon,Drinks,Tea,10,2,20,C1,Cash"


@pytest.fixture
def output(spark, output_dir):
    return OutputFolder(spark, output_dir)


@pytest.fixture
def shop(spark, tmp_path):
    """Create a file-based store and a queue with one work message per file."""
    bodies = [
        awkward.make_work_message(SALES_KEY),
        awkward.make_work_message(NOTE_KEY, "2025-01-02T00:00:00Z"),
    ]
    deliveries = [
        {
            "delivery_id": n,
            "queue_name": "q",
            "received_at": make_timestamp(),
            "body": json.dumps(body),
        }
        for n, body in enumerate(bodies)
    ]
    tables = Tables.write(
        tmp_path / "input", work_messages=deliveries, file_registry=[], word_lexicon=[]
    )

    def put(key, *lines):
        file = tmp_path / "the store" / key
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text("\n".join(lines))

    put(SALES_KEY, expected_files.SALES_HEADER, BAD_ROW, GOOD_ROW)
    put(NOTE_KEY, "<p>Sold 5 kg tea for two lakh rupees.</p> Fine day!")
    options = {"store": str(tmp_path / "the store"), "store_format": "files"}
    return SimpleNamespace(path=tables.path, put=put, options=options)


def read_all_tables(output):
    return {
        folder.name: (
            collect_rows(output.read(folder.name))
            if output.table(folder.name).exists()
            else read_json_lines(folder)
        )
        for folder in sorted(Path(output.path).iterdir())
    }


def assert_same_tables(actual, expected):
    actual = read_all_tables(actual)
    expected = read_all_tables(expected)
    assert list(actual) == list(expected)
    for name in expected:
        assert_same_rows(actual[name], expected[name])


def statuses(rows):
    return {get_key(row, UPLOAD_KEY): row["status"] for row in rows}


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "job, commits",
    [
        (router.route_uploads, 2),
        (router.route_uploads, 4),
        (workers.run_worker_queue, 4),
        (workers.load_sales_files, 3),
        (workers.index_text_files, 2),
        (workers.ingest_uploads_end_to_end, 10),
        (workers.index_uploads_end_to_end, 6),
        (workers.try_batch_tier, 4),
        (sales.load_sales_records, 1),
        (sales.upsert_sales_records, 3),
        (store.load_inventory_files, 1),
        (registry.upsert_file_registry, 1),
        (indexing.build_search_documents, 1),
    ],
)
def test_rerun_after_partial_failure_is_idempotent(
    spark, odd, tmp_path_factory, dying_machine, job, commits
):
    folder = tmp_path_factory.mktemp(job.__name__)
    baseline, retried = (
        OutputFolder(spark, folder / name) for name in ("smooth", "troubled")
    )
    expected = collect_rows(job(spark, odd.path, baseline.path))
    with dying_machine(retried.path, commits), pytest.raises(OSError, match="is gone"):
        job(spark, odd.path, retried.path)
    job(spark, odd.path, retried.path)
    assert_same_rows(job(spark, odd.path, retried.path), expected)
    assert_same_tables(retried, baseline)


def test_incremental_sales_loads_match_full_load(spark, odd, tmp_path, output):
    rows = odd.raw_sales_rows
    registry_rows = odd.file_registry
    late_uploads = group_rows(registry_rows[::2], UPLOAD_KEY)
    is_late = [get_key(row, UPLOAD_KEY) in late_uploads for row in rows]
    # Half the uploads are registered only after their first load, then redelivered in full.
    loads = [
        (rows[::2], registry_rows[1::2]),
        (rows[1::2] + list(compress(rows, is_late)), registry_rows),
        ([rows[0] | {"business_id": "unrelated"}], registry_rows),
    ]
    for i, (batch_rows, registered) in enumerate(loads):
        batch = Tables.write(
            tmp_path / str(i), raw_sales_rows=batch_rows, file_registry=registered
        )
        sales.load_sales_records(spark, batch.path, output.path)

    full_input = Tables.write(
        tmp_path / "both",
        raw_sales_rows=rows + loads[-1][0],
        file_registry=registry_rows,
    )
    full_output = OutputFolder(spark, tmp_path / "at once")
    sales.load_sales_records(spark, full_input.path, full_output.path)
    assert_same_tables(output, full_output)


def test_chunk_moves_between_tables_when_validity_changes(spark, odd, tmp_path, output):
    new_vectors = [
        row
        | {
            "response_id": -n,
            "embedded_at": make_timestamp(200),
            "embedding": [1.0] * (63 + n % 2),
        }
        for n, row in enumerate(odd.text_vectors, 1)
    ]
    unchanged = {
        name: getattr(odd, name)
        for name in ("tagged_chunks", "file_registry", "word_lexicon")
    }
    updated = Tables.write(
        tmp_path / "later", text_vectors=odd.text_vectors + new_vectors, **unchanged
    )
    full_output = OutputFolder(spark, tmp_path / "at once")
    for tables, folder in [(odd, output), (updated, output), (updated, full_output)]:
        indexing.build_search_documents(spark, tables.path, folder.path)
    assert_same_tables(output, full_output)


def test_newer_noise_profile_overwrites_previous_file(spark, odd, output):
    for day in (1, 2):
        annotation.noise_profiles(spark, odd.path, output.path, now=make_timestamp(day))
    profiles = read_json_lines(f"{output.path}/noise_profiles")
    businesses = {chunk["business_id"] for chunk in odd.tagged_chunks}
    assert sorted(profile["business_id"] for profile in profiles) == sorted(businesses)
    assert {profile["last_updated"] for profile in profiles} == {
        "2025-01-03T00:00:00.000000Z"
    }


def test_routing_error_messages_identify_invalid_input(spark, tables):
    rows = collect_rows(router.routing_errors(spark, tables.path))
    for row in rows:
        assert (row["s3_key"] or "body") in row.pop("message")
    assert_same_rows(rows, expected_messages.routing_errors(tables))


def test_router_upserts_registry_and_partitions_messages_by_route(spark, odd, output):
    routed = collect_rows(router.route_uploads(spark, odd.path, output.path))
    assert statuses(collect_rows(output.read("registry"))) == statuses(
        odd.file_registry + routed
    )
    files_before = set(Path(output.path).glob("work_messages/route=*/*"))
    router.route_uploads(spark, odd.path, output.path)
    assert set(Path(output.path).glob("work_messages/route=*/*")) == files_before
    actual = [
        get_key(line, "folder s3_key")
        for line in read_json_lines(f"{output.path}/work_messages")
    ]
    expected = [
        (f"route={file['route']}", file["s3_key"]) for file in routed if file["route"]
    ]
    assert sorted(actual) == sorted(expected)


def test_route_change_emits_correction_or_withdrawal(spark, odd, output):
    router.route_uploads(spark, odd.path, output.path, size_threshold=0)
    routed = collect_rows(router.route_uploads(spark, odd.path, output.path))
    actual = (
        service_tables.work_messages(output).read().select("s3_key", "route").collect()
    )
    expected = [get_key(file, "s3_key route") for file in routed if file["route"]]
    assert sorted(actual) == sorted(expected)
    withdrawals = read_json_lines(f"{output.path}/work_messages/route=withdrawn")
    assert {message["revision"] for message in withdrawals} == {1}


def test_router_reads_message_envelopes(spark, odd, tmp_path, output):
    def make_record(message_id, size):
        body = {"Records": [awkward.make_notification(SALES_KEY, size)]}
        return {"messageId": message_id, "body": json.dumps(body)}

    queue = tmp_path / "queue"
    queue.mkdir()
    envelope = {
        "Records": [
            make_record("m1", 5),
            make_record("m2", 51),
            {"messageId": "m3", "body": "{"},
        ]
    }
    (queue / "first.json").write_text(json.dumps(envelope, indent=2))
    (queue / "cut.json").write_text('{"Records": [')
    options = {"queue": str(queue), "queue_format": "envelopes", "size_threshold": 50}
    (file,) = collect_rows(
        router.route_uploads(spark, odd.path, output.path, **options)
    )
    assert get_key(file, "file_size route") == (51, "batch")
    rejected = collect_rows(output.read("rejected_notifications"))
    assert sorted(row["payload"] for row in rejected) == ["{", '{"Records": [']


def test_end_to_end_ingestion_reconciles_files_and_records(spark, odd, output):
    files = collect_rows(
        workers.ingest_uploads_end_to_end(spark, odd.path, output.path)
    )
    written = read_all_tables(output)
    final_statuses = {
        key: "Routed" if status == "Skipped" else status
        for key, status in statuses(files).items()
    }
    assert statuses(written["registry"]) == statuses(odd.file_registry) | final_statuses
    table_names = ("sales_records", "inventory", "marketing", "text_chunks")
    stored = group_rows(
        (row for name in table_names for row in written[name]), UPLOAD_KEY
    )
    assert all(written[name] for name in table_names)
    assert all(
        file["records_stored"] == len(stored[get_key(file, UPLOAD_KEY)])
        for file in files
    )
    assert len(written["rejected_files"]) == sum(
        file["status"] == "Failed" for file in files
    )


def test_workers_consume_router_output_as_queue(spark, odd, output):
    router.route_uploads(spark, odd.path, output.path)
    options = {"queue": f"{output.path}/work_messages", "queue_format": "routed"}
    worker_results = collect_rows(
        workers.run_worker_queue(spark, odd.path, output.path, **options)
    )
    assert statuses(worker_results) == {
        get_key(file, UPLOAD_KEY): expected_files.process_file(odd, file)["ending"]
        for file in expected_messages.route_uploads(odd)
        if file["status"] == "Routed" and file["file_size"] > 0
    }
    routed = statuses(expected_messages.route_uploads(odd))
    batch_keys = [key for key, status in routed.items() if status == "BatchProcessing"]
    registered = statuses(collect_rows(output.read("registry")))
    assert {registered[key] for key in batch_keys} == {"BatchProcessing"}

    worker_records = collect_rows(output.read("sales_records"))
    batch_results = collect_rows(
        workers.run_batch_tier(spark, odd.path, output.path, queue=options["queue"])
    )
    assert sorted(statuses(batch_results)) == sorted(batch_keys)
    status_updates = statuses(
        file for file in batch_results if file["status"] != "Skipped"
    )
    assert (
        statuses(collect_rows(output.read("registry"))) == registered | status_updates
    )
    all_records = collect_rows(output.read("sales_records"))
    assert all(record in all_records for record in worker_records)


def test_workers_update_status_of_registered_files_only(spark, sample, output):
    final_statuses = statuses(
        collect_rows(workers.run_worker_queue(spark, sample.path, output.path))
    )
    assert statuses(collect_rows(output.read("registry"))) == {
        key: (
            status
            if final_statuses.get(key, "Skipped") == "Skipped"
            else final_statuses[key]
        )
        for key, status in statuses(sample.file_registry).items()
    }
    rows_read = sum(len(file["rows"]) for file in expected_files.worked_files(sample))
    stored_df, rejected_df = (
        output.read(name) for name in ("sales_records", "rejected_sales_rows")
    )
    assert stored_df.count() + rejected_df.count() == rows_read


def test_corrected_file_replaces_stored_and_rejected_rows(spark, shop, output):
    def load_row_numbers():
        records_df = workers.load_sales_files(
            spark, shop.path, output.path, **shop.options
        )
        dfs = (records_df, output.read("rejected_sales_rows"))
        return [[row["row_no"] for row in collect_rows(df)] for df in dfs]

    assert load_row_numbers() == [[2], [1]]
    shop.put(SALES_KEY, expected_files.SALES_HEADER, GOOD_ROW)
    assert load_row_numbers() == [[1], []]


def test_index_text_files_produces_keywords_and_embeddings(spark, tables, output):
    def is_noise(word):
        return expected_annotation.noise_reason(
            tables, expected_annotation.normalize_word(word)
        )

    rows = collect_rows(workers.index_text_files(spark, tables.path, output.path))
    vectors, rows_with_keywords = {}, 0
    for row in rows:
        keywords, embedding = row.pop("keywords"), row.pop("embedding")
        assert len(embedding) == 64 and np.isfinite(embedding).all()
        assert vectors.setdefault(row["text_hash"], embedding) == embedding
        assert len(set(keywords)) == len(keywords)
        text = " ".join(row["sentences"])
        assert all(keyword in text and not is_noise(keyword) for keyword in keywords)
        rows_with_keywords += bool(keywords) or all(map(is_noise, text.split()))
    assert_same_rows(rows, expected_files.index_text_files(tables))
    assert rows_with_keywords >= 0.95 * len(rows)
    assert len(set(map(tuple, vectors.values()))) >= 0.95 * len(vectors)
    assert len(read_json_lines(f"{output.path}/noise_profiles")) == len(
        group_rows(rows, "business_id")
    )
    assert {
        row["indexed_at"] for row in collect_rows(output.read("text_documents"))
    } == {SNAPSHOT_TIME}


def test_indexing_with_custom_models(spark, shop, output):
    def run_indexing(vector):
        return workers.index_text_files(
            spark,
            shop.path,
            output.path,
            load_annotator=lambda: lambda texts: [
                ([], [], [(t[:4], "ORG", 1, 1)]) for t in texts
            ],
            load_embedder=lambda: lambda texts: np.tile(vector, (len(texts), 1)),
            dimension=2,
            **shop.options,
        )

    (chunk,) = collect_rows(run_indexing([0.5, 2.0]))
    assert chunk["sentences"] == ["Sold 5 kilograms tea for 200000 ₹.", "Fine day!"]
    assert get_key(chunk, "keywords embedding") == (["Sold"], [0.5, 2.0])
    assert run_indexing([0.5]).count() == 0
    assert [row["reason"] for row in collect_rows(output.read("rejected_chunks"))] == [
        "wrong_dimension"
    ]


def test_job_fails_when_model_returns_too_few_results(spark, odd):
    annotated_df = annotation.annotate_with_model(
        spark, odd.path, load_annotator=lambda: lambda _: []
    )
    with pytest.raises(PythonException, match="0 results"):
        annotated_df.collect()


def test_learned_entity_spans_match_tokens(spark, sample):
    labels = set()
    for row in collect_rows(annotation.annotate_with_model(spark, sample.path)):
        for text, label, first, last in (entity.values() for entity in row["entities"]):
            words = [token["word"] for token in row["tokens"][first - 1 : last]]
            assert text.replace(" ", "") == "".join(words)
            labels.add(label)
    assert {"ORG", "PERSON", "PRODUCT", "GPE", "DATE", "MONEY"} <= labels


def test_baseline_entity_spans_match_tokens(spark, tables):
    options = {"load_annotator": baseline_annotator}
    rows = collect_rows(annotation.annotate_with_model(spark, tables.path, **options))
    labels = set()
    for row in rows:
        for text, label, first, last in (entity.values() for entity in row["entities"]):
            assert text == " ".join(
                token["word"] for token in row["tokens"][first - 1 : last]
            )
            labels.add(label)
    assert labels == {"NAME", "DATE", "MONEY", "CARDINAL"}


def test_spacy_adapter_uses_one_based_token_indices(monkeypatch):
    class FakeDoc(list):
        sents = [SimpleNamespace(text=" Visit Guntur "), SimpleNamespace(text="!")]
        ents = [SimpleNamespace(text="Guntur", label_="GPE", start=1, end=2)]

    tokens = [("Visit", "VERB"), ("Guntur", "PROPN")]
    doc = FakeDoc(SimpleNamespace(text=word, pos_=tag) for word, tag in tokens)
    nlp = SimpleNamespace(pipe=lambda texts: [doc])
    monkeypatch.setitem(sys.modules, "spacy", SimpleNamespace(load=lambda name: nlp))
    assert list(load_spacy_annotator()(["any"])) == [
        (["Visit Guntur"], tokens, [("Guntur", "GPE", 2, 2)])
    ]


def test_every_distinct_sales_row_is_stored_or_quarantined(spark, odd, output):
    sales.load_sales_records(spark, odd.path, output.path)
    written = read_all_tables(output)
    output_rows = written["bulk_sales_records"] + written["bulk_sales_rejects"]
    assert sorted(
        get_key(row, expected_sales.ROW_KEY) for row in output_rows
    ) == sorted(group_rows(odd.raw_sales_rows, expected_sales.ROW_KEY))
    stored_count = sum(upload["rows_stored"] for upload in written["bulk_sales_counts"])
    assert stored_count == len(written["bulk_sales_records"])


def test_sales_line_merge_is_independent_of_batching(spark, odd, output):
    raw_df = read_table(spark, odd.path, "raw_sales_rows")
    is_late = raw_df.upload_timestamp > make_timestamp(40)
    is_even = raw_df.row_no % 2 == 0
    for predicate in (
        is_late & is_even,
        ~is_late,
        is_late & is_even,
        is_late & ~is_even,
    ):
        sales.merge_sales_lines(output, raw_df.where(predicate))
    assert_same_rows(
        output.read("sales_lines"), expected_sales.upsert_sales_records(odd)
    )


def test_search_documents_match_index_schema(spark, odd, output):
    indexed_count = indexing.build_search_documents(
        spark, odd.path, output.path
    ).count()
    entries_df = read_table(spark, odd.path, "search_entries")
    assert (
        output.read("search_documents").select(entries_df.columns).dtypes
        == entries_df.dtypes
    )
    assert indexed_count + output.read("unindexed_chunks").count() == len(
        odd.tagged_chunks
    )


def test_jobs_write_side_outputs(spark, odd, output):
    def count_rows(name):
        return output.read(name).count()

    indexing.validate_search_entries(spark, odd.path, output.path)
    assert count_rows("sound_entries") + count_rows("faulty_entries") == len(
        odd.search_entries
    )
    queue_stats = collect_rows(router.split_region_tier(spark, odd.path, output.path))
    assert count_rows("intake_queues") + count_rows("unassigned_records") == sum(
        q["records"] for q in queue_stats
    )
    assert list(Path(output.path).glob("intake_queues/*/region=guntur/tier=pro"))
    dead_letters_df = queues.dead_letter_messages(spark, odd.path, output.path)
    assert (
        count_rows("dead_letters")
        == dead_letters_df.where("retained").count()
        < dead_letters_df.count()
    )
    outcomes = collect_rows(registry.apply_status_updates(spark, odd.path, output.path))
    assert count_rows("updated_registry") == len(odd.file_registry)
    assert count_rows("unmatched_updates") == sum(
        o["updates"] for o in outcomes if not o["old_status"]
    )
    store.read_sales_csv(spark, odd.path, output.path)
    reasons = {
        row["reason"] for row in collect_rows(output.read("unreadable_sales_files"))
    }
    assert reasons == {"no_content", "empty", "invalid_utf8"}
    store.load_marketing_files(spark, odd.path, output.path)
    assert "SKU" in {
        row["header"] for row in collect_rows(output.read("unmapped_marketing_headers"))
    }


def test_lookups_use_partition_pruning(spark, odd, output):
    registry.files_by_region_tier(spark, odd.path, output.path)
    by_region_tier = group_rows(
        expected_registry.files_by_region_tier(odd), "region_tier"
    )
    for (region_tier,), files in by_region_tier.items():
        region_df = registry.read_region_tier(
            spark, output.path, *region_tier.split("/")
        )
        assert_same_rows(region_df, files)
    registry.files_by_business_type(spark, odd.path, output.path)
    business_df = registry.read_business_files(spark, output.path, "acme", "csv")
    lookup_keys = [
        (file["business_id"], file["file_format"].lower()) for file in odd.file_registry
    ]
    assert business_df.count() == lookup_keys.count(("acme", "csv"))
    index_df = indexing.build_text_index(spark, odd.path, output.path)
    postings_df = indexing.read_postings(spark, output.path, "tea")
    assert postings_df.count() == index_df.where("term = 'tea'").count() > 0
    assert all(
        "PartitionFilters: [isnotnull" in get_query_plan(df)
        for df in (region_df, business_df, postings_df)
    )
