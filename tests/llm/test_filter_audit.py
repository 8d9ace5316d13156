import math
import re
from itertools import permutations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom.llm import queries
from ledgerloom.llm.filter_audit import TextFilters, audit_orders, count_masks
from tests.llm.corpora import CORPUS_SCHEMA, make_document, make_edge_case_rows, prose
from tests.support import assert_same_rows, get_key, run_duckdb_query, collect_rows

LABELS = [
    (1, 1, 0),
    (2, 0, 1),
    (2, 1, None),
    (5, 1, 1),
    (9, None, None),
    (106, 1, 0),
    (None, 1, 1),
]


@pytest.fixture
def labels(spark):
    return spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")


def write_input_file(folder, name, rows):
    """Write a Parquet input file with extra columns that collide with operator column names."""
    table = pa.Table.from_pylist(rows, CORPUS_SCHEMA)
    for conflicting_column in (
        "digest",
        "part",
        "mask",
        "documents",
        "toxic",
        "state_key",
    ):
        table = table.append_column(
            conflicting_column, pa.array(["x"] * len(rows), pa.string())
        )
    folder.mkdir(exist_ok=True)
    pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def get_failed_filters(row, rows):
    def get_sort_key(doc):
        return math.inf if doc["doc_id"] is None else doc["doc_id"]

    text = row["text"] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    failure_flags = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": any(
            (other["text"] or "") == text and get_sort_key(other) < get_sort_key(row)
            for other in rows
        ),
    }
    return {name for name in failure_flags if failure_flags[name]}


def brute_force_filter_audit(rows):
    def count_positive_docs(docs, label_index):
        positive_ids = {label[0] for label in LABELS if label[label_index] == 1} - {
            None
        }
        return sum(doc["doc_id"] in positive_ids for doc in docs)

    evaluated_docs = [row | {"fails": get_failed_filters(row, rows)} for row in rows]
    for lang in {row["lang"] or "" for row in rows}:
        docs, steps = [doc for doc in evaluated_docs if (doc["lang"] or "") == lang], []
        for order in map("".join, permutations("ABCDE")):
            remaining = docs
            for step, name in enumerate(order, 1):
                removed = [doc for doc in remaining if name in doc["fails"]]
                remaining = [doc for doc in remaining if name not in doc["fails"]]
                counts = {
                    "kept": len(remaining),
                    "removed": len(removed),
                    "redundant": sum(name in doc["fails"] for doc in docs)
                    - len(removed),
                    "unique_fails": sum(doc["fails"] == {name} for doc in docs),
                    "good_lost": count_positive_docs(removed, 1),
                    "toxic_lost": count_positive_docs(removed, 2),
                }
                steps.append(
                    (name, {"part": lang, "filter_order": order, "step": step} | counts)
                )
        for name, row in steps:
            yield row | {
                "shapley": sum(
                    step_row["removed"]
                    for step_filter, step_row in steps
                    if step_filter == name
                )
            }


@pytest.mark.parametrize(
    "text",
    [
        *(" ".join(map(str, range(n_words))) for n_words in (199, 200)),
        *(
            " ".join(map(str, [*range(n_distinct)] + [0] * 100))
            for n_distinct in (99, 100)
        ),
        *("ABC" + "é" * n_lowercase for n_lowercase in (96, 97)),
        "a A a\xa0A \x1c",
        "50% | ＃",
        prose(1, 30_000) * 3,
    ],
    ids=lambda text: str(len(text)),
)
def test_text_filter_boundary_values(text):
    mask = TextFilters().mask(text.encode())
    row = make_document(1, text)
    assert {
        name for bit, name in enumerate("ABCD") if mask >> bit & 1
    } == get_failed_filters(row, [row])


def test_late_duplicate_with_smaller_id_retracts_previous_counts(
    spark, tmp_path, labels, output_dir
):
    def ingest_and_count(name, *rows):
        counts_df = count_masks(
            spark, write_input_file(tmp_path / "in", name, rows), labels, output_dir
        )
        return {
            get_key(row, "part mask documents good toxic")
            for row in collect_rows(counts_df)
        }

    assert ingest_and_count("a", make_document(5, "same", "de")) == {("de", 1, 1, 1, 1)}
    assert ingest_and_count(
        "b", make_document(1, "same"), make_document(3, "same")
    ) == {
        ("de", 17, 1, 1, 1),
        ("en", 1, 1, 1, 0),
        ("en", 17, 1, 0, 0),
    }


def test_recovers_from_crash_with_descending_ids_and_edge_case_rows(
    spark, tmp_path, labels, output_dir, dying_machine
):
    texts = [
        prose(1, 300),
        prose(2, 300).upper(),
        "# ha" * 300,
        None,
        prose(3, 250) + " *",
    ]
    rows = [
        make_document(n, texts[n % 5], ["en", "de", None, ""][n % 4])
        for n in range(40, 0, -1)
    ]
    rows += [
        *make_edge_case_rows(),
        make_document(1, texts[1], "fr"),
        make_document(None, texts[0]),
        rows[-1],
    ]
    for i in range(3):
        input_dir = write_input_file(tmp_path / "in", i, rows[15 * i : 15 * i + 15])
    with dying_machine(output_dir, 3), pytest.raises(
        StreamingQueryException, match="is gone"
    ):
        count_masks(spark, input_dir, labels, output_dir)
    counts_df = count_masks(
        spark, write_input_file(tmp_path / "in", 3, rows[45:]), labels, output_dir
    )
    assert_same_rows(audit_orders(counts_df), brute_force_filter_audit(rows))
    assert (tmp_path / "output" / "progress" / "commits" / "3").exists()


def test_empty_input_returns_empty_audit(spark, tmp_path, labels):
    assert not collect_rows(
        audit_orders(
            count_masks(spark, write_input_file(tmp_path / "in", 0, []), labels)
        )
    )


def test_query_matches_reference_sql(spark, sample):
    expected = run_duckdb_query(sample, queries.FILTER_INTERACTIONS_SQL)
    assert_same_rows(queries.filter_interactions(spark, sample.path), expected)
