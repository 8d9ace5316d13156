import shutil
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    CORPUS_SCHEMA,
    make_document,
    create_corpus_df,
    make_edge_case_rows,
    prose,
    with_extras,
)
from tests.support import MANY_SMALL_TASKS, assert_same_rows, configured, collect_rows

STAGES = dict(corpus_pipeline.STAGES)
CLEAN = range(60)
JUNK = range(60, 80)
COPY = 80
NEAR_COPY = 81
LEAK = 82


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [prose(i, 300) for i in CLEAN] + [
        prose(i, 300).replace(" ", " ## ") for i in JUNK
    ]
    texts += [texts[0], texts[1] + " More.", f"{prose(LEAK, 260)} {prose('item', 40)}"]
    rows = [
        make_document(i, text, source=f"source{i % 3}") for i, text in enumerate(texts)
    ]
    labelled_ids = range(0, 80, 2)
    tables = {
        "documents": pa.Table.from_pylist(rows, CORPUS_SCHEMA),
        "labels": pa.table(
            {"doc_id": labelled_ids, "quality": [int(i in CLEAN) for i in labelled_ids]}
        ),
        "benchmark": pa.table({"item_id": [1], "text": [prose("item", 40)]}),
    }
    for name, table in tables.items():
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def read_stage_doc_ids(output_dir, stage):
    files = sorted(Path(output_dir, stage).glob("*/part-*"))
    return [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]


def test_pipeline_end_to_end_with_crash_recovery(
    spark, data_dir, output_dir, dying_machine
):
    with dying_machine(output_dir, after_commits=2), pytest.raises(OSError):
        corpus_pipeline.run(spark, data_dir, output_dir)
    output_rows = collect_rows(corpus_pipeline.run(spark, data_dir, output_dir))

    assert sorted(read_stage_doc_ids(output_dir, "quality")) == [
        *CLEAN,
        COPY,
        NEAR_COPY,
        LEAK,
    ]
    assert sorted(read_stage_doc_ids(output_dir, "near_duplicates")) == [*CLEAN, LEAK]
    assert sorted(read_stage_doc_ids(output_dir, "decontamination")) == [*CLEAN]
    mixed_ids = read_stage_doc_ids(output_dir, "mixing")
    assert Counter(doc_id % 3 for doc_id in mixed_ids) == {0: 40, 1: 33, 2: 17}
    assert [
        row["doc_id"] for row in sorted(output_rows, key=lambda row: row["start"])
    ] == mixed_ids
    assert_same_rows(corpus_pipeline.run(spark, data_dir, output_dir), output_rows)


@pytest.mark.concurrent
@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, name):
    assert (
        collect_rows(STAGES[name](spark, create_corpus_df(spark, []), data_dir)) == []
    )
    rows = collect_rows(
        STAGES[name](spark, create_corpus_df(spark, make_edge_case_rows()), data_dir)
    )
    output_counts = Counter(row["doc_id"] for row in rows)
    input_counts = Counter(row["doc_id"] for row in make_edge_case_rows())
    blank_ids = (100, 101, 102)
    assert {104, None, 106, 108} <= set(output_counts)
    assert name == "tokens" or all(
        row in map(with_extras, make_edge_case_rows()) for row in rows
    )
    if name == "quality":
        assert (output_counts[100], output_counts[106]) == (output_counts[101], 2)
    elif name == "near_duplicates":
        assert output_counts == input_counts - Counter([101, 102, 106, 107])
    elif name == "mixing":
        assert (
            not set(blank_ids) & set(output_counts) and max(output_counts.values()) == 2
        )
    else:
        assert output_counts == input_counts
    if name == "tokens":
        assert [row["n_tokens"] for row in rows if row["doc_id"] in blank_ids[:2]] == [
            1,
            1,
        ]


def test_mix_order_is_preserved_without_materialization(spark, data_dir):
    rows = [make_document(i, prose(i), source=f"source{i % 3}") for i in range(90)]
    mixed_df = STAGES["mixing"](spark, create_corpus_df(spark, rows), data_dir)
    with configured(spark, MANY_SMALL_TASKS):
        tokenized_df = STAGES["tokens"](spark, mixed_df, data_dir).orderBy("start")
    assert (
        tokenized_df.select("doc_id").collect() == mixed_df.select("doc_id").collect()
    )


def test_changed_input_invalidates_checkpoints(
    spark, data_dir, tmp_path, output_dir, monkeypatch
):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, lambda _, df, __: df) for name in "ab"]
    )
    input_dir = shutil.copytree(data_dir, tmp_path / "other")
    assert corpus_pipeline.run(spark, str(input_dir), output_dir).count() == LEAK + 1
    pq.write_table(
        pa.Table.from_pylist([make_document(1, "new")], CORPUS_SCHEMA),
        input_dir / "documents.parquet",
    )
    assert corpus_pipeline.run(spark, str(input_dir), output_dir).count() == 1
