import re
from collections import Counter
from itertools import accumulate, cycle

import pytest

from ledgerloom.llm.curriculum import (
    mix_sources,
    plan_mix,
    assign_schedules_round_robin,
)
from ledgerloom.llm.queries import training_mix
from tests.llm.corpora import (
    make_document,
    create_corpus_df,
    make_edge_case_rows,
    prose,
    read_table_rows,
    with_extras,
)
from tests.support import assert_same_rows, group_rows, collect_rows


def size_of(row):
    return len(re.findall(r"[^\x20\x09-\x0D]+", row["text"] or ""))


def compute_expected_targets(sizes):
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    targets, remaining_budget = {}, 1.5 * sum(sizes.values())
    while weights:
        allocations = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped = {
            name: 2 * sizes[name]
            for name in allocations
            if allocations[name] > 2 * sizes[name]
        }
        targets |= capped or allocations
        remaining_budget -= sum(capped.values())
        weights = {
            name: weight for name, weight in weights.items() if name not in targets
        }
    return targets


def assert_meets_targets(plan, rows):
    rows_by_source = group_rows(rows, "source")
    sizes = {
        source: sum(map(size_of, source_rows))
        for (source,), source_rows in rows_by_source.items()
    }
    targets = compute_expected_targets(sizes)
    assert Counter((row["doc_id"], row["size"]) for row in plan) == Counter(
        (row["doc_id"], size_of(row)) for row in rows
    )
    for (source,), source_rows in group_rows(plan, "source").items():
        deviation = sum(row["taken"] for row in source_rows) - targets[source]
        assert abs(deviation) <= max(row["size"] for row in source_rows) / 2
        for row in source_rows:
            assert row["source_size"] == sizes[source]
            assert row["target"] == pytest.approx(targets[source])
            assert (
                row["taken"] == len(row["positions"]) * row["size"] <= 2 * row["size"]
            )


def create_schedules_df(spark, *rows):
    return spark.createDataFrame(list(rows), "source string, weights array<double>")


def test_query_meets_source_targets(spark, sample):
    assert_meets_targets(
        collect_rows(training_mix(spark, sample.path)),
        read_table_rows(sample, "documents"),
    )


def test_plan_for_edge_case_rows_is_independent_of_partitioning(spark):
    sources = cycle(["a", "B", "é", "", None, "a", "😀", "\uffff"])
    rows = [make_document(i, prose(i, 20 + i), source=next(sources)) for i in range(80)]
    rows += [*make_edge_case_rows(), make_document(99, "", source="wordless")]
    plan, repartitioned_plan = (
        collect_rows(plan_mix(docs, assign_schedules_round_robin(docs)))
        for docs in (create_corpus_df(spark, rows, 1), create_corpus_df(spark, rows, 5))
    )
    assert_meets_targets(plan, list({row["doc_id"]: row for row in rows}.values()))
    assert_same_rows(repartitioned_plan, plan)


def test_mix_order_follows_schedules(spark):
    sources = cycle(["fading", "rising", "unscheduled"])
    rows = [make_document(i, prose(i, 10), source=next(sources)) for i in range(1200)]
    docs = create_corpus_df(spark, rows)
    schedules_df = create_schedules_df(
        spark, ("fading", [2.0, 1.0, 0.0]), ("rising", [0.0, 1.0, 2.0])
    )
    mixed_rows = collect_rows(mix_sources(docs, schedules_df, share=1.0))

    assert len(mixed_rows) == 1200
    assert all(row == with_extras(rows[row["doc_id"]]) for row in mixed_rows)
    cumulative_fading_counts = accumulate(
        row["source"] == "fading" for row in mixed_rows
    )
    for n_rows, n_fading in enumerate(cumulative_fading_counts, 1):
        assert n_fading == pytest.approx(n_rows - n_rows**2 / 2400, abs=1)
    plan = collect_rows(plan_mix(docs, schedules_df, share=1.0))
    positions = sorted(position for row in plan for position in row["positions"])
    assert positions == pytest.approx(range(5, 12_000, 10), abs=10)


def test_source_is_not_sampled_while_weight_is_zero(spark):
    rows = [
        make_document(i, prose(i, 10), source="late" if i % 2 else "even")
        for i in range(200)
    ]
    schedules_df = create_schedules_df(
        spark, ("even", [1.0, 1.0, 1.0]), ("late", [0.0, 0.0, 4.0])
    )
    mixed_rows = collect_rows(
        mix_sources(create_corpus_df(spark, rows), schedules_df, share=1.0)
    )
    assert [row["source"] for row in mixed_rows].index("late") >= 50


@pytest.mark.parametrize(
    "faulty", [("b", [1.0]), ("b", [1.0, -1.0]), ("b", None), ("a", [2.0, 2.0])]
)
def test_rejects_invalid_schedules(spark, faulty):
    with pytest.raises(ValueError, match="one schedule"):
        plan_mix(
            create_corpus_df(spark, []),
            create_schedules_df(spark, ("a", [1.0, 1.0]), faulty),
        )


def test_empty_input_returns_empty_plan(spark):
    docs = create_corpus_df(spark, [])
    assert collect_rows(plan_mix(docs, assign_schedules_round_robin(docs))) == []
