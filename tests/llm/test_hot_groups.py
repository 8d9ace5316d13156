"""Test that skewed partitions are split when a third of the rows duplicate one row of one source."""

import pytest
from pyspark.sql.functions import col, format_string, lit, when

from ledgerloom.llm.decontamination import compute_benchmark_overlap
from ledgerloom.llm.quality import fit_text_classifier, score_quality
from ledgerloom.llm.simhash import find_near_duplicate_groups
from ledgerloom.llm.surrogates import replace_personal_data
from ledgerloom.operators import relational
from tests.llm.corpora import create_labels_df
from tests.support import (
    MANY_SMALL_TASKS,
    NO_BROADCASTS,
    LOW_SKEW_THRESHOLDS,
    configured,
    splits_skewed_partition,
)


@pytest.fixture
def docs(spark, monkeypatch):
    """Yield a skewed corpus with broadcast joins disabled. The email addresses are synthetic."""
    monkeypatch.setattr(relational, "MOST_BROADCAST_BYTES", 1)
    doc_id = when(col("id") % 3 == 0, 0).otherwise(col("id") % 200).alias("doc_id")
    text = format_string("write to person%d@example.com", "doc_id").alias("text")
    with configured(spark, NO_BROADCASTS | MANY_SMALL_TASKS | LOW_SKEW_THRESHOLDS):
        yield spark.range(0, 60_000, 1, 4).select(doc_id).select("doc_id", text)


def test_benchmark_overlap_handles_skew(spark, docs):
    items_df = spark.createDataFrame([(1, "write to person0")], ["item_id", "text"])
    assert splits_skewed_partition(compute_benchmark_overlap(docs, items_df), "doc_key")


def test_near_duplicate_grouping_handles_skew(docs):
    assert splits_skewed_partition(find_near_duplicate_groups(docs), "node")


def test_quality_scoring_handles_skew(spark, docs):
    classifier = fit_text_classifier(docs, create_labels_df(spark, []))
    assert splits_skewed_partition(
        score_quality(docs, classifier, "doc_id", lit("")), "host"
    )


def test_pii_replacement_handles_skew(docs):
    assert splits_skewed_partition(replace_personal_data(docs), "doc_key")
