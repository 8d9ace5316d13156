"""Tests that sales rows are deduplicated in fixed-size tasks."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import input_file_name, spark_partition_id

from ledgerloom.operators import sales as operators
from ledgerloom.plans import sales
from ledgerloom.sources.inputs import read_table
from tests.support import (
    NO_BROADCASTS,
    Tables,
    configured,
    make_timestamp,
    get_query_plan,
)

ROW_NUMBERS = [None, *range(0, 400_000, 100)]


@pytest.fixture
def long_upload(spark, tmp_path):
    """Write an upload that repeats one synthetic sale twice for each row number."""
    upload = {
        "business_id": "acme",
        "upload_timestamp": make_timestamp(),
        "file_name": "sales.csv",
    }
    sale = dict.fromkeys(operators.SALES_HEADERS, "2") | {"sale_date": "2025-01-01"}
    return Tables.write(
        tmp_path / "input",
        raw_sales_rows=[upload | sale | {"row_no": row_no} for row_no in ROW_NUMBERS]
        * 2,
        file_registry=[upload | {"status": "Received"}],
    )


@pytest.mark.parametrize(
    "job, task",
    [
        (sales.load_sales_records, input_file_name),
        (sales.clean_sales_rows, spark_partition_id),
    ],
)
def test_task_size_stays_bounded_for_large_upload(
    spark, long_upload, monkeypatch, job, task
):
    monkeypatch.setattr(operators, "ROWS_PER_TASK", 200, raising=False)
    with configured(spark, NO_BROADCASTS):
        row_numbers, task_ids = zip(
            *job(spark, long_upload.path).select("row_no", task()).collect()
        )
    assert Counter(row_numbers) == Counter(ROW_NUMBERS)
    assert max(Counter(task_ids).values()) <= 400


def test_registry_context_join_avoids_second_shuffle(spark, long_upload):
    raw_df = read_table(spark, long_upload.path, "raw_sales_rows")
    contexts_df = operators.get_block_contexts(
        raw_df, read_table(spark, long_upload.path, "file_registry")
    )
    deduped_df = operators.deduplicate_by_block(raw_df, 37 * operators.ROWS_PER_TASK)
    with configured(spark, NO_BROADCASTS):
        plan = get_query_plan(
            operators.with_registry_context(
                operators.validate_sales_rows(deduped_df), contexts_df
            )
        )
    (shuffle,) = re.findall(r"Exchange\nInput.*\bproduct#.*\nArguments: (.*)", plan)
    assert ", 37), REPARTITION_BY_NUM" in shuffle
