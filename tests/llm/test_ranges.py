from collections import Counter
from math import inf, nan

import pytest

from ledgerloom.llm.ranges import with_range_partition_id


def collect_ordered_range_ids(df, num_ranges):
    partitioned_df = with_range_partition_id(df, "order", num_ranges, ties=["id"])
    return [
        row.range
        for row in partitioned_df.orderBy("order", "id").select("range").collect()
    ]


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "order",
    [
        "-id",
        "if(id % 3 = 0, 777, id)",
        "if(id % 3 = 0, null, id)",
        "9000000000000000000 - id % 5",
    ],
    ids=["distinct", "a third tie", "a third null", "closer than doubles"],
)
def test_range_partitions_are_balanced_and_ordered(spark, order):
    range_ids = collect_ordered_range_ids(
        spark.range(30_000).selectExpr("id", f"{order} AS order"), 12
    )
    assert range_ids == sorted(range_ids)
    assert set(range_ids) == set(range(12))
    assert max(Counter(range_ids).values()) < 1.1 * 30_000 / 12


@pytest.mark.concurrent
@pytest.mark.parametrize("ranges", [1, 2, 7, 64])
def test_handles_special_floats_and_more_ranges_than_rows(spark, ranges):
    values = [None, nan, inf, -inf, 0.0, -0.0, 0.0, 1e-320, nan, None, 0.1 + 0.2, 0.3]
    df = spark.createDataFrame(enumerate(values), "id long, order double")
    range_ids = collect_ordered_range_ids(df, ranges)
    assert range_ids == sorted(range_ids) and range_ids[-1] < ranges
    assert len(set(range_ids)) == min(ranges, len(values))
    assert collect_ordered_range_ids(df.limit(0), ranges) == []


def test_range_bounds_are_not_parsed_per_row(spark, capsys):
    with_range_partition_id(spark.range(100), "id", 4).explain()
    assert "from_json" not in capsys.readouterr().out
