"""Test helpers for reading, writing and comparing small tables."""

import io
import json
import math
import re
from collections import defaultdict
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta, timezone
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.sources.schemas import TABLE_SCHEMAS

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
MANY_SMALL_TASKS = {
    "spark.sql.shuffle.partitions": "12",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
LOW_SKEW_THRESHOLDS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


class Tables:
    """A directory of Parquet input tables, each lazily loaded into a list-of-dicts attribute."""

    def __init__(self, folder):
        self.path = str(folder)

    @classmethod
    def write(cls, folder, **tables):
        Path(folder).mkdir(parents=True, exist_ok=True)
        for name, rows in tables.items():
            write_rows(f"{folder}/{name}.parquet", name, rows)
        return cls(folder)

    def __getattr__(self, name):
        if name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        setattr(self, name, pq.read_table(f"{self.path}/{name}.parquet").to_pylist())
        return getattr(self, name)


def write_rows(path, table_name, rows):
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def make_timestamp(days=0, seconds=0):
    return datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(
        days=days, seconds=seconds
    )


def collect_rows(df):
    """Collect a DataFrame as a list of dicts, converting timestamp columns to UTC."""
    return [
        {
            name: (
                value.astimezone(timezone.utc) if isinstance(value, datetime) else value
            )
            for name, value in row.items()
        }
        for row in df.toArrow().to_pylist()
    ]


@cache
def result_of(spark, tables, job):
    """Run a job with its default options and return its rows, cached across tests."""
    return collect_rows(job(spark, tables.path))


def run_duckdb_query(tables, query):
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_path in Path(tables.path).glob("*.parquet"):
            conn.read_parquet(str(table_path)).create_view(table_path.stem)
        result = conn.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def read_json_lines(folder):
    """Read all JSON Lines records under a directory without Spark, as an external reader would."""
    return [
        json.loads(line) | {"folder": file.parent.name}
        for file in Path(folder).rglob("*.json")
        for line in file.read_bytes().splitlines()
    ]


@contextmanager
def configured(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def splits_skewed_partition(df, join_key):
    """Run a query and return whether AQE split a skewed partition in a join on ``join_key``."""
    assert df.collect()
    executed_plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search(rf"Join\(skew=true\) \[[^]]*\b{join_key}#", executed_plan))


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_scanned_rows(df):
    """Run a query and return the total number of rows read by its Parquet scans."""

    def count_subtree_rows(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_subtree_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_subtree_rows(node.plan())
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            count_subtree_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_subtree_rows(df._jdf.queryExecution().executedPlan())


def select_columns(row, columns):
    return {name: row[name] for name in columns.split()}


def get_key(row, key_columns):
    return tuple(row[name] for name in key_columns.split())


def group_rows(rows, key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[get_key(row, key_columns)].append(row)
    return groups


def get_latest_by_key(rows, key_columns, order_by):
    """Map each key to the row with the greatest values in the ``order_by`` columns."""
    return {
        key: max(group, key=lambda row: get_key(row, order_by))
        for key, group in group_rows(rows, key_columns).items()
    }


def assert_same_rows(actual, expected):
    """Assert that rows match, ignoring row order but not column order. Floats use a tolerance."""
    actual = sorted(
        actual if isinstance(actual, list) else collect_rows(actual), key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in expected_row
            if not _is_close(actual_row[name], expected_row[name])
        }
        assert not differences, f"(found, wanted) {differences} in {expected_row}"
    assert len(actual) == len(expected)


def assert_job_matches(spark, tables, job, reference_module):
    """Assert that a job's output matches the same-named function in ``reference_module``."""
    expected = list(getattr(reference_module, job.__name__)(tables))
    assert expected
    assert_same_rows(job(spark, tables.path), expected)


def _sort_key(row):
    return [
        (value is None, str(value))
        for value in row.values()
        if not isinstance(value, (float, list, dict))
    ]


def _is_close(found, wanted):
    if type(found) is not type(wanted):
        return False
    if isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(wanted, dict):
        return list(found) == list(wanted) and all(
            map(_is_close, found.values(), wanted.values())
        )
    return found == wanted
