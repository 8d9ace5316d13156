"""List, read and write raw files by key on the executors.

Spark's built-in readers skip empty files and names that start with a dot or an underscore, and list
a whole folder to read one file. Tasks therefore access these files through Arrow's file systems.
"""

from __future__ import annotations

import errno
import io
import math
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import Any, BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, count_if, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from ledgerloom.operators.relational import checkpoint_with_metrics, union_all
from ledgerloom.sources.filesystem import Location

TASK_BYTES = 32 * 1024 * 1024
PAGE_ENTRIES = 10_000

_BATCH_BYTES = 16 * 1024 * 1024
_LISTING_SCHEMA = "key string, size bigint, modified timestamp, is_folder boolean"


@dataclass(frozen=True)
class Folder:
    """A folder on a shared disk, HDFS or an object store. Keys are paths relative to it."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Folder:
        return cls(
            re.sub("^s3[an]:", "s3:", quote(Location(spark, path).qualified(), ":/@"))
        )

    def listing(self, spark: SparkSession) -> DataFrame:
        """List all files breadth-first, returning their ``key``, ``size`` and ``modified`` time."""
        schema = to_arrow_schema(DataType.fromDDL(_LISTING_SCHEMA))

        def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(self.uri)
            for key in (key for batch in batches for key in batch["key"].to_pylist()):
                children = _iter_children(fs, f"{root}/{key}" if key else root)
                while page := list(islice(children, PAGE_ENTRIES)):
                    columns = [
                        [entry.path[len(root) + 1 :] for entry in page],
                        [entry.size for entry in page],
                        [entry.mtime for entry in page],
                        [entry.type == FileType.Directory for entry in page],
                    ]
                    yield pa.record_batch(columns, schema)

        level_dfs = []
        folders_df = spark.sql("SELECT '' AS key")
        pending_count = 1
        while pending_count:
            num_partitions = min(pending_count, spark.sparkContext.defaultParallelism)
            level_df, _, pending_count = checkpoint_with_metrics(
                folders_df.repartition(num_partitions, "key").mapInArrow(
                    list_entries, _LISTING_SCHEMA
                ),
                count_if("is_folder"),
            )
            level_dfs.append(level_df.where("NOT is_folder AND size IS NOT NULL"))
            folders_df = level_df.where("is_folder").select("key")
        return union_all(level_dfs).drop("is_folder")

    def size_of(self, key: Column | str) -> Column:
        """Return each key's file size, or null if the file is missing or the key escapes the folder."""

        def get_file_size(fs: FileSystem, root: str, key: str) -> int | None:
            if "\0" in key or {"", ".", ".."} & set(key.split("/")):
                return None
            try:
                entry = fs.get_file_info(f"{root}/{key}")
            except OSError as error:
                if error.errno == errno.ENAMETOOLONG:
                    return None
                raise
            return entry.size if entry.is_file else None

        return self._per_key(get_file_size, "bigint", key)

    def inspect(
        self,
        func: Callable[..., Any],
        result_type: str,
        key: str,
        *extra_columns: Column | str,
    ) -> Column:
        """Apply ``func`` to each key's open file, followed by the values of ``extra_columns``."""

        def apply_to_file(fs: FileSystem, root: str, key: str, *values: Any) -> Any:
            with _open(fs, f"{root}/{key}") as file:
                return func(file, *values)

        return self._per_key(apply_to_file, result_type, key, *extra_columns)

    def with_content(self, rows: DataFrame, key: str) -> DataFrame:
        """Replace ``spans``, a list of byte ranges in the file, with their concatenated ``content``.

        Rows are repartitioned before reading, so file contents are never shuffled.
        """

        def read_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(self.uri)
            for batch in batches:
                contents = []
                buffered_bytes = 0
                passthrough = batch.drop_columns("spans")
                for rows_read, row in enumerate(
                    batch.select([key, "spans"]).to_pylist(), 1
                ):
                    with fs.open_input_file(f"{root}/{row[key]}") as file:
                        parts = [
                            file.read_at(end - start, start)
                            for start, end in row["spans"]
                        ]
                    contents.append(b"".join(parts))
                    buffered_bytes += len(contents[-1])
                    if buffered_bytes >= _BATCH_BYTES or rows_read == len(batch):
                        batch_slice = passthrough.slice(
                            rows_read - len(contents), len(contents)
                        )
                        yield batch_slice.append_column(
                            "content", pa.array(contents, pa.binary())
                        )
                        contents, buffered_bytes = [], 0

        span_bytes = expr(
            "aggregate(spans, 0L, (total, span) -> total + span[1] - span[0])"
        )
        rows, _, total_bytes = checkpoint_with_metrics(rows, F.sum(span_bytes))
        cores = rows.sparkSession.sparkContext.defaultParallelism
        schema = (
            rows.drop("spans").withColumn("content", lit(None).cast("binary")).schema
        )
        repartitioned_df = rows.repartition(
            max(cores, math.ceil((total_bytes or 0) / TASK_BYTES)), *rows.columns
        )
        return repartitioned_df.mapInArrow(read_spans, schema)

    def put(self, files: DataFrame) -> None:
        """Write each row's ``content`` to its ``key``, atomically replacing any existing file."""

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(self.uri)
            fs.create_dir(root)
            for batch in batches:
                for file in batch.to_pylist():
                    temp_path = f"{root}/.{uuid4().hex}"
                    with fs.open_output_stream(temp_path) as stream:
                        stream.write(file["content"])
                    fs.move(temp_path, f"{root}/{file['key']}")
                yield batch.select(["key"])

        files.mapInArrow(write_files, "key string").write.format("noop").mode(
            "append"
        ).save()

    def _per_key(
        self, func: Callable[..., Any], result_type: str, *input_columns: Column | str
    ) -> Column:
        arrow_type = to_arrow_type(DataType.fromDDL(result_type))

        @arrow_udf(result_type)
        def apply_per_row(*columns: pa.Array) -> pa.Array:
            fs, root = FileSystem.from_uri(self.uri)
            rows = zip(*(column.to_pylist() for column in columns))
            return pa.array([func(fs, root, *row) for row in rows], arrow_type)

        return apply_per_row.asNondeterministic()(*input_columns)


def whole_file_spans(size: Column | str) -> Column:
    """Return a ``spans`` array with one byte range covering the whole file."""
    return array(array(lit(0), size))


def _iter_children(fs: FileSystem, path: str) -> Iterator[FileInfo]:
    """Yield a folder's entries, lazily if it is local. Arrow can only list remote folders eagerly."""
    if fs.type_name != "local":
        yield from fs.get_file_info(FileSelector(path))
        return
    with os.scandir(path) as entries:
        yield from (fs.get_file_info(entry.path) for entry in entries)


def _open(fs: FileSystem, path: str) -> BinaryIO:
    return io.BufferedReader(fs.open_input_file(path))
