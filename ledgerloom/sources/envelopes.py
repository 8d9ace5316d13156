"""Folders of queue envelopes, ``{"Records": [...]}``, of which a file may hold any number.

In JSON, a brace, a quote and a letter can only open an object: within a string the quote would end
it, and no letter may follow that. An object inside another value comes after ``[``, ``,`` or ``:``.
So any other such place starts an envelope, which a task can tell from a few bytes around it. A long
file is thus read by ranges that need nothing from each other, and a damaged envelope does not take
the rest of its file with it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import pairwise
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    from_json,
    inline_outer,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from ledgerloom.functions.json_values import is_json
from ledgerloom.operators.relational import exploded
from ledgerloom.session import get_shuffle_partitions
from ledgerloom.sources.folders import Folder, whole_file_spans

ENVELOPE_SCHEMA = "Records array<struct<messageId: string, body: string>>"
RANGE_BYTES = 8 * 1024 * 1024

_UTF8_BOM = rb"\xef\xbb\xbf"
_WHITESPACE = rb"(?:[ \t\r\n]|%s){0,1024}" % _UTF8_BOM
# Matches the last byte before an envelope, ignoring whitespace and byte-order marks.
_ENVELOPE_BOUNDARY = re.compile(
    rb'[^ \t\r\n\[,:](?=%s\{%s"\w)(?<!%s)' % (_WHITESPACE, _WHITESPACE, _UTF8_BOM)
)
_SEARCH_WINDOW_BYTES = 64 * 1024
_CONTEXT_BYTES = 8 * 1024

_NOT_SPACE = re.compile(r"[^ \t\r\n\ufeff]")
_VALUES_TYPE = pa.list_(pa.struct({"at": pa.int64(), "text": pa.string()}))


def read_envelopes(
    spark: SparkSession, location: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read all envelope files under a folder, returning one delivery per ``Records`` element.

    ``received_at`` is the file's modification time. ``delivery_id`` is stable across runs and
    increases with position in the file. Content that is not a valid envelope becomes a delivery with
    the raw text as its body, so it is quarantined rather than dropped. ``range_bytes`` only affects
    performance; a single envelope is always read by one task.
    """

    @arrow_udf("array<struct<at: bigint, text: string>>")
    def split_json_values(contents: pa.Array) -> pa.Array:
        return pa.array(
            [list(iter_split_values(content)) for content in contents.to_pylist()],
            _VALUES_TYPE,
        )

    text = col("text")
    fallback_record = struct(
        lit(None).cast("string").alias("messageId"), text.alias("body")
    )
    records = when(is_json(text), from_json(text, ENVELOPE_SCHEMA)["Records"])
    values_df = _read_splits(spark, Folder.at(spark, location), range_bytes).select(
        (shiftrightunsigned(xxhash64("key"), 2) + col("start")).alias("first_id"),
        "modified",
        inline_outer(split_json_values("content")),
    )
    return exploded(
        values_df, coalesce(records, array(fallback_record)), "place", "record"
    ).select(
        (col("first_id") + col("at") + col("place")).alias("delivery_id"),
        col("record.messageId").alias("message_id"),
        col("modified").alias("received_at"),
        col("record.body").alias("body"),
    )


def own_span(file: BinaryIO, start: int, end: int, size: int) -> list[int] | None:
    """Align a byte range forward to envelope boundaries, or return None if it contains no boundary."""
    split_start = _find_first_boundary(file, start, end) if start else 0
    return (
        None
        if split_start is None
        else [split_start, _find_first_boundary(file, end, size) or size]
    )


def iter_split_values(content: bytes) -> Iterator[tuple[int, str]]:
    """Yield ``(offset, text)`` for each JSON value or unparseable fragment in a split."""
    boundaries = [
        0,
        *(match.end() for match in _ENVELOPE_BOUNDARY.finditer(content)),
        len(content),
    ]
    for start, end in pairwise(boundaries):
        for offset, text in _iter_json_values(
            content[start:end].decode(errors="replace")
        ):
            yield start + offset, text


def _read_splits(spark: SparkSession, folder: Folder, range_bytes: int) -> DataFrame:
    """Read every file as envelope-aligned splits, each with its ``start`` offset and ``content``."""
    size = col("size")
    start = col("start")
    span = col("span")
    files_df = folder.listing(spark)
    end = least(start + range_bytes, size)
    large_file_splits_df = (
        files_df.where(size > range_bytes)
        .withColumn("start", explode(sequence(lit(0), size - 1, lit(range_bytes))))
        .repartition(get_shuffle_partitions(spark), "key", "start")
        .withColumn(
            "span", folder.inspect(own_span, "array<bigint>", "key", start, end, size)
        )
        .where(span.isNotNull())
        .select("key", "modified", array(span).alias("spans"))
    )
    small_files_df = files_df.where(size <= range_bytes).select(
        "key", "modified", whole_file_spans(size)
    )
    splits_df = large_file_splits_df.union(small_files_df).withColumn(
        "start", col("spans")[0][0]
    )
    return folder.with_content(splits_df, "key")


def _find_first_boundary(file: BinaryIO, start: int, end: int) -> int | None:
    """Return the offset just after the first byte in the range that precedes an envelope, or None."""
    for window_start in range(start, end, _SEARCH_WINDOW_BYTES):
        lookbehind = min(window_start, _CONTEXT_BYTES)
        length = min(_SEARCH_WINDOW_BYTES, end - window_start)
        file.seek(window_start - lookbehind)
        match = _ENVELOPE_BOUNDARY.search(
            file.read(lookbehind + length + _CONTEXT_BYTES), lookbehind
        )
        if match and match.start() < lookbehind + length:
            return window_start - lookbehind + match.end()
    return None


def _iter_json_values(text: str) -> Iterator[tuple[int, str]]:
    """Yield ``(offset, text)`` for each concatenated JSON value, then any unparseable remainder."""
    start, decoder = 0, json.JSONDecoder()
    while match := _NOT_SPACE.search(text, start):
        try:
            _, end = decoder.raw_decode(text, match.start())
        except (ValueError, RecursionError):
            end = len(text)
        yield match.start(), text[match.start() : end]
        start = end
    if not start:
        yield 0, text
