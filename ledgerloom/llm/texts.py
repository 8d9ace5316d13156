"""Helpers for passing texts to Python in Arrow batches and iterating over long texts in slices."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 16

_ROWS_PER_SLICE = 128
_WHITE_SPACE = re.compile(rb"\s")

Item = TypeVar("Item")


def as_bytes(text: Column | str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def as_string(text: Column | str = "text") -> Column:
    """Return the text with invalid UTF-8 sequences replaced, treating null as empty."""
    return make_valid_utf8(coalesce(text, lit("")))


def apply_per_row(
    func: Callable[..., Any], result_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` to each row in an Arrow UDF, converting only a few rows to Python at a time."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @arrow_udf(result_type)
    def apply_to_batch(*arrays: pa.Array) -> pa.Array:
        results = [
            pa.array(list(map(func, *chunk)), arrow_type)
            for chunk in _iter_array_slices(arrays)
        ]
        return pa.concat_arrays(results)

    return apply_to_batch(*columns)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for chunk in _iter_array_slices(batch.columns):
            yield from zip(*chunk)


def batch_by_size(
    items: Iterable[Item], size_of: Callable[[Item], int], target_size: int
) -> Iterator[list]:
    """Batch consecutive items, yielding each batch once its total size reaches ``target_size``."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_of(item)
        if size >= target_size:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def byte_slices(text: bytes, window: int) -> Iterator[tuple[int, bytes]]:
    """Yield (offset, slice) pairs such that every ``window``-byte span is in exactly one slice."""
    for start in range(0, len(text) - window + 1, SLICE_BYTES):
        yield start, text[start : start + SLICE_BYTES + window - 1]


def word_slices(text: bytes, window: int = 1) -> Iterator[tuple[int, list[bytes]]]:
    """Yield (word offset, words) pairs such that every ``window``-word span is in exactly one list.

    Words are split on ASCII whitespace. A final list is always yielded and ends with the last word.
    """
    word_offset, overlap, start = 0, [], 0
    while separator := _WHITE_SPACE.search(text, start + SLICE_BYTES):
        words = overlap + text[start : separator.end()].split()
        yield word_offset, words
        overlap = words[max(len(words) - window + 1, 0) :]
        word_offset = word_offset + len(words) - len(overlap)
        start = separator.end()
    yield word_offset, overlap + text[start:].split()


def shingles(words: list[bytes], length: int) -> Iterator[bytes]:
    """Return an iterator over all n-grams of ``length`` words, joined by spaces."""
    return map(b" ".join, zip(*(words[offset:] for offset in range(length))))


def _iter_array_slices(arrays: Iterable[pa.Array]) -> Iterator[list[list]]:
    arrays = list(arrays)
    for start in range(0, len(arrays[0]), _ROWS_PER_SLICE):
        yield [array.slice(start, _ROWS_PER_SLICE).to_pylist() for array in arrays]
