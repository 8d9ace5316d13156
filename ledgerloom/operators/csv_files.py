"""Parse CSV files stored in a binary ``content`` column, using each file's own header."""

from __future__ import annotations

import codecs
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    nullif,
    posexplode_outer,
    reverse,
    size,
    when,
)

from ledgerloom.functions.characters import empty_to_null
from ledgerloom.functions.charsets import decode_utf8
from ledgerloom.functions.csv_text import (
    split_csv_blocks,
    split_csv_cells,
    extract_csv_header,
    split_csv_records,
    is_readable_csv,
)
from ledgerloom.operators.relational import exploded

LONG_FILE_BYTES = 1024 * 1024
PIECE_RECORDS = 5_000


def find_unreadable_files(files: DataFrame) -> DataFrame:
    """Return the unreadable files, with a ``reason`` column in place of ``content``."""
    content = col("content")
    reason = when(content.isNull(), "no_content").when(length(content) == 0, "empty")
    return (
        files.where(~is_readable_csv(content))
        .withColumn("reason", reason.otherwise("invalid_utf8"))
        .drop("content")
    )


def is_large_file() -> Column:
    return length("content") > LONG_FILE_BYTES


def in_pieces(files: DataFrame, is_csv: Column | bool = True) -> DataFrame:
    """Split large CSV files into smaller ones and rebalance all files across partitions.

    Each split repeats its file's header, and ``rows_before`` counts the preceding data rows, so
    only finding the split boundaries runs in a single task. All other files stay whole.
    """
    content = col("content")
    text = col("_text")
    split_index = col("_piece")
    other_columns = files.drop("content").columns
    should_split = is_large_file() & is_csv & is_readable_csv(content)
    # For an unsplit file, the prefix is the entire content and the body is empty. Each split is
    # prefixed with a byte-order mark so that its own first character is not mistaken for one.
    prefix = when(text.isNull(), content).otherwise(lit(codecs.BOM_UTF8))
    body = concat_ws("\r\n", when(split_index > 0, col("_header")), "_block").cast(
        "binary"
    )
    return (
        files.withColumn("_text", when(should_split, decode_utf8(content)))
        .withColumns({"_start": prefix, "_header": extract_csv_header(text)})
        .select(
            "*",
            posexplode_outer(split_csv_blocks(text, PIECE_RECORDS)).alias(
                "_piece", "_block"
            ),
        )
        .select(*other_columns, "_start", "_header", "_piece", "_block")
        .hint("rebalance")
        .select(
            *other_columns,
            concat("_start", body).alias("content"),
            greatest(split_index * PIECE_RECORDS - 1, lit(0)).alias("rows_before"),
        )
    )


def open_csv(files: DataFrame) -> DataFrame:
    """Parse each readable file into its ``header`` cells and data ``records``."""
    lines = col("_lines")
    return (
        files.where(is_readable_csv(col("content")))
        .withColumn("_lines", split_csv_records(decode_utf8(col("content"))))
        .withColumn("header", split_csv_cells(get(lines, 0)))
        .withColumn("records", F.slice(lines, 2, size(lines)))
        .drop("content", "_lines")
    )


def explode_records(parsed_files: DataFrame) -> DataFrame:
    """Explode parsed files or splits into one row per record, with ``cells`` and 1-based ``row_no``."""
    row_offset = col("rows_before") if "rows_before" in parsed_files.columns else 0
    return (
        exploded(parsed_files, "records", "_place", "_record")
        .withColumn("row_no", col("_place").cast("bigint") + row_offset + 1)
        .withColumn("cells", split_csv_cells(col("_record")))
        .drop("header", "records", "_place", "_record")
    )


def read_by_header(files: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Read data rows with one string column per ``column: header`` entry in ``headers``.

    Headers are matched exactly, in any position; for duplicate headers the last one is used. The
    other columns of ``files`` are repeated on each row.
    """
    reversed_header = reverse("header")

    def find_last_index(header: str) -> Column:
        position_from_end = nullif(array_position(reversed_header, header), lit(0))
        return (size("header") - position_from_end).cast("int")

    header_indices = {
        f"_at_{name}": find_last_index(header) for name, header in headers.items()
    }
    return explode_records(open_csv(files).withColumns(header_indices)).select(
        *files.drop("content", "rows_before").columns,
        "row_no",
        *(empty_to_null(get("cells", f"_at_{name}")).alias(name) for name in headers),
    )
