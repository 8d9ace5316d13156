"""Worker processors for each file type, and the final processing outcome of each file.

Each processor takes the output of ``fetch_files`` and filters it to the files it handles.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, lit, size, when

from ledgerloom.conventions import FAILED, ROUTED, UPLOAD_KEY
from ledgerloom.functions.csv_text import is_readable_csv
from ledgerloom.operators import chunking, long_texts
from ledgerloom.operators.cleaning import CleaningConfig
from ledgerloom.operators.column_aliases import read_declared_records
from ledgerloom.operators.csv_files import open_csv, read_by_header
from ledgerloom.operators.routing import UNRECOGNIZED_TYPE, WORKER_ROUTES
from ledgerloom.operators.sales import (
    ROW_COUNTS,
    SALES_HEADERS,
    validate_sales_rows,
    load_status,
)
from ledgerloom.operators.storage import with_decoded_text

UNSUPPORTED_FORMAT = "UNSUPPORTED_FORMAT"
NOT_FOUND = "NOT_FOUND"
UNREADABLE = "UNREADABLE"
INVALID_MESSAGE = "INVALID_MESSAGE"

FILE_CONTEXT_COLUMNS = [
    "business_region",
    "subscription_type",
    "data_type",
    "file_format",
]
FILE_METADATA_COLUMNS = ["s3_key", "file_size", "data_type", "file_format"]
OUTCOME_COLUMNS = [
    *UPLOAD_KEY,
    *FILE_METADATA_COLUMNS,
    "status",
    "error_code",
    *ROW_COUNTS,
]

# Takes files and an is-CSV predicate; returns those that exist, with ``content`` and ``rows_before``.
# Large CSV files are returned in splits, and large texts in the ranges that ``long_texts`` expects.
FileFetcher = Callable[[DataFrame, Column], DataFrame]


def is_csv() -> Column:
    return col("file_format") == "csv"


def is_text() -> Column:
    return col("file_format") == "txt"


def is_supported() -> Column:
    return is_csv() | is_text()


def is_sales_csv() -> Column:
    return is_csv() & (col("data_type") == "sales")


def fetch_files(files: DataFrame, fetcher: FileFetcher) -> DataFrame:
    """Fetch the contents of files in a supported format. Large files span multiple rows."""
    return fetcher(files.where(is_supported()), is_csv())


def process_sales(fetched: DataFrame) -> DataFrame:
    """Parse and validate the rows of sales CSV files, including the message context columns."""
    files = fetched.where(is_sales_csv()).select(
        *UPLOAD_KEY,
        "business_region",
        "subscription_type",
        col("announced_status").alias("status"),
        "s3_key",
        "content",
        "rows_before",
    )
    return validate_sales_rows(read_by_header(files, SALES_HEADERS))


def process_typed_csv(fetched: DataFrame, data_type: str) -> DataFrame:
    """Parse the records of CSV files with the given ``data_type`` (inventory or marketing)."""
    files = fetched.where(is_csv()).select(
        *UPLOAD_KEY, "data_type", "content", "rows_before"
    )
    return read_declared_records(files, data_type)


def process_texts(
    fetched: DataFrame, config: CleaningConfig, vocabulary: DataFrame | None = None
) -> DataFrame:
    """Split text files of any size into cleaned chunks, including the message context columns."""
    texts = fetched.where(is_text())
    context_cols = [*UPLOAD_KEY, *FILE_CONTEXT_COLUMNS]
    is_whole_file = col("range_start").isNull()
    whole_files = with_decoded_text(texts.where(is_whole_file)).select(
        *context_cols, "text"
    )
    ranges = texts.where(~is_whole_file).select(
        *context_cols, "content", *long_texts.RANGE_COLUMNS
    )
    chunks = chunking.clean_chunks(whole_files, config, vocabulary)
    if ranges.isEmpty():
        return chunks
    return chunks.unionByName(long_texts.clean_chunks(ranges, config, vocabulary))


def count_other_csv_rows(fetched: DataFrame) -> DataFrame:
    """Return row counts for non-sales CSV files, whose rows are never rejected."""
    return _as_fully_stored_counts(
        open_csv(fetched.where(is_csv() & ~is_sales_csv())), size("records")
    )


def count_chunks(chunks: DataFrame) -> DataFrame:
    """Return row counts for text files, counting each chunk as one row."""
    return _as_fully_stored_counts(chunks, lit(1))


def file_outcomes(
    files: DataFrame, fetched: DataFrame, *count_dfs: DataFrame
) -> DataFrame:
    """Add row counts, ``error_code`` and the final ``status`` to each file sent to a worker."""
    is_readable = when(is_csv(), is_readable_csv(col("content"))).otherwise(True)
    metrics = fetched.select(
        *UPLOAD_KEY,
        is_readable.alias("_is_readable"),
        *(lit(0).alias(name) for name in ROW_COUNTS),
    )
    for count_df in count_dfs:
        metrics = metrics.unionByName(count_df, allowMissingColumns=True)
    file_metrics = metrics.groupBy(*UPLOAD_KEY).agg(
        bool_and("_is_readable").alias("_is_readable"),
        *(F.sum(name).alias(name) for name in ROW_COUNTS),
    )
    error_code = (
        when(~is_supported(), UNSUPPORTED_FORMAT)
        .when(col("_is_readable").isNull(), NOT_FOUND)
        .when(~col("_is_readable"), UNREADABLE)
    )
    return (
        files.join(file_metrics, UPLOAD_KEY, "left")
        .fillna(0, ROW_COUNTS)
        .withColumn("error_code", error_code)
        .withColumn(
            "status", when(col("error_code").isNull(), load_status()).otherwise(FAILED)
        )
        .drop("_is_readable")
    )


def resolve_final_outcomes(
    routed_files: DataFrame, processed_files: DataFrame
) -> DataFrame:
    """Resolve each file's outcome from its worker's result, falling back to the router's status.

    A routed file with no worker result is marked as failed because its work message was invalid.
    """
    worker_outcomes = processed_files.select(
        *UPLOAD_KEY, col("status").alias("_final"), "error_code", *ROW_COUNTS
    )
    is_rejected = (col("status") == ROUTED) & col("_final").isNull()
    has_no_route = col("route").isNull()
    error_code = when(is_rejected, INVALID_MESSAGE).when(
        has_no_route, UNRECOGNIZED_TYPE
    )
    return (
        routed_files.join(worker_outcomes, UPLOAD_KEY, "left")
        .fillna(0, ROW_COUNTS)
        .withColumns(
            {
                "status": when(is_rejected, FAILED).otherwise(
                    coalesce("_final", "status")
                ),
                "error_code": error_code.otherwise(col("error_code")),
            }
        )
        .drop("_final")
    )


def rejection_reason() -> Column:
    """Return the error code for a file from the router that no worker accepts, otherwise null."""
    type_error = when(~col("data_type").isin(WORKER_ROUTES), UNRECOGNIZED_TYPE)
    return type_error.when(col("file_size") <= 0, INVALID_MESSAGE)


def build_rejected_outcomes(files: DataFrame) -> DataFrame:
    """Build failed outcomes for the files that have a ``rejection_reason``."""
    zero_counts = {name: lit(0).cast("bigint") for name in ROW_COUNTS}
    return files.where(rejection_reason().isNotNull()).withColumns(
        {**zero_counts, "error_code": rejection_reason(), "status": lit(FAILED)}
    )


def _as_fully_stored_counts(df: DataFrame, row_count: Column) -> DataFrame:
    return df.select(
        *UPLOAD_KEY, row_count.alias("rows_read"), row_count.alias("rows_stored")
    )
