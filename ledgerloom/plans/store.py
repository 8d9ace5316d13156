"""Jobs that read the object store directly, without a work message."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from ledgerloom.conventions import OBJECT_KEY
from ledgerloom.functions.csv_text import is_readable_csv
from ledgerloom.operators import csv_files, storage
from ledgerloom.operators.column_aliases import (
    DECLARED_FIELDS,
    read_declared_records,
    map_headers_to_fields,
)
from ledgerloom.operators.encodings import guess_encodings
from ledgerloom.operators.relational import union_all
from ledgerloom.operators.sales import SALES_HEADERS
from ledgerloom.session import cached, checkpointed, run_concurrently
from ledgerloom.sources.inputs import read_repartitioned, read_table
from ledgerloom.sources.outputs import OutputFolder
from ledgerloom.sources.stores import StoreFormat, list_store


def list_storage_prefixes(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    store_format: StoreFormat = "parquet",
) -> DataFrame:
    """Count objects and bytes under each region, tier, business and data-type prefix."""
    return storage.aggregate_by_prefix(list_store(spark, data_dir, store, store_format))


def reconcile_store_registry(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    store_format: StoreFormat = "parquet",
) -> DataFrame:
    """Find unregistered objects, and registered files that are missing or differ in size."""
    objects = list_store(spark, data_dir, store, store_format)
    return storage.reconcile(objects, read_table(spark, data_dir, "file_registry"))


def read_sales_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse every version of each sales CSV file into raw string columns using its own header.

    Writes ``unreadable_sales_files``.
    """
    files = storage.filter_csv_objects(_read_objects(spark, data_dir), "sales")
    files = files.select("object_id", *OBJECT_KEY, "content")
    # Only large files are shuffled. A single scan finds both large and unreadable files.
    is_small_and_readable = is_readable_csv(col("content")) & ~csv_files.is_large_file()
    large_or_unreadable = checkpointed(files.where(~is_small_and_readable))
    OutputFolder(spark, output_dir).table("unreadable_sales_files").replace(
        _find_unreadable_files(large_or_unreadable)
    )
    parts = [files.where(is_small_and_readable)]
    large_files = large_or_unreadable.where(csv_files.is_large_file())
    if not large_files.isEmpty():
        parts.append(csv_files.in_pieces(large_files))
    rows = union_all(csv_files.read_by_header(part, SALES_HEADERS) for part in parts)
    return rows.drop(*OBJECT_KEY)


def decode_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every version of every text file from UTF-8, UTF-16 or Windows-1252."""
    files = storage.filter_text_objects(read_table(spark, data_dir, "stored_objects"))
    return storage.with_decoded_text(files).select(
        "object_id", "encoding", "text", length("text").cast("bigint").alias("n_chars")
    )


def guess_text_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the encoding of each text file that has no byte-order mark, with a confidence score."""
    return guess_encodings(storage.filter_text_objects(_read_objects(spark, data_dir)))


def map_column_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each header in the inventory and marketing files to its declared field, if any."""
    files = storage.filter_csv_objects(_read_objects(spark, data_dir), *DECLARED_FIELDS)
    return map_headers_to_fields(
        files.select("object_id", "data_type", "content")
    ).drop("data_type")


def load_inventory_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the current inventory CSV files into one table, mapping headers to a common schema.

    Writes ``stored_inventory``, ``unreadable_inventory_files`` and ``unmapped_inventory_headers``.
    """
    return _load_typed_csv(spark, data_dir, output_dir, "inventory")


def load_marketing_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the current campaign CSV files into one table, mapping headers to a common schema.

    Writes ``stored_marketing``, ``unreadable_marketing_files`` and ``unmapped_marketing_headers``.
    """
    return _load_typed_csv(spark, data_dir, output_dir, "marketing")


def _load_typed_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None, data_type: str
) -> DataFrame:
    output = OutputFolder(spark, output_dir)
    versions = storage.filter_csv_objects(
        read_table(spark, data_dir, "stored_objects"), data_type
    )
    current_versions = versions.join(
        storage.get_current_versions(versions), "object_id", "left_semi"
    )
    with cached(csv_files.in_pieces(current_versions)) as splits:
        contents = splits.select(
            "object_id", "business_id", "data_type", "content", "rows_before"
        )
        first_splits = splits.where(col("rows_before") == 0)
        unmapped_headers = map_headers_to_fields(first_splits).where(
            col("field_name").isNull()
        )
        records, *_ = run_concurrently(
            spark,
            lambda: output.publish(
                f"stored_{data_type}", read_declared_records(contents, data_type)
            ),
            lambda: output.table(f"unreadable_{data_type}_files").replace(
                _find_unreadable_files(first_splits)
            ),
            lambda: output.table(f"unmapped_{data_type}_headers").replace(
                unmapped_headers.select("object_id", "column_no", "header")
            ),
        )
    return records.select(
        "object_id", "row_no", *records.drop("object_id", "row_no").columns
    )


def _find_unreadable_files(files: DataFrame) -> DataFrame:
    return csv_files.find_unreadable_files(
        files.select("object_id", *OBJECT_KEY, "content")
    )


def _read_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "stored_objects")
