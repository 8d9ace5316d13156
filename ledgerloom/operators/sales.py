"""Parsing and validation of raw sales rows into typed records, with a reason for each rejection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    shiftright,
    struct,
    when,
)

from ledgerloom.conventions import (
    PARTIALLY_PROCESSED,
    PROCESSED,
    ROW_KEY,
    SKIPPED,
    UPLOAD_KEY,
)
from ledgerloom.functions.cells import number_or_zero, parse_date
from ledgerloom.functions.characters import is_blank, trim_to_null
from ledgerloom.functions.columns import (
    all_not_null,
    prevent_pushdown,
    get_matching_names,
)
from ledgerloom.operators.relational import latest_per_key

# Maps each sales column to its header in the source file.
SALES_HEADERS = {
    "sale_date": "Date",
    "category": "Category",
    "product": "Product",
    "price": "Price",
    "quantity": "Quantity",
    "total_sales": "Total Sales",
    "customer_id": "Customer ID",
    "payment_method": "Payment Method",
}
# Required fields, in the order they are reported when missing.
REQUIRED_FIELDS = [
    "product",
    "customer_id",
    "total_sales",
    "quantity",
    "payment_method",
    "price",
    "sale_date",
]
NUMERIC_FIELDS = ["price", "quantity", "total_sales"]
SALE_COLUMNS = [
    "product",
    "customer_id",
    *NUMERIC_FIELDS,
    "payment_method",
    "sale_date",
]
RECORD_COLUMNS = [
    *ROW_KEY,
    "business_region",
    "subscription_type",
    *SALE_COLUMNS,
    "status",
]

# Re-uploading a file under the same name writes to the same line keys.
FILE_KEY = ["business_id", "file_name"]
LINE_KEY = [*FILE_KEY, "row_no"]
LINE_COLUMNS = [*LINE_KEY, "upload_timestamp", *SALE_COLUMNS]

MISSING_FIELDS = "missing_fields"
INVALID_DATE = "invalid_date"
QUANTITY_OUT_OF_RANGE = "quantity_out_of_range"
UNREGISTERED = "unregistered_upload"

ROW_COUNTS = ["rows_read", "rows_skipped", "rows_failed", "rows_stored"]

ROWS_PER_TASK = 250_000

# Rows are partitioned in blocks of 4,096 row numbers to spread a large upload across tasks.
BLOCK = "row_block"
_BLOCK_BITS = 12
_BLOCK_KEY = [*UPLOAD_KEY, BLOCK]


def deduplicate_rows(
    rows: DataFrame, row_count: int, keys: Sequence[str] = ROW_KEY
) -> DataFrame:
    """Repartition by ``keys`` and deduplicate, scaling partitions to the estimated ``row_count``.

    A plain ``distinct`` first holds a whole input split in memory, where rows take many times
    their size on disk. Repartitioning defers deduplication until after the shuffle.
    """
    tasks = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        -(-row_count // ROWS_PER_TASK),
    )
    return rows.repartition(tasks, *keys).distinct()


def deduplicate_by_block(rows: DataFrame, row_count: int) -> DataFrame:
    """Add the ``BLOCK`` column and deduplicate, keeping each block in a single partition."""
    return deduplicate_rows(_with_block(rows), row_count, _BLOCK_KEY)


def with_trimmed_fields(rows: DataFrame) -> DataFrame:
    """Trim the required fields and convert blank values to null."""
    return rows.withColumns({name: trim_to_null(col(name)) for name in REQUIRED_FIELDS})


def validate_sales_rows(rows: DataFrame) -> DataFrame:
    """Parse each row's fields and add a rejection ``reason``, which is null for valid rows.

    An invalid number becomes 0.0 without rejecting the row; an invalid date becomes null.
    Rejected rows keep their original values in ``raw``.
    """
    quantity = col("quantity")
    reason = (
        when(~col("_is_complete"), MISSING_FIELDS)
        .when(col("sale_date").isNull(), INVALID_DATE)
        .when((quantity <= -(2**31) - 1) | (quantity >= 2**31), QUANTITY_OUT_OF_RANGE)
    )
    return (
        with_trimmed_fields(rows.withColumn("raw", struct(*SALES_HEADERS)))
        .withColumns(
            {
                "_is_complete": all_not_null(REQUIRED_FIELDS),
                "sale_date": parse_date(col("sale_date")),
                **{name: number_or_zero(col(name)) for name in NUMERIC_FIELDS},
            }
        )
        .withColumn("reason", prevent_pushdown(reason))
        .withColumn("raw", when(col("reason").isNotNull(), col("raw")))
        .drop("_is_complete", "category")
    )


def get_block_contexts(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the region, tier and status for each block of ``rows`` with a registered upload."""
    context_df = registry.select(
        *UPLOAD_KEY, "business_region", "subscription_type", "status"
    )
    return _with_block(rows).select(*_BLOCK_KEY).distinct().join(context_df, UPLOAD_KEY)


def with_registry_context(validated_df: DataFrame, contexts: DataFrame) -> DataFrame:
    """Enrich rows with the output of ``get_block_contexts`` and reject unmatched rows.

    Rows are not reshuffled if ``deduplicate_by_block`` created more partitions than a shuffle uses.
    """
    enriched_df = validated_df.join(contexts, _BLOCK_KEY, "left").drop(BLOCK)
    return enriched_df.withColumn(
        "reason", coalesce("reason", when(col("status").isNull(), UNREGISTERED))
    )


def filter_complete_rows(validated_df: DataFrame) -> DataFrame:
    """Return rows that have all required fields, even if rejected for another reason."""
    return validated_df.where(~col("reason").eqNullSafe(MISSING_FIELDS))


def sales_records(
    validated_df: DataFrame, columns: Sequence[str] = RECORD_COLUMNS
) -> DataFrame:
    """Return the valid rows, with quantity truncated to an integer."""
    return (
        validated_df.where(col("reason").isNull())
        .withColumn("quantity", col("quantity").cast("int"))
        .select(*columns)
    )


def get_rejected_rows(validated_df: DataFrame, *file_columns: str) -> DataFrame:
    """Return the rejected rows with their reason, missing fields and raw values."""
    raw = col("raw")
    missing_checks = {
        SALES_HEADERS[name]: is_blank(raw[name]) for name in REQUIRED_FIELDS
    }
    return validated_df.where(col("reason").isNotNull()).select(
        *ROW_KEY,
        *file_columns,
        "reason",
        get_matching_names(missing_checks).alias("missing_fields"),
        *(raw[name].alias(f"raw_{name}") for name in SALES_HEADERS),
    )


def get_valid_lines(rows: DataFrame) -> DataFrame:
    """Validate raw rows and return the ``LINE_COLUMNS`` of those that pass."""
    return sales_records(validate_sales_rows(rows), LINE_COLUMNS)


def get_latest_lines(lines: DataFrame) -> DataFrame:
    """Return the most recently uploaded valid record for each line of each file."""
    return latest_per_key(lines, LINE_KEY[::-1], ["upload_timestamp"]).select(
        *LINE_COLUMNS
    )


def get_affected_files(line_versions: DataFrame) -> DataFrame:
    """Return the files these lines belong to, setting ``is_resent`` if uploaded more than once."""
    is_resent = F.min("upload_timestamp") < F.max("upload_timestamp")
    return line_versions.groupBy(*FILE_KEY).agg(is_resent.alias("is_resent"))


def resolve_line_versions(line_versions: DataFrame) -> DataFrame:
    """Return each line's latest record and ``writes`` count.

    Versions without field values only contribute to the count.
    """
    flagged_df = line_versions.withColumn("_has_cells", col("product").isNotNull())
    writes = count_distinct("upload_timestamp")
    latest = latest_per_key(
        flagged_df, LINE_KEY, ["_has_cells", "upload_timestamp"], writes=writes
    )
    return latest.select(*LINE_COLUMNS, "writes")


def row_count_conditions() -> dict[str, Column]:
    """Map each ``ROW_COUNTS`` metric to its predicate on validated rows."""
    reason = col("reason")
    return {
        "rows_read": lit(True),
        "rows_skipped": reason == MISSING_FIELDS,
        "rows_failed": reason != MISSING_FIELDS,
        "rows_stored": reason.isNull(),
    }


def count_rows_by_outcome(validated_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``ROW_COUNTS`` and any extra aggregates per upload. Input must be deduplicated."""
    counts = (
        count_if(cond).alias(name) for name, cond in row_count_conditions().items()
    )
    return validated_df.groupBy(*UPLOAD_KEY).agg(*counts, *extra_aggs)


def load_status() -> Column:
    """Derive a file's status from its row counts. Incomplete rows alone do not make it partial."""
    return (
        when(col("rows_failed") > 0, PARTIALLY_PROCESSED)
        .when(col("rows_stored") > 0, PROCESSED)
        .otherwise(SKIPPED)
    )


def _with_block(rows: DataFrame) -> DataFrame:
    return rows.withColumn(BLOCK, coalesce(shiftright("row_no", _BLOCK_BITS), lit(0)))
