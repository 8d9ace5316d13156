"""Map header aliases in inventory and marketing files to canonical fields."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrays_zip,
    col,
    get,
    lower,
    posexplode,
    size,
    transform,
)

from ledgerloom.functions.cells import number_or_zero, parse_date
from ledgerloom.functions.characters import empty_to_null, trim_space
from ledgerloom.functions.columns import constant_map
from ledgerloom.operators.csv_files import explode_records, open_csv


@dataclass(frozen=True)
class Field:
    """A canonical field with its header aliases and an optional parser for its trimmed text."""

    name: str
    synonyms: Sequence[str]
    read: Callable[[Column], Column] | None = None


# Canonical fields and their header aliases, keyed by data type.
DECLARED_FIELDS = {
    "inventory": [
        Field("product_id", ["sku", "product id", "stock item"]),
        Field(
            "stock_level",
            ["stock", "quantity", "available stock", "qty"],
            number_or_zero,
        ),
        Field("reorder_threshold", ["minimum stock", "restock level"], number_or_zero),
        Field("last_updated", ["date updated", "last modified"], parse_date),
        Field("supplier", ["supplier name", "vendor"]),
    ],
    "marketing": [
        Field("campaign_id", ["campaign", "ad id"]),
        Field("ad_spend", ["budget", "total spend"], number_or_zero),
        Field("clicks", ["ad clicks", "impressions"], number_or_zero),
        Field(
            "conversion_rate",
            ["conversion", "conversions", "lead to sale rate"],
            number_or_zero,
        ),
    ],
}


def map_headers_to_fields(files: DataFrame) -> DataFrame:
    """Return one row per header cell with its canonical field. ``data_type`` must be lowercase.

    ``field_name`` is null for an unknown header. ``competing`` is true when another column in the
    same file maps to the same field.
    """
    fields = col("_fields")
    field = col("_column._fields")
    matching_column_count = size(fields) - size(array_remove(fields, field))
    return (
        _open_with_fields(files)
        .select(
            "*", posexplode(arrays_zip("header", "_fields")).alias("_place", "_column")
        )
        .select(
            *files.drop("content").columns,
            (col("_place") + 1).alias("column_no"),
            empty_to_null(col("_column.header")).alias("header"),
            field.alias("field_name"),
            (field.isNotNull() & (matching_column_count > 1)).alias("competing"),
        )
    )


def read_declared_records(files: DataFrame, data_type: str) -> DataFrame:
    """Parse files of the given ``data_type`` into rows with its canonical schema.

    If several columns map to a field, the leftmost non-blank cell is used. All fields are optional.
    """
    fields = DECLARED_FIELDS[data_type]
    file_columns = files.drop("content", "data_type", "rows_before").columns

    def get_first_non_blank(field: Field) -> Column:
        candidates = F.filter(
            "texts",
            lambda text, index: (get("_fields", index) == field.name) & (text != ""),
        )
        return get(candidates, 0).alias(field.name)

    return (
        explode_records(_open_with_fields(files.where(col("data_type") == data_type)))
        .withColumn("texts", transform("cells", trim_space))
        .select(*file_columns, "row_no", *map(get_first_non_blank, fields))
        .withColumns(
            {field.name: field.read(col(field.name)) for field in fields if field.read}
        )
    )


def _open_with_fields(files: DataFrame) -> DataFrame:
    """Parse CSV files and add ``_fields``, the canonical field name for each header cell."""
    field_by_header = constant_map(
        {
            data_type: {
                header: field.name
                for field in fields
                for header in (field.name, *field.synonyms)
            }
            for data_type, fields in DECLARED_FIELDS.items()
        },
        "map<string, string>",
    )[col("data_type")]
    return open_csv(files).withColumn(
        "_fields",
        transform("header", lambda cell: field_by_header[lower(trim_space(cell))]),
    )
