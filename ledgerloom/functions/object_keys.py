"""Parsing of object keys of the form ``region/tier/business/data_type/file_name``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_extract, size, split, when

KEY_PARTS = [
    "business_region",
    "subscription_type",
    "business_id",
    "data_type",
    "file_name",
]


def parse_key_fields(key: Column) -> dict[str, Column]:
    """Extract a key's five raw parts plus ``file_format``. All are null if it has fewer parts."""
    parts = split(key, "/", len(KEY_PARTS) + 1)
    is_complete = size(parts) >= len(KEY_PARTS)
    fields = {
        name: when(is_complete, parts[index]) for index, name in enumerate(KEY_PARTS)
    }
    return {**fields, "file_format": file_format(fields["file_name"])}


def file_format(file_name: Column) -> Column:
    """Return the last extension in lowercase. Leading dots are ignored, so ``.csv`` has none."""
    return lower(regexp_extract(file_name, r"(?s)\A\.*+.+\.([^.]*+)\z", 1))
