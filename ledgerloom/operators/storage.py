"""Version resolution, content fetching, listing and reconciliation for the versioned object store.

A store without ``bucket_name``, such as a directory of files, is joined on the object key alone.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    concat,
    count,
    explode,
    is_valid_utf8,
    lit,
    lower,
    max_by,
    octet_length,
    sequence,
    size,
    split,
    struct,
    when,
    width_bucket,
)

from ledgerloom.conventions import OBJECT_KEY
from ledgerloom.functions.charsets import decode, detect_encoding
from ledgerloom.functions.object_keys import KEY_PARTS, parse_key_fields
from ledgerloom.operators.relational import (
    broadcast_if_small,
    collect_if_small,
    join_skewed,
    latest_per_key,
    checkpoint_with_metrics,
)

VERSION_ORDER = ["last_modified", "object_id"]

# Maximum number of id ranges pushed down to a scan, and the minimum id span per range.
MAX_ID_RANGES = 64
MIN_ID_RANGE_SIZE = 20_000

# Keys are pushed down to a scan only if their count and each key's length are within these limits.
MOST_LISTED_KEYS = 5_000
MAX_PUSHDOWN_KEY_BYTES = 1_024


def get_current_versions(objects: DataFrame) -> DataFrame:
    """Return the latest version of each key, omitting ``content`` to avoid shuffling it."""
    key_cols = _key_columns(objects)
    return latest_per_key(
        objects.select(*key_cols, *VERSION_ORDER, "size_bytes"), key_cols, VERSION_ORDER
    )


def get_versions_for_keys(objects: DataFrame, files: DataFrame) -> DataFrame:
    """Return the versions, in any bucket, whose ``s3_key`` appears in the checkpointed ``files``.

    A small key set, such as a micro-batch's, is pushed down so the scan can skip row groups using
    statistics, dictionaries or Bloom filters. Larger key sets fall back to a semi join.
    """
    within_size_limit = octet_length("s3_key") <= MAX_PUSHDOWN_KEY_BYTES
    requested_keys = files.select("s3_key").dropna()
    hex_key = when(within_size_limit & is_valid_utf8("s3_key"), F.hex("s3_key"))
    key_rows = collect_if_small(
        requested_keys.select(hex_key).coalesce(1), MOST_LISTED_KEYS
    )
    if key_rows is None or (None,) in key_rows:
        return join_skewed(
            objects, broadcast_if_small(requested_keys), ["s3_key"], "left_semi"
        )
    key_literals = ", ".join(f"string(X'{key}')" for (key,) in sorted(set(key_rows)))
    return objects.where(f"s3_key IN ({key_literals})" if key_literals else "false")


def fetch_contents(files: DataFrame, objects: DataFrame) -> DataFrame:
    """Join the checkpointed ``files`` to their current version's id and non-null ``content``.

    Versions are resolved from metadata alone, shuffling only the requested keys. Content is read
    only from id ranges that contain a requested object.
    """
    key_cols = _key_columns(objects)
    current_versions = get_current_versions(get_versions_for_keys(objects, files))
    resolved_files, is_small, min_id, max_id = checkpoint_with_metrics(
        join_skewed(files, current_versions.select(*key_cols, "object_id"), key_cols),
        F.min("object_id"),
        F.max("object_id"),
    )
    contents = objects.select("object_id", "content").where(
        _id_range_filter(resolved_files, min_id or 0, max_id or 0)
        & col("content").isNotNull()
    )
    if is_small:
        return contents.join(broadcast(resolved_files), "object_id")
    requested_ids = broadcast_if_small(resolved_files.select("object_id"))
    return contents.join(requested_ids, "object_id", "left_semi").join(
        resolved_files, "object_id"
    )


def filter_csv_objects(objects: DataFrame, *data_types: str) -> DataFrame:
    """Keep CSV versions of ``data_types``, adding ``business_id`` and a lowercase ``data_type``."""
    fields = parse_key_fields(col("s3_key"))
    return objects.withColumns(
        {"business_id": fields["business_id"], "data_type": lower(fields["data_type"])}
    ).where(col("data_type").isin(*data_types) & (fields["file_format"] == "csv"))


def filter_text_objects(objects: DataFrame) -> DataFrame:
    """Keep versions with a ``.txt`` key and non-null ``content``."""
    return objects.where(lower("s3_key").endswith(".txt") & col("content").isNotNull())


def with_decoded_text(files: DataFrame) -> DataFrame:
    """Replace ``content`` with its detected ``encoding`` and fully decoded ``text``."""
    return (
        files.withColumn("encoding", detect_encoding(col("content")))
        .withColumn("text", decode(col("content"), col("encoding")))
        .drop("content")
    )


def aggregate_by_prefix(
    objects: DataFrame, max_depth: int = len(KEY_PARTS) - 1
) -> DataFrame:
    """Aggregate object, version and byte counts for each prefix of up to ``max_depth`` slashes."""
    key_cols = _key_columns(objects)
    key_stats = objects.groupBy(*key_cols).agg(
        max_by("size_bytes", struct(*VERSION_ORDER)).alias("current_bytes"),
        count("*").alias("versions"),
        F.sum("size_bytes").alias("all_bytes"),
        F.max("last_modified").alias("last_modified"),
    )
    depths = sequence(lit(0), size(split("s3_key", "/", max_depth + 1)) - 1)
    folder_path = call_function(
        "substring_index", col("s3_key"), lit("/"), col("depth")
    )
    prefix = when(col("depth") == 0, "").otherwise(concat(folder_path, lit("/")))
    return (
        key_stats.withColumn("depth", explode(depths))
        .groupBy(*set(key_cols) - {"s3_key"}, prefix.alias("prefix"), "depth")
        .agg(
            count("*").alias("objects"),
            *(
                F.sum(name).alias(name)
                for name in ("current_bytes", "versions", "all_bytes")
            ),
            F.max("last_modified").alias("last_modified"),
        )
    )


def reconcile(objects: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the keys whose current stored version and latest registry record do not match."""
    key_cols = _key_columns(objects)
    stored = get_current_versions(objects).select(
        *key_cols, col("size_bytes").alias("stored_size")
    )
    registered = registry.groupBy(*key_cols).agg(
        max_by("file_size", struct("upload_timestamp", "business_id")).alias(
            "registered_size"
        )
    )
    finding = (
        when(col("registered_size").isNull(), "unregistered")
        .when(col("stored_size").isNull(), "missing_object")
        .when(col("stored_size") != col("registered_size"), "size_mismatch")
    )
    return (
        stored.join(registered, key_cols, "full")
        .select(
            *sorted(key_cols),
            finding.alias("finding"),
            "stored_size",
            "registered_size",
        )
        .where(col("finding").isNotNull())
    )


def _id_range_filter(resolved_files: DataFrame, min_id: int, max_id: int) -> Column:
    """Build a range predicate that covers every resolved id and lets the scan skip the gaps."""
    id_ranges = [(min_id, max_id)]
    range_count = min((max_id - min_id) // MIN_ID_RANGE_SIZE, MAX_ID_RANGES)
    if range_count > 1:
        id_bucket = width_bucket("object_id", lit(min_id), lit(max_id), range_count - 1)
        bounds = (
            resolved_files.groupBy(id_bucket)
            .agg(F.min("object_id"), F.max("object_id"))
            .collect()
        )
        id_ranges = [row[1:] for row in bounds]
    return reduce(
        operator.or_, (col("object_id").between(*bounds) for bounds in id_ranges)
    )


def _key_columns(objects: DataFrame) -> list[str]:
    return [name for name in OBJECT_KEY if name in objects.columns]
