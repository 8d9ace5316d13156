"""Operators for texts too large for one task, stored as ``file``, ``part`` and ``text`` rows.

Concatenating a file's parts in ``part`` order gives its full text. Parts stay in their partitions;
only the small amount of context they need from other parts is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    floor,
    inline_outer,
    octet_length,
    size,
    sort_array,
    split,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ledgerloom.functions.spans import SPAN_SUMMARY_SCHEMA, SPAN_CONTEXT_SCHEMA, Spans
from ledgerloom.operators.relational import checkpoint_lookup, checkpoint_with_metrics

PART_KEY = ["file", "part"]

# Force a split after this many bytes without a safe boundary, since no task could clean much more.
LONGEST_STRETCH_BYTES = 32 * 1024 * 1024


def realign_parts(parts: DataFrame, boundary_pattern: str) -> DataFrame:
    """Re-split the texts so that parts end where the zero-width ``boundary_pattern`` matches.

    Each part's head (the text before its first boundary) is appended to the nearest preceding part
    that contains a boundary. ``parts`` is read twice.
    """
    part = col("part")
    head_and_tail = split("text", boundary_pattern, 2)
    heads, _, head_bytes = checkpoint_with_metrics(
        parts.select("file", 2 * part, head_and_tail[0], size(head_and_tail) > 1).toDF(
            *PART_KEY, "head", "has_rest"
        ),
        F.sum(octet_length("head")),
    )
    sorted_heads = sort_array(collect_list(struct("part", "head")))["head"]
    merged_heads, is_small = checkpoint_with_metrics(
        heads.join(_assign_heads_to_parts(heads), PART_KEY)
        .repartition((head_bytes or 0) // LONGEST_STRETCH_BYTES + 1, "file", "owner")
        .groupBy("file", "owner")
        .agg(array_join(sorted_heads, ""))
        .toDF(*PART_KEY, "handed")
    )
    tails = parts.select("file", 2 * part + 1, explode(F.slice(head_and_tail, 2, 1)))
    return (
        tails.toDF(*PART_KEY, "rest")
        .join(broadcast(merged_heads) if is_small else merged_heads, PART_KEY, "left")
        .select(*PART_KEY, concat_ws("", "rest", "handed").alias("text"))
        .union(merged_heads.where(part % 2 == 0))
    )


def with_preceding_aggregate(
    parts: DataFrame, name: str, value: Column, agg_func: Callable[[Column], Column]
) -> DataFrame:
    """Add column ``name``, aggregating ``value`` over the file's preceding parts (null if none)."""
    summaries = parts.select(*PART_KEY, value.alias(name))
    aggregates = summaries.withColumn(
        name, agg_func(col(name)).over(_preceding_parts_window("file"))
    )
    return parts.join(checkpoint_lookup(aggregates), PART_KEY)


def remove_spans(parts: DataFrame, spans: Spans) -> DataFrame:
    """Remove the spans, including those that cross part boundaries. ``parts`` is read twice."""
    span_summary = struct(
        "part",
        _apply_per_row(spans.outline, SPAN_SUMMARY_SCHEMA, "text").alias("outline"),
    )
    span_context = _apply_per_row(
        spans.surroundings, SPAN_CONTEXT_SCHEMA, "outlined.outline"
    )
    part_contexts = (
        parts.select("file", span_summary.alias("outlined"))
        .groupBy("file")
        .agg(sort_array(collect_list("outlined")).alias("outlined"))
        .select("file", "outlined.part", span_context.alias("around"))
        .select("file", inline_outer(arrays_zip("part", "around")))
    )
    cleaned_text = _apply_per_row(
        spans.remove, "string", "text", "around.open_at_start", "around.closed_later"
    )
    return parts.join(checkpoint_lookup(part_contexts), PART_KEY).select(
        *PART_KEY, cleaned_text.alias("text")
    )


def _assign_heads_to_parts(heads: DataFrame) -> DataFrame:
    """Map each head to its target part. A head has an even number and its tail the next odd one."""
    previous_tail = F.max(when(col("has_rest"), col("part") + 1)).over(
        _preceding_parts_window("file")
    )
    preceding_bytes = zeroifnull(
        F.sum("bytes").over(_preceding_parts_window("file", "last_rest"))
    )
    first_head = F.min("part").over(Window.partitionBy("file", "last_rest", "overflow"))
    target_part = coalesce(when(col("overflow") == 0, col("last_rest")), first_head)
    return (
        heads.select(*PART_KEY, "has_rest", octet_length("head").alias("bytes"))
        .withColumn("last_rest", previous_tail)
        .withColumn("overflow", floor(preceding_bytes / LONGEST_STRETCH_BYTES))
        .select(*PART_KEY, target_part.alias("owner"))
    )


def _preceding_parts_window(*keys: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _apply_per_row(
    function: Callable[..., Any], result_type: str, *columns: str
) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @arrow_udf(result_type)
    def map_rows(*arrays: pa.Array) -> pa.Array:
        rows = ([value.as_py() for value in row] for row in zip(*arrays))
        return pa.concat_arrays(
            [pa.array([function(*row)], arrow_type) for row in rows]
        )

    return map_rows(*columns)
