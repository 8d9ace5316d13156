"""Mix data sources using weights that change over the course of training.

A source's schedule is a piecewise linear function, defined by weights at evenly spaced knots from
the start of training to the end. Its total area is the source's overall mixture weight (``claim``).
The area up to a given time, scaled to the source's target, is the number of its words that training
should have consumed by then. Inverting this cumulative demand gives each document's scheduled time.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    forall,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from ledgerloom.functions.columns import let, null_to_empty_array
from ledgerloom.llm.corpus import nest_rows, doc_key
from ledgerloom.operators.relational import with_row_numbers
from ledgerloom.session import checkpointed, get_shuffle_partitions

# Decaying, constant and late ramp-up schedules, with mean weights of 5, 2 and 1.
DEFAULT_SCHEDULES = ((7.0, 5.0, 3.0), (2.0, 2.0, 2.0), (0.5, 0.5, 2.5))
MIX_SHARE = 1.5
MAX_EPOCHS = 2

_WORD = r"[^\x20\x09-\x0D]+"


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]] = DEFAULT_SCHEDULES
) -> DataFrame:
    """Assign ``weights`` to sources round-robin, in code point order with the null source last."""
    sources = docs.select("source", isnull("source").alias("is_null")).distinct()
    choices = array(
        *(lit([float(weight) for weight in weights]) for weights in schedules)
    )
    return with_row_numbers(sources, [], ["is_null", "source"], "turn").select(
        "source",
        choices[((col("turn") - 1) % len(schedules)).cast("int")].alias("weights"),
    )


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    share: float = MIX_SHARE,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's ``size`` in words, total words ``taken`` and training ``positions``.

    ``schedules`` has one row per ``source``, with equal-length ``weights`` arrays. A budget of
    ``share`` times the corpus word count is split among sources by mixture weight. Each ``target``
    is capped at ``max_epochs`` times its ``source_size``, and the excess is redistributed. A source
    is read repeatedly in a seeded order, up to the document boundary nearest its target. A position
    is the number of words scheduled across all sources before the document's midpoint.

    Null is treated as a regular source. Documents without words and sources without a schedule are
    never sampled. Rows with the same id and text are deduplicated, keeping the source that sorts
    first. Documents are never truncated, regardless of length.
    """
    schedules = checkpointed(
        schedules.select(struct("source").alias("origin"), "weights")
    )
    n_knots = _count_knots(schedules)
    word_count = coalesce(regexp_count("text", lit(_WORD)), lit(0)).cast("long")
    doc_sizes = checkpointed(
        docs.select(doc_key(), "source", word_count.alias("size"))
        .groupBy("doc_key", "size")
        .agg(struct(F.min("source").alias("source")).alias("origin"))
    )
    sources = _with_targets(doc_sizes, schedules, n_knots, share, max_epochs)
    # Words per unit of time, summed over all sources. These rates form a schedule too.
    rates = [
        F.sum(expr(f"try_divide(target * weights[{i}], claim)")) for i in range(n_knots)
    ]
    total_demand = lit([rate or 0.0 for rate in sources.agg(*rates).first()])

    midpoint = col("words_before") + col("size") / 2
    raw_epochs = ceil((col("target") - midpoint) / col("source_size"))
    epochs = when(col("size") > 0, greatest(raw_epochs, lit(0))).otherwise(0)

    def compute_position(epoch: Column) -> Column:
        area = col("claim") * (midpoint + epoch * col("source_size")) / col("target")
        time = let(
            area,
            lambda target_area: _find_time_for_area(
                col("weights"), n_knots, target_area
            ),
        )
        return let(time, lambda t: _integrate_schedule(total_demand, n_knots, t))

    positions = when(
        epochs > 0, transform(sequence(lit(0), epochs - 1), compute_position)
    )
    return _with_word_offsets(doc_sizes, sources, seed).select(
        "doc_key.doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        (epochs * col("size")).alias("taken"),
        null_to_empty_array(positions).alias("positions"),
        "doc_key",
    )


def mix_sources(
    docs: DataFrame, schedules: DataFrame, **plan_kwargs: float
) -> DataFrame:
    """Return the full rows selected by ``plan_mix``, once per position, in training order."""
    plan = plan_mix(docs, schedules, **plan_kwargs).select("doc_key", "positions")
    return (
        nest_rows(docs)
        .dropDuplicates(["doc_key"])
        .join(plan, "doc_key")
        .select("doc_key", "row", explode("positions").alias("position"))
        .orderBy("position", "doc_key")
        .select("row.*")
    )


def _count_knots(schedules: DataFrame) -> int:
    """Validate the schedules and return the number of weights per schedule."""
    is_valid = forall("weights", lambda weight: (weight >= 0) & (weight < float("inf")))
    min_knots, max_knots, n_valid, n_sources, n_rows = schedules.agg(
        F.min(size("weights")),
        F.max(size("weights")),
        count_if(is_valid & (size("weights") >= 2)),
        count_distinct("origin"),
        count("*"),
    ).first()
    if min_knots != max_knots or not n_valid == n_sources == n_rows:
        raise ValueError(
            "Give a source one schedule, and all equally many weights: two or more, none negative."
        )
    return max_knots or 2


def _with_targets(
    doc_sizes: DataFrame,
    schedules: DataFrame,
    n_knots: int,
    share: float,
    max_epochs: int,
) -> DataFrame:
    """Allocate word targets by water-filling, so uncapped sources absorb the remaining budget."""
    sources = checkpointed(
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(schedules, "origin", "left")
        .withColumn(
            "claim", coalesce(_cumulative_areas(col("weights"), n_knots)[-1], lit(0.0))
        )
    )
    max_words = col("source_size") * max_epochs
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = col("claim") * words_per_weight >= max_words
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * share
            - F.sum(when(is_capped, max_words).otherwise(0)),
            F.sum(when(~is_capped, col("claim"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(max_words, col("claim") * words_per_weight)
            )
        words_per_weight = remaining_budget / uncapped_weight
        prev_n_capped = n_capped


def _with_word_offsets(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Add the source's columns and ``words_before``, the document's word offset in its source.

    Documents are ordered by a hash whose leading bits split even the largest source into many slices.
    """
    slice_bits = (4 * get_shuffle_partitions(doc_sizes.sparkSession)).bit_length()
    sort_key = xxhash64(lit(seed), "doc_key")
    sliced = doc_sizes.withColumns(
        {"draw": sort_key, "slice": shiftright(sort_key, 64 - slice_bits)}
    )
    slice_cumsum = F.sum("words").over(Window.partitionBy("origin").orderBy("slice"))
    slice_offsets = (
        sliced.groupBy("origin", "slice")
        .agg(F.sum("size").alias("words"))
        .select("origin", "slice", (slice_cumsum - col("words")).alias("slice_start"))
        .join(sources, "origin")
    )
    doc_cumsum = F.sum("size").over(
        Window.partitionBy("origin", "slice").orderBy("draw", "doc_key")
    )
    return sliced.join(slice_offsets, ["origin", "slice"]).withColumn(
        "words_before", col("slice_start") + doc_cumsum - col("size")
    )


def _cumulative_areas(weights: Column, n_knots: int) -> list[Column]:
    """Return the cumulative area under a schedule at each knot. Knots are one time unit apart."""
    trapezoids = (
        (weights[knot] + weights[knot + 1]) / 2 for knot in range(n_knots - 1)
    )
    return list(accumulate(trapezoids, initial=lit(0.0)))


def _integrate_schedule(weights: Column, n_knots: int, time: Column) -> Column:
    knot = least(floor(time), lit(n_knots - 2)).cast("int")
    elapsed = time - knot
    slope = weights[knot + 1] - weights[knot]
    return array(*_cumulative_areas(weights, n_knots))[knot] + elapsed * (
        weights[knot] + slope * elapsed / 2
    )


def _find_time_for_area(weights: Column, n_knots: int, area: Column) -> Column:
    """Return the earliest time at which a schedule's integral reaches a positive ``area``."""
    areas = _cumulative_areas(weights, n_knots)
    knot = sum(((knot_area < area).cast("int") for knot_area in areas[1:-1]), lit(0))
    remaining = area - array(*areas)[knot]
    slope = weights[knot + 1] - weights[knot]
    end_weight = sqrt(
        greatest(weights[knot] * weights[knot] + 2 * slope * remaining, lit(0.0))
    )
    return knot + coalesce(
        try_divide(2 * remaining, weights[knot] + end_weight), lit(0.0)
    )
