"""BM25 scoring of request-entry pairs, either exhaustive or pruned to the top-k candidates.

For pruning, a term's postings are grouped into blocks of similar score, each with a stored upper
bound. A search first scores the entries in its best blocks to set a threshold. It then skips the
lowest-scoring blocks across all its terms, as long as their combined contribution stays below the
threshold (after Turtle and Flood, 1995, and Ding and Suel, 2011). Common terms score low, so their
postings are mostly only looked up for the few candidates that the other terms retrieve.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    greatest,
    lag,
    least,
    lit,
    log1p,
    log2,
    struct,
    when,
    zeroifnull,
)

from ledgerloom.operators.relational import (
    checkpoint_lookup,
    join_skewed,
    top_per_group,
)
from ledgerloom.operators.scopes import join_in_scope
from ledgerloom.session import checkpointed

# BM25's k1 (term frequency saturation) and b (length normalisation).
SATURATION = 1.2
LENGTH_WEIGHT = 0.75

# Scores that are equal to this many decimal places are treated as ties.
TIE_DECIMALS = 9

# The initial scan that sets the threshold reads this many postings per requested hit, or this
# fraction of the request's postings, whichever is larger.
INITIAL_POSTINGS_PER_HIT = 12
INITIAL_SCAN_FRACTION = 1 / 64

_BLOCKS_PER_DOUBLING = 4
_TERM_FREQUENCY_LEVELS = 3
_PAIR_KEY = ["request_id", "entry_id"]


def rarity(doc_frequency: Column, statistics: Row) -> Column:
    return log1p((statistics.entries - doc_frequency + 0.5) / (doc_frequency + 0.5))


def score_all_entries(
    held: DataFrame, weighted_terms: DataFrame, statistics: Row
) -> DataFrame:
    """Compute the ``score`` of every entry in scope, given query terms weighted by ``rarity`` (IDF)."""
    return _sum_term_scores(join_in_scope(held, weighted_terms, ["term"]), statistics)


def with_impact_block(postings: DataFrame) -> DataFrame:
    """Add a ``block`` column grouping postings that score similarly under any index statistics."""
    tier = floor(_BLOCKS_PER_DOUBLING * log2(_length_per_occurrence()))
    block = _TERM_FREQUENCY_LEVELS * tier - least(
        "term_count", lit(_TERM_FREQUENCY_LEVELS)
    )
    return postings.withColumn("block", block.cast("int"))


def compute_block_bounds(postings: DataFrame) -> DataFrame:
    """Compute the ``bounds`` used to derive the maximum score of each ``term`` and ``block``.

    The bounds do not depend on index statistics, so they stay valid as the index grows.
    """
    bounds = struct(
        count("*").alias("postings"),
        F.max("term_count").alias("most_uses"),
        F.min(_length_per_occurrence()).alias("least_spacing"),
    )
    return postings.groupBy("term", "block").agg(bounds.alias("bounds"))


def score_top_k_candidates(
    held: DataFrame, bounds: DataFrame, query_terms: DataFrame, statistics: Row, k: int
) -> DataFrame:
    """Score a subset of the entries in scope that includes each request's top ``k`` and any ties."""
    plan = plan_block_pruning(held, bounds, query_terms, statistics, k)
    return _compute_full_scores(
        contenders(held, plan, statistics), held, plan, statistics
    )


def plan_block_pruning(
    held: DataFrame, bounds: DataFrame, query_terms: DataFrame, statistics: Row, k: int
) -> DataFrame:
    """Flag each request's blocks for the initial scan (``is_first``) and pruning (``is_skipped``).

    The initial scan sets the request's score threshold, ``bar``. Skipped blocks can add at most
    ``ceiling`` to a score for one term, and at most ``slack`` across all terms.
    """
    bound = col("bound")
    n_postings = col("postings")
    max_tf_weight = _term_frequency_weight(
        col("bounds.most_uses"), col("bounds.least_spacing"), statistics
    )
    blocks = (
        bounds.groupBy("term", "block")
        .agg(
            F.sum("bounds.postings").alias("postings"),
            F.max(max_tf_weight).alias("bound"),
        )
        .withColumn(
            "rarity",
            rarity(F.sum(n_postings).over(Window.partitionBy("term")), statistics),
        )
        .withColumn("bound", col("rarity") * bound)
    )
    request_window = Window.partitionBy("request_id")
    term_window = Window.partitionBy("request_id", "term")
    preceding_postings = (
        F.sum(n_postings).over(request_window.orderBy(bound.desc(), "term", "block"))
        - n_postings
    )
    scan_budget = INITIAL_SCAN_FRACTION * F.sum(n_postings).over(request_window)
    in_initial_scan = preceding_postings < greatest(
        scan_budget, lit(INITIAL_POSTINGS_PER_HIT * k)
    )
    plan = checkpointed(
        join_skewed(query_terms, blocks, ["term"]).withColumn(
            "is_first", in_initial_scan
        )
    )

    initial_pairs = (
        _get_block_postings(held, plan.where("is_first")).select(*_PAIR_KEY).distinct()
    )
    scores = _compute_full_scores(initial_pairs, held, plan, statistics)
    thresholds = (
        top_per_group(scores, ["request_id"], [desc("score")], k)
        .where(col("hit_rank") == k)
        .select("request_id", (col("score") - 10.0 ** (1 - TIE_DECIMALS)).alias("bar"))
    )
    bound_increment = bound - lag(bound, default=0.0).over(
        term_window.orderBy(bound, "block")
    )
    cumulative_bound = F.sum("rise").over(
        request_window.orderBy(bound, "term", "block")
    )

    def max_over_skipped(values: Column) -> Column:
        return F.max(when(col("is_skipped"), values).otherwise(0.0))

    return checkpointed(
        plan.join(thresholds, "request_id", "left")
        .withColumns({"bar": zeroifnull("bar"), "rise": bound_increment})
        .withColumn("reach", cumulative_bound)
        .withColumn("is_skipped", col("reach") < col("bar"))
        .withColumn("ceiling", max_over_skipped(bound).over(term_window))
        .withColumn("slack", max_over_skipped(col("reach")).over(request_window))
    )


def contenders(held: DataFrame, plan: DataFrame, statistics: Row) -> DataFrame:
    """Return the request-entry pairs whose score upper bound reaches the threshold.

    The bound assumes the maximum possible contribution from skipped blocks.
    """
    score_above_ceilings = F.sum(_term_score(statistics) - col("ceiling"))
    return (
        _get_block_postings(
            held, plan.where(~col("is_skipped")), "ceiling", "slack", "bar"
        )
        .groupBy(*_PAIR_KEY)
        .agg((score_above_ceilings + F.max("slack") - F.max("bar")).alias("margin"))
        .where(col("margin") >= 0)
        .select(*_PAIR_KEY)
    )


def _get_block_postings(
    held: DataFrame, blocks: DataFrame, *extra_columns: str
) -> DataFrame:
    lookup = blocks.select(
        "request_id", "scope", "term", "block", "rarity", *extra_columns
    )
    return join_in_scope(held, checkpoint_lookup(lookup), ["term", "block"])


def _compute_full_scores(
    pairs: DataFrame, held: DataFrame, plan: DataFrame, statistics: Row
) -> DataFrame:
    """Compute the full score of each pair by looking up every query term in the entry's postings."""
    weights = plan.groupBy("request_id", "term").agg(F.max("rarity").alias("rarity"))
    lookup = checkpoint_lookup(join_skewed(pairs, weights, ["request_id"]))
    return _sum_term_scores(held.join(lookup, ["term", "entry_id"]), statistics)


def _sum_term_scores(matches: DataFrame, statistics: Row) -> DataFrame:
    return matches.groupBy(*_PAIR_KEY).agg(
        F.sum(_term_score(statistics)).alias("score")
    )


def _term_score(statistics: Row) -> Column:
    return col("rarity") * _term_frequency_weight(
        col("term_count"), _length_per_occurrence(), statistics
    )


def _term_frequency_weight(
    uses: Column, length_per_occurrence: Column, statistics: Row
) -> Column:
    """Return BM25's term frequency factor.

    In this form it increases with the term count, ``uses``, and decreases with
    ``length_per_occurrence``.
    """
    damping = (
        1 - LENGTH_WEIGHT
    ) / uses + LENGTH_WEIGHT * length_per_occurrence / statistics.mean_length
    return (SATURATION + 1) / (1 + SATURATION * damping)


def _length_per_occurrence() -> Column:
    """Return the entry length divided by the posting's term frequency."""
    return col("entry_length") / col("term_count")
