"""Full-text, keyword and faceted search, matching requests to entries with equi-joins on terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    flatten,
    get,
    inline,
    inline_outer,
    isnan,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from ledgerloom.functions.columns import null_to_empty_array
from ledgerloom.functions.segments import joined, extract_search_terms
from ledgerloom.operators import bm25
from ledgerloom.operators.relational import (
    exploded,
    join_skewed,
    checkpoint_with_metrics,
    top_per_group,
)
from ledgerloom.operators.scopes import (
    ENTRY_SCOPE,
    EXACT_FILTERS,
    join_in_scope,
    scope_struct,
)
from ledgerloom.session import checkpointed

DEFAULT_TOP_K = 10

# Without an index, exhaustive scoring is faster than pruning up to this many request-posting pairs.
MOST_PAIRS_SCORED_OUTRIGHT = 50_000_000

# Single-valued facets, mapped to their source columns.
SINGLE_FACETS = {
    "business_region": "business_region",
    "subscription_type": "subscription_type",
    "data_type": "data_type",
    "sentiment": "sentiment_analysis.sentiment",
}

# Sentinel that matches any entry. It cannot collide with a real term, which is never empty.
_MATCH_ALL_TERM = ""


def query_terms() -> Column:
    """Return the distinct terms of a request's ``query_text``."""
    return null_to_empty_array(array_distinct(extract_search_terms(col("query_text"))))


def postings(entries: DataFrame) -> DataFrame:
    """Build one posting per term and entry, with positions, sentence numbers, length and scope.

    An entry's occurrences are grouped by sorting them within its row, which avoids a shuffle.
    """
    sorted_occurrences = col("occurrences")

    def tokenize_sentence(sentence: Column, index: Column) -> Column:
        terms = null_to_empty_array(extract_search_terms(sentence))
        return transform(
            terms, lambda term: struct(term.alias("term"), (index + 1).alias("no"))
        )

    def with_position(occurrence: Column, index: Column) -> Column:
        return occurrence.withField("position", index + 1)

    occurrences = transform(
        flatten(transform("sentences", tokenize_sentence)), with_position
    )
    run_ends = transform(
        sorted_occurrences,
        lambda x, i: when(
            ~x["term"].eqNullSafe(get(sorted_occurrences, i + 1)["term"]), i + 1
        ),
    )
    runs = entries.withColumn("occurrences", sort_array(occurrences)).select(
        "entry_id",
        *ENTRY_SCOPE,
        "occurrences.term",
        "occurrences.position",
        "occurrences.no",
        array_compact(run_ends).alias("ends"),
    )
    start = coalesce(get("ends", col("run") - 1), lit(0))
    return exploded(runs, "ends", "run", "end").select(
        col("term")[start].alias("term"),
        "entry_id",
        (col("end") - start).alias("term_count"),
        F.slice("position", start + 1, col("end") - start).alias("positions"),
        F.slice("no", start + 1, col("end") - start).alias("sentence_nos"),
        size("term").alias("entry_length"),
        *ENTRY_SCOPE,
    )


def with_document_frequency(term_postings: DataFrame, entries: DataFrame) -> DataFrame:
    """Add each term's document frequency to its postings as ``entries_with_term``."""
    doc_frequencies = (
        entries.select(explode(array_distinct(_entry_terms())).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("entries_with_term"))
    )
    return join_skewed(term_postings, doc_frequencies, ["term"], "left")


def compute_index_size(entries: DataFrame) -> DataFrame:
    """Return one row with the number of non-empty ``entries`` and the total number of ``terms``."""
    return entries.select(size(_entry_terms()).alias("length")).selectExpr(
        "count_if(length > 0) AS entries", "sum(length) AS terms"
    )


def full_text_hits(
    entries: DataFrame, requests: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each request's top ``k`` in-scope entries by BM25, using corpus-wide statistics."""
    request_terms = explode_query_terms(requests)
    term_counts = checkpointed(_count_query_terms(entries, request_terms))
    is_sentinel = col("term") == _MATCH_ALL_TERM
    corpus = term_counts.where(is_sentinel)
    corpus = corpus.selectExpr(
        "count(*) AS entries", "avg(entry_length) AS mean_length"
    )
    term_postings = term_counts.where(~is_sentinel)
    corpus_stats = corpus.first()
    term_idf = term_postings.groupBy("term").count()
    term_idf = term_idf.withColumn("rarity", bm25.rarity(col("count"), corpus_stats))
    weighted_terms, is_small, pair_count = checkpoint_with_metrics(
        request_terms.join(term_idf, "term"), F.sum("count")
    )
    if (pair_count or 0) <= MOST_PAIRS_SCORED_OUTRIGHT:
        scores = bm25.score_all_entries(
            term_postings,
            broadcast(weighted_terms) if is_small else weighted_terms,
            corpus_stats,
        )
    else:
        term_postings = bm25.with_impact_block(term_postings)
        scores = bm25.score_top_k_candidates(
            term_postings,
            bm25.compute_block_bounds(term_postings),
            request_terms,
            corpus_stats,
            k,
        )
    return rank_by_bm25(scores, k)


def search_keywords(
    entries: DataFrame, requests: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each request's top ``k`` in-scope entries by their best keyword with a query term."""
    score = col("score")
    keywords = (
        entries.select(
            "entry_id", *ENTRY_SCOPE, inline("indexed_metadata.ranked_keywords")
        )
        .where(score.isNotNull() & ~isnan(score))
        .withColumn("terms", extract_search_terms(col("keyword")))
    )
    queries = requests.select(
        "request_id", scope_struct(), "min_score", query_terms().alias("asked")
    )
    scored = (
        join_on_shared_term(keywords, queries)
        .where(col("min_score").isNull() | (score >= col("min_score")))
        .groupBy("request_id", "entry_id")
        .agg(
            F.max(score).alias("score"),
            count("*").cast("int").alias("matched_keywords"),
        )
    )
    return rank_hits(scored, [score.desc(), desc("matched_keywords")], k)


def count_facets(entries: DataFrame, requests: DataFrame) -> DataFrame:
    """Count each request's matching entries by facet and facet value.

    A request without terms matches every entry in its scope. It joins on a synthetic term for its
    most selective filter, which is also added to every entry with that filter value.
    """
    filter_terms = [concat(lit(f"{name}="), name) for name in EXACT_FILTERS]
    filter_terms.append(lit(_MATCH_ALL_TERM))
    queries = requests.withColumn("asked", query_terms()).select(
        "request_id",
        scope_struct(),
        when(size("asked") > 0, col("asked"))
        .otherwise(array(coalesce(*filter_terms)))
        .alias("asked"),
    )

    def build_facet(name: str, value: Column) -> Column:
        return struct(lit(name).alias("facet"), value.alias("facet_value"))

    locations = null_to_empty_array(array_distinct("indexed_metadata.locations"))
    entry_facets = entries.select(
        *ENTRY_SCOPE,
        concat(_entry_terms(), array_compact(array(*filter_terms))).alias("terms"),
        concat(
            array(
                *(
                    build_facet(name, col(column))
                    for name, column in SINGLE_FACETS.items()
                )
            ),
            transform(locations, lambda location: build_facet("location", location)),
        ).alias("facets"),
    )
    return (
        join_on_shared_term(entry_facets, queries)
        .select("request_id", inline_outer("facets"))
        .where(col("facet_value").isNotNull())
        .groupBy("request_id", "facet", "facet_value")
        .agg(count("*").alias("entries"))
    )


def rank_hits(scored: DataFrame, order: list[Column], k: int) -> DataFrame:
    """Return the top ``k`` entries per request, breaking ties by ascending ``entry_id``."""
    return top_per_group(scored, ["request_id"], [*order, "entry_id"], k).select(
        "request_id", "hit_rank", *scored.drop("request_id").columns
    )


def explode_query_terms(requests: DataFrame) -> DataFrame:
    """Return one row per request and distinct query ``term``, with the request's ``scope``."""
    return requests.select(
        "request_id", scope_struct(), explode(query_terms()).alias("term")
    )


def rank_by_bm25(scores: DataFrame, k: int) -> DataFrame:
    return rank_hits(scores, [F.round("score", bm25.TIE_DECIMALS).desc()], k)


def _entry_terms() -> Column:
    return extract_search_terms(joined(col("sentences")))


def _count_query_terms(entries: DataFrame, request_terms: DataFrame) -> DataFrame:
    """Count query term frequencies per entry, adding a sentinel row for each non-empty entry.

    The sentinel rows provide the index size without a second pass over the texts.
    """
    sentinel = entries.sparkSession.range(1).select(lit(_MATCH_ALL_TERM).alias("term"))
    occurrences = (
        entries.select("entry_id", *ENTRY_SCOPE, _entry_terms().alias("terms"))
        .withColumn("entry_length", size("terms"))
        .withColumn(
            "term",
            explode(when(size("terms") > 0, array_append("terms", _MATCH_ALL_TERM))),
        )
    )
    return (
        join_skewed(
            occurrences,
            request_terms.select("term").union(sentinel),
            ["term"],
            "left_semi",
        )
        .groupBy("entry_id", "term", *ENTRY_SCOPE, "entry_length")
        .agg(count("*").alias("term_count"))
    )


def join_on_shared_term(offered: DataFrame, requests: DataFrame) -> DataFrame:
    """Join each request to the in-scope rows whose ``terms`` overlap its ``asked`` terms.

    A pair is kept only for its first shared term, so the result has no duplicates and needs no
    shuffle to deduplicate.
    """
    request_terms = exploded(requests, "asked", "place", "term")
    request_terms = request_terms.withColumn(
        "asked_before", F.slice("asked", 1, col("place"))
    )
    offered = offered.withColumn("term", explode(array_distinct("terms")))
    matches = join_in_scope(offered, request_terms, ["term"])
    return matches.where(~arrays_overlap("terms", "asked_before"))
