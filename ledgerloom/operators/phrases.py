"""Phrase and proximity search by intersecting the positional postings of a text index.

The postings for the query terms are shuffled once to group them by sentence. Each request then
searches three tiers of candidate sentences, from highest to lowest rank, and stops as soon as it
has enough entries:

1. Sentences with two adjacent query terms, joined on that bigram.
2. Sentences with any two query terms, joined on every query term except the most frequent.
3. Sentences with one query term. These all tie, so only each term's first postings are needed.

This avoids scoring every sentence that contains a high-frequency term.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_repeat,
    asc,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from ledgerloom.functions.segments import extract_search_terms
from ledgerloom.operators.relational import (
    checkpoint_lookup,
    exploded,
    top_per_group,
    union_all,
)
from ledgerloom.operators.scopes import ENTRY_SCOPE, join_in_scope, scope_struct
from ledgerloom.operators.text_search import (
    DEFAULT_TOP_K,
    rank_hits,
    join_on_shared_term,
)
from ledgerloom.session import checkpointed

_PAIR_KEY = ["request_id", "entry_id"]
_MATCH_METRICS = ["phrase_length", "matched_terms", "span"]
_MATCH_COLUMNS = ["sentence_no", *_MATCH_METRICS, "whole_phrase"]


def search_phrases(
    postings: DataFrame, requests: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Search the query terms' postings for each request's top ``k`` in-scope entries.

    Entries rank by their best sentence: by ``phrase_length`` (the longest run of consecutive query
    terms), then by the number of ``matched_terms``, then by the shortest ``span`` covering them.
    """
    query_terms = extract_search_terms(col("query_text")).alias("wording")
    queries = requests.select("request_id", scope_struct(), query_terms)
    sentences = checkpointed(_group_by_sentence(postings).where(size("found") > 1))

    def get_pending_queries(top_entries: DataFrame) -> DataFrame:
        return queries.join(
            top_entries.where(col("hit_rank") == k), "request_id", "left_anti"
        )

    top_entries = checkpointed(
        _select_top_entries(
            k, measured(_find_adjacent_term_candidates(sentences, queries))
        )
    )
    proximity_matches = measured(
        _find_cooccurrence_candidates(sentences, get_pending_queries(top_entries))
    )
    top_entries = checkpointed(_select_top_entries(k, top_entries, proximity_matches))
    return _select_top_entries(
        k,
        top_entries,
        _find_single_term_candidates(postings, get_pending_queries(top_entries), k),
    )


def measured(pairs: DataFrame) -> DataFrame:
    """Add metrics scoring a sentence's hits (``found``) against the query terms (``wording``)."""
    hits = col("hits")
    matched_terms = col("matched")
    query_terms = col("wording")
    query_hits = F.filter("found", lambda hit: array_contains(query_terms, hit["term"]))
    return (
        pairs.withColumn("hits", query_hits)
        .withColumn("matched", array_distinct(hits["term"]))
        .withColumn("phrase_length", _longest_run(hits, query_terms))
        .withColumns(
            {
                "matched_terms": size(matched_terms),
                "span": _shortest_span(hits, matched_terms),
            }
        )
        .withColumn("whole_phrase", col("phrase_length") == size(query_terms))
    )


def _find_adjacent_term_candidates(
    sentences: DataFrame, queries: DataFrame
) -> DataFrame:
    """Return the request-sentence pairs that share a bigram."""
    hits = col("found")
    query_terms = col("wording")

    def build_query_bigram(term: Column, index: Column) -> Column:
        return concat(term, lit(" "), get(query_terms, index + 1))

    def build_sentence_bigram(hit: Column, index: Column) -> Column:
        next_hit = get(hits, index + 1)
        bigram = concat(hit["term"], lit(" "), next_hit["term"])
        return when(next_hit["position"] == hit["position"] + 1, bigram)

    query_bigrams = array_distinct(
        array_compact(transform(query_terms, build_query_bigram))
    )
    candidates = sentences.withColumn(
        "terms", array_compact(transform(hits, build_sentence_bigram))
    )
    return join_on_shared_term(
        candidates, checkpoint_lookup(queries.withColumn("asked", query_bigrams))
    )


def _find_cooccurrence_candidates(
    sentences: DataFrame, queries: DataFrame
) -> DataFrame:
    """Return the request-sentence pairs that share at least two distinct terms.

    The join can skip the request's most frequent term, since every such pair also shares another.
    """
    candidates = sentences.withColumn("terms", col("found.term"))
    term_counts = (
        candidates.select(explode("terms").alias("term")).groupBy("term").count()
    )
    terms_by_frequency = sort_array(collect_list(struct("count", "term")))["term"]
    pruned_queries = (
        queries.withColumn("term", explode(array_distinct("wording")))
        .join(term_counts, "term")
        .groupBy(*queries.columns)
        .agg(F.slice(terms_by_frequency, 1, count("*").cast("int") - 1).alias("asked"))
    )
    shared_terms = array_intersect("terms", "wording")
    return join_on_shared_term(candidates, checkpoint_lookup(pruned_queries)).where(
        size(shared_terms) > 1
    )


def _find_single_term_candidates(
    postings: DataFrame, queries: DataFrame, k: int
) -> DataFrame:
    """Return the first ``k`` in-scope entries per query term, scored as single-term matches."""
    queries_by_term = checkpoint_lookup(queries).withColumn(
        "term", explode(array_distinct("wording"))
    )
    first_sentence = array_min("sentence_nos").alias("sentence_no")
    first_occurrences = postings.select(
        "term", "entry_id", *ENTRY_SCOPE, first_sentence
    )
    matches = join_in_scope(first_occurrences, queries_by_term, ["term"])
    matches = matches.select(
        *_PAIR_KEY, "term", "sentence_no", (size("wording") == 1).alias("whole_phrase")
    )
    top_matches = top_per_group(matches, ["request_id", "term"], ["entry_id"], k)
    return top_matches.withColumns(dict.fromkeys(_MATCH_METRICS, lit(1)))


def _select_top_entries(k: int, *candidates: DataFrame) -> DataFrame:
    """Return the top ``k`` entries per request, each with its best candidate sentence."""
    sort_key = struct(
        "phrase_length", "matched_terms", -col("span"), -col("sentence_no")
    )
    best_sentences = (
        union_all(df.select(*_PAIR_KEY, *_MATCH_COLUMNS) for df in candidates)
        .groupBy(*_PAIR_KEY)
        .agg(max_by(struct(*_MATCH_COLUMNS), sort_key).alias("best"))
        .select(*_PAIR_KEY, "best.*")
    )
    return rank_hits(
        best_sentences, [desc("phrase_length"), desc("matched_terms"), asc("span")], k
    )


def _group_by_sentence(postings: DataFrame) -> DataFrame:
    """Group postings by sentence, collecting the hits into ``found`` sorted by position."""
    term_positions = postings.select(
        "entry_id", *ENTRY_SCOPE, "term", "positions", "sentence_nos"
    )
    return (
        exploded(term_positions.repartition("entry_id"), "positions", "nth", "position")
        .groupBy(
            "entry_id", *ENTRY_SCOPE, get("sentence_nos", "nth").alias("sentence_no")
        )
        .agg(sort_array(collect_list(struct("position", "term"))).alias("found"))
    )


def _longest_run(hits: Column, query_terms: Column) -> Column:
    """Return the length of the longest run of consecutive query terms.

    Folds over the hits, tracking the length of the run that ends at each query term.
    """

    def get_max_run(state: Column) -> Column:
        return greatest(state["longest"], array_max(state["runs"]))

    def update_state(state: Column, hit: Column) -> Column:
        def extend_run(term: Column, index: Column) -> Column:
            previous_run = when(
                hit["position"] == state["position"] + 1, get(state["runs"], index - 1)
            )
            return when(
                term == hit["term"], coalesce(previous_run, lit(0)) + 1
            ).otherwise(0)

        return _state_struct(
            hit["position"],
            runs=transform(query_terms, extend_run),
            longest=get_max_run(state),
        )

    initial_state = _state_struct(lit(0), runs=array(lit(0)), longest=lit(0))
    return aggregate(hits, initial_state, update_state, get_max_run)


def _shortest_span(hits: Column, matched_terms: Column) -> Column:
    """Return the length of the shortest span that covers all matched terms.

    Folds over the hits, tracking the last position of each matched term (0 if not yet seen).
    """

    def get_min_span(state: Column) -> Column:
        span_start = array_min(state["seen"])
        return least(
            state["shortest"], when(span_start > 0, state["position"] - span_start + 1)
        )

    def update_state(state: Column, hit: Column) -> Column:
        def update_last_position(term: Column, last_position: Column) -> Column:
            return when(term == hit["term"], hit["position"]).otherwise(last_position)

        last_positions = zip_with(matched_terms, state["seen"], update_last_position)
        return _state_struct(
            hit["position"], seen=last_positions, shortest=get_min_span(state)
        )

    initial_positions = array_repeat(lit(0), size(matched_terms))
    initial_state = _state_struct(
        lit(0), seen=initial_positions, shortest=lit(None).cast("int")
    )
    return aggregate(hits, initial_state, update_state, get_min_span)


def _state_struct(position: Column, **fields: Column) -> Column:
    fields = {"position": position, **fields}
    return struct(*(value.alias(name) for name, value in fields.items()))
