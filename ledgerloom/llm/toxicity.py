"""Score toxicity as the density of weighted lexicon terms, matched in one Aho-Corasick pass."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode_outer,
    greatest,
    pmod,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from ledgerloom.llm.corpus import MAX_LABELLED, sample_labelled_documents
from ledgerloom.llm.folding import (
    SENTENCE_END,
    fold_text,
    build_skeleton,
    build_spelling_pattern,
    deobfuscate,
)
from ledgerloom.llm.texts import (
    as_bytes,
    as_string,
    apply_per_row,
    shingles,
    word_slices,
)
from ledgerloom.operators.models import Model, apply_model
from ledgerloom.operators.relational import latest_per_key, union_all
from ledgerloom.session import checkpointed

# Added to each text's word count, so that a single match does not flag a short text as toxic.
_PADDING_WORDS = 50
_STEM_LETTERS = 5
_SHINGLE_WORDS = 5
_NUM_FOLDS = 4
_MIN_WEIGHT = 0.25
_CONFIDENCE_Z = 2.0
_MATCHES_SCHEMA = "density double, terms array<string>"


@dataclass(frozen=True)
class Lexicon:
    """Weighted words, phrases and ``stems*``, plus exception phrases in which they are harmless.

    ``threshold`` is the weight per word at which a text is equally likely to be toxic or non-toxic.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    threshold: float = 0.005


# Common English abusive terms, terms that are often but not always abusive, and their benign uses.
_ABUSIVE_TERMS = """
    asshole*, bastard, bastards, bitch*, cretin, dimwit*, drop dead, dumbass*, fuck*, go to hell,
    idiot*, imbecile*, jackass*, kill yourself, moron*, scum, scumbag*, shit*, stupid*
"""
_AMBIGUOUS_TERMS = """
    clown, disgusting, dumb, filth, garbage, jerk, loser, losers, pathetic, shut up, trash, vermin,
    worthless
"""
_ALLOWLISTED_PHRASES = """
    circus clown, clown fish, dumb luck, garbage collect*, garbage truck*, idiot proof,
    jerk chicken, knee jerk, pond scum, shitake, soap scum, take out the trash, trash bag*,
    trash can
"""


def _parse_terms(terms: str) -> list[str]:
    return [term.strip() for term in terms.split(",")]


STARTER_LEXICON = Lexicon(
    dict.fromkeys(_parse_terms(_ABUSIVE_TERMS), 1.0)
    | dict.fromkeys(_parse_terms(_AMBIGUOUS_TERMS), 0.5),
    _parse_terms(_ALLOWLISTED_PHRASES),
)


def score_toxicity(docs: DataFrame, lexicon: Lexicon = STARTER_LEXICON) -> DataFrame:
    """Return each row's ``doc_id``, a ``score`` from 0 to 1, and the distinct matched ``terms``.

    When several terms start at the same word, the highest weight wins, with ties going to the term
    that sorts last. Matches that start inside an exception are ignored, and phrases never cross a
    sentence boundary. The score is 0.5 at the lexicon's threshold, and 0 for a text with no matches
    or no words. Long texts are searched in full and need more matches to reach the same score.
    """
    density_squared = F.pow("found.density", 2)
    return docs.select(
        "doc_id", _match_lexicon(docs.sparkSession, lexicon).alias("found")
    ).select(
        "doc_id",
        (density_squared / (density_squared + lexicon.threshold**2)).alias("score"),
        "found.terms",
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    starter: Lexicon = STARTER_LEXICON,
    most_labelled: int = MAX_LABELLED,
) -> Lexicon:
    """Fit ``starter`` on at most ``most_labelled`` documents whose ``label`` is 1 (toxic) or 0.

    A word or stem is weighted by how far the lower confidence bound of its toxic rate exceeds the
    base rate. Starter terms are dropped if the labels show them to be harmless. The threshold
    minimises the error on out-of-fold scores. Returns ``starter`` unchanged unless both classes
    are present.
    """
    spark = docs.sparkSession
    sample = sample_labelled_documents(docs, labels, most_labelled)
    # Near-duplicates usually share their minimum shingle hash. Deduplicate on it so that their
    # rare words do not all end up in the lexicon.
    sketched = sample.withColumn(
        "sketch", apply_per_row(_min_shingle_hash, "long", as_bytes())
    )
    examples = checkpointed(
        latest_per_key(sketched, ["sketch", "label"], ["doc_id"]).withColumn(
            "fold", pmod(xxhash64("sketch"), _NUM_FOLDS)
        )
    )
    n_toxic, n_total = examples.agg(count_if("label"), count("*")).first()
    if not 0 < n_toxic < n_total:
        return starter
    counts, base_rate = _count_terms_by_fold(examples, list(starter.weights))

    def fit_on_folds(folds: Sequence[int]) -> Lexicon:
        weights = dict(_weights(counts, folds, starter.weights, base_rate))
        return replace(starter, weights=weights)

    def score_held_out_fold(fold: int) -> DataFrame:
        fold_lexicon = fit_on_folds(
            [other for other in range(_NUM_FOLDS) if other != fold]
        )
        density = _match_lexicon(spark, fold_lexicon)["density"].alias("density")
        return examples.where(col("fold") == fold).select(density, "label")

    scored = union_all(map(score_held_out_fold, range(_NUM_FOLDS))).toArrow()
    threshold = _find_best_threshold(
        scored["density"].to_numpy(), scored["label"].to_numpy()
    )
    return replace(
        fit_on_folds(range(_NUM_FOLDS)), threshold=threshold or starter.threshold
    )


def _match_lexicon(spark: SparkSession, lexicon: Lexicon) -> Column:
    return apply_model(
        spark, partial(_build_matcher, lexicon), as_string(), _MATCHES_SCHEMA
    )


def _build_matcher(lexicon: Lexicon) -> Model:
    """Build a matcher that finds term skeletons with an automaton, then verifies their spelling."""
    automaton = ahocorasick.Automaton()
    for term, weight in [
        *lexicon.weights.items(),
        *((phrase, None) for phrase in lexicon.exceptions),
    ]:
        if words := deobfuscate(term.lower()).split():
            normalised = " ".join(["", *words]) + ("" if term.endswith("*") else " ")
            skeleton, _ = build_skeleton(normalised)
            entry = (
                len(skeleton),
                re.compile(build_spelling_pattern(normalised)),
                term,
                weight,
            )
            automaton.add_word(skeleton, [*automaton.get(skeleton, []), entry])
    automaton.make_automaton()

    def match(text: str) -> tuple[float, list[str]]:
        normalised = f" {deobfuscate(text)} "
        best_by_start = {}
        exempt_positions = set()
        skeleton, offsets = build_skeleton(normalised)
        for end, entries in automaton.iter(skeleton) if len(automaton) else ():
            for length, pattern, term, weight in entries:
                start = end - length + 1
                if not pattern.match(normalised, offsets[start]):
                    continue
                if weight is None:
                    exempt_positions.update(range(start, end))
                else:
                    best_by_start[start] = max(
                        (weight, term), best_by_start.get(start, (weight, term))
                    )
        hits = [
            hit for start, hit in best_by_start.items() if start not in exempt_positions
        ]
        n_words = skeleton.count(" ") - 1 - skeleton.count(SENTENCE_END)
        density = sum(weight for weight, _ in hits) / (n_words + _PADDING_WORDS)
        return density, sorted({term for _, term in hits})

    return partial(map, match)


def _min_shingle_hash(text: bytes) -> int:
    slices = (
        shingles(words, _SHINGLE_WORDS)
        for _, words in word_slices(text, _SHINGLE_WORDS)
    )
    return min(map(xxh3_64_intdigest, chain([text], chain.from_iterable(slices)))) >> 1


def _extract_terms(text: str) -> list[str]:
    """Return the distinct words and their stems. A stem appears once per distinct word form."""
    distinct_words = set()
    for _, word_slice in word_slices(fold_text(text).encode()):
        distinct_words.update(word_slice)
    words = [word.decode() for word in distinct_words]
    return [
        *words,
        *(f"{word[:_STEM_LETTERS]}*" for word in words if len(word) >= _STEM_LETTERS),
    ]


def _count_terms_by_fold(
    examples: DataFrame, starter_terms: list[str]
) -> tuple[list[Row], float]:
    """Return per-fold ``toxic`` and ``all`` term counts, and the toxic rate over all occurrences.

    Counts are collected only for starter terms and for terms that reach the minimum weight on all
    folds or with one fold held out.
    """
    fold_filters = [col("fold") == fold for fold in range(_NUM_FOLDS)]
    terms = explode_outer(
        apply_per_row(_extract_terms, "array<string>", as_string())
    ).alias("term")
    counts = checkpointed(
        examples.select("fold", "label", terms)
        .fillna({"term": ""})
        .groupBy("term")
        .agg(
            count_if("label").alias("toxic_uses"),
            count("*").alias("uses"),
            array(
                *(count_if(in_fold & col("label")) for in_fold in fold_filters)
            ).alias("toxic"),
            array(*map(count_if, fold_filters)).alias("all"),
        )
    )
    n_toxic, n_total = counts.agg(F.sum("toxic_uses"), F.sum("uses")).first()
    base_rate = n_toxic / n_total
    held_out = [
        (0, 0),
        *((col("toxic")[fold], col("all")[fold]) for fold in range(_NUM_FOLDS)),
    ]
    lower_bounds = (
        _wilson_interval(col("toxic_uses") - a, col("uses") - b)[0] for a, b in held_out
    )
    meets_min_weight = (greatest(*lower_bounds) - base_rate) / (
        1 - base_rate
    ) >= _MIN_WEIGHT
    return (
        counts.where(meets_min_weight | col("term").isin(starter_terms)).collect(),
        base_rate,
    )


def _weights(
    counts: list[Row],
    folds: Sequence[int],
    starter_weights: Mapping[str, float],
    base_rate: float,
) -> Iterator[tuple[str, float]]:
    bounds = {
        row.term: _wilson_interval(
            *(sum(per_fold[i] for i in folds) for per_fold in (row.toxic, row.all))
        )
        for row in counts
    }
    for term in sorted(bounds.keys() | starter_weights.keys()):
        lower, upper = bounds.get(term, (0.0, 1.0))
        learned_weight = (lower - base_rate) / (1 - base_rate)
        if learned_weight >= _MIN_WEIGHT or (term in starter_weights and upper >= 0.5):
            yield term, max(learned_weight, starter_weights.get(term, 0.0))


def _wilson_interval(successes: int | Column, total: int | Column) -> tuple:
    """Return the Wilson confidence interval for a proportion. Accepts numbers or columns."""
    z_squared = _CONFIDENCE_Z**2
    centre = successes + z_squared / 2
    margin = (
        _CONFIDENCE_Z
        * (successes * (total - successes) / (total + 1e-12) + z_squared / 4) ** 0.5
    )
    return (centre - margin) / (total + z_squared), (centre + margin) / (
        total + z_squared
    )


def _find_best_threshold(densities: np.ndarray, is_toxic: np.ndarray) -> float | None:
    """Return the midpoint of adjacent densities with the fewest errors, or None if all are equal."""
    values, inverse = np.unique(densities, return_inverse=True)
    if len(values) < 2:
        return None
    best_index = np.cumsum(np.bincount(inverse, np.where(is_toxic, 1, -1)))[
        :-1
    ].argmin()
    return float(values[best_index] + values[best_index + 1]) / 2
