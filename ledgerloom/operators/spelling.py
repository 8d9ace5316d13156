"""Spelling correction as an equi-join on deletion variants (Garbe's symmetric delete algorithm).

Two words within two edits of each other become equal after deleting at most two characters from
each. These variants are the join key, so edit distance is computed only for pairs that share one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_size,
    arrow_udf,
    bitwise_not,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    length,
    lit,
    lower,
    ltrim,
    regexp_replace,
    sequence,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from ledgerloom.functions.characters import (
    SPACE,
    WORD,
    WORD_END,
    WORD_START,
    find_matches,
)
from ledgerloom.operators.lexicon import with_lookup
from ledgerloom.session import checkpointed

MAX_EDIT_DISTANCE = 2

_WORD_PATTERN = r"\p{L}{3,}+"


def suggest_corrections(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return each unknown word in ``text`` with its ``occurrences`` and nearest dictionary term.

    Ties are broken by highest frequency, then by code point order. ``suggestion`` and
    ``distance`` are null if no term is within two edits.
    """
    unknown_words = _count_unknown_words(texts, lexicon)
    terms = _get_dictionary(lexicon)
    # Skip words too long to match any term, as they would generate many deletion variants.
    max_length = terms.select(F.max(length("term"))).scalar()
    eligible_word = when(length("word") <= max_length + MAX_EDIT_DISTANCE, col("word"))
    pairs = _with_deletion_variants(unknown_words, eligible_word).join(
        _with_deletion_variants(terms, col("term")).hint("shuffle_hash"),
        "remainder",
        "left",
    )
    distance = arrow_udf(_alignment_distances, "int")(
        when(col("term").isNotNull(), col("word")), "term"
    )
    candidate = when(
        col("term").isNotNull() & (col("distance") <= MAX_EDIT_DISTANCE),
        struct("distance", bitwise_not("frequency"), col("term").alias("suggestion")),
    )
    return (
        pairs.withColumn("distance", distance)
        .groupBy("word", "occurrences")
        .agg(F.min(candidate).alias("best"))
        .select("word", "occurrences", "best.suggestion", "best.distance")
    )


def apply_corrections(texts: DataFrame, key: str, suggestions: DataFrame) -> DataFrame:
    """Replace the misspelled words in each ``text`` and count the ``corrections``.

    Words are separated by single spaces, with no space before punctuation. Each text is rewritten
    within its row; at most its distinct words are involved in a join.
    """
    spaced_text = ltrim(regexp_replace("text", f"{SPACE}*+({WORD}++)", " $1"))
    normalized_text = regexp_replace(spaced_text, f"{SPACE}++(?!{WORD})", "")
    word_pattern = f"{WORD_START}{_WORD_PATTERN}{WORD_END}"
    corrections = checkpointed(
        suggestions.select(col("word").alias("term"), "suggestion")
    )
    df = texts.select(key, normalized_text.alias("text"))
    df = df.withColumn("words", find_matches(col("text"), word_pattern))
    lowercase_words = transform("words", lower)
    df, get_correction = with_lookup(
        df, [key], lowercase_words, corrections, "suggestion"
    )

    words = zip_with(
        "fixes", "words", lambda correction, word: coalesce(correction, word)
    )
    separators = split("text", word_pattern)
    parts = zip_with(
        separators, words, lambda separator, word: concat_ws("", separator, word)
    )
    return df.withColumn("fixes", transform(lowercase_words, get_correction)).select(
        key,
        array_join(parts, "").alias("corrected_text"),
        array_size(array_compact("fixes")).alias("corrections"),
    )


def _get_dictionary(lexicon: DataFrame) -> DataFrame:
    return lexicon.where(col("frequency").isNotNull()).select("term", "frequency")


def _count_unknown_words(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    tokens = find_matches(col("text"), f"{WORD_START}{_WORD_PATTERN}{WORD_END}")
    return (
        texts.select(explode(tokens).alias("spelling"))
        .groupBy(lower("spelling").alias("word"))
        .agg(count("*").alias("occurrences"))
        .join(_get_dictionary(lexicon), col("word") == col("term"), "left_anti")
    )


def _with_deletion_variants(df: DataFrame, word: Column) -> DataFrame:
    """Explode ``word`` into variants with up to two deletions. A null word yields one null row.

    Position 0 deletes nothing, and each deletion is to the left of the previous one, so no
    combination of positions is generated twice.
    """
    df = df.withColumns({"remainder": word, "_cut": length(word) + 1})
    variant = col("remainder")
    position = col("_cut")
    positions = sequence(lit(0), greatest(position - 1, lit(0)))
    for _ in range(MAX_EDIT_DISTANCE):
        df = df.withColumn("_cut", explode(positions)).withColumn(
            "remainder",
            concat(F.left(variant, position - 1), substr(variant, position + 1)),
        )
    return df.drop("_cut")


def _alignment_distances(words: pa.Array, terms: pa.Array) -> pa.Array:
    """Compute optimal string alignment distances for a batch of pairs, one DP row at a time.

    An adjacent transposition counts as one edit, whereas Spark's ``levenshtein`` counts two.
    """
    left, left_lengths = _to_code_points(words)
    right, right_lengths = _to_code_points(terms)
    pair_indices = np.arange(len(words))
    distances = right_lengths
    prev_row = row = np.tile(
        np.arange(len(right) + 1, dtype=np.int32)[:, None], len(words)
    )
    for i, char in enumerate(left):
        prev_prev_row, prev_row = prev_row, row
        row = prev_row + 1
        np.minimum(row[1:], prev_row[:-1] + (char != right), out=row[1:])
        if i:
            is_transposed = (char == right[:-1]) & (left[i - 1] == right[1:])
            np.minimum(
                row[2:], prev_prev_row[:-2] + 1, out=row[2:], where=is_transposed
            )
        for j in range(len(right)):
            np.minimum(row[j + 1], row[j] + 1, out=row[j + 1])
        distances = np.where(
            left_lengths == i + 1, row[right_lengths, pair_indices], distances
        )
    return pa.array(distances, pa.int32())


def _to_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded code point matrix with one column per word, and the word lengths.

    Nulls are treated as empty strings.
    """
    padded = words.fill_null("").to_numpy(zero_copy_only=False).astype(str)
    matrix = padded.view(np.uint32).reshape(len(words), -1)
    return np.ascontiguousarray(matrix.T), np.char.str_len(padded)
