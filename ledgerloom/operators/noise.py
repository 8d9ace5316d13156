"""Noise word detection: generic noise, and high-frequency words specific to a business or file."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    bool_or,
    call_function,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    inline,
    length,
    lit,
    lower,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from ledgerloom.conventions import UPLOAD_KEY
from ledgerloom.functions.characters import DIGIT, SPACE, WORD_CHARACTERS, trim_space
from ledgerloom.functions.columns import null_to_empty_array
from ledgerloom.operators.lexicon import get_stopwords
from ledgerloom.operators.relational import (
    broadcast_if_small,
    count_elements,
    join_skewed,
    top_per_group,
)
from ledgerloom.session import checkpointed

MIN_WORD_LENGTH = 3
PROFILE_WORDS = 50
READING_ORDER = ["upload_timestamp", "batch_id", "chunk_id"]

# Tracking this many words keeps the sketch's count error below 0.1% of the total token count.
SKETCH_WORDS = 6_000


def strip_punctuation(text: Column) -> Column:
    """Remove all characters except letters, numbers, underscores and whitespace."""
    return regexp_replace(text, f"[^{WORD_CHARACTERS}{SPACE}]++", "")


def norm_of(word: Column) -> Column:
    """Normalize a word or entity name by trimming, stripping punctuation and lowercasing."""
    return lower(strip_punctuation(trim_space(word)))


def noise_reason(norm: Column, is_stopword: Column) -> Column:
    """Classify a normalized word as ``stopword``, ``short``, ``repeated``, ``digits`` or null."""
    return (
        when(is_stopword, "stopword")
        .when(length(norm) < MIN_WORD_LENGTH, "short")
        .when(norm.rlike(r"(?s)(.)\1\1"), "repeated")
        .when(norm.rlike(rf"\A{DIGIT}++\z"), "digits")
    )


def with_noise_reason(df: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add a ``noise_reason`` column that classifies the ``norm`` column."""
    return df.join(get_stopwords(lexicon), col("norm") == col("term"), "left").select(
        *df.columns, noise_reason(col("norm"), col("is_stopword")).alias("noise_reason")
    )


def classify_vocabulary(chunks: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return ``occurrences``, ``chunks`` and ``noise_reason`` per distinct normalized token."""
    normalized_words = transform("tokens.word", norm_of)
    return with_noise_reason(
        count_elements(chunks, [], normalized_words, "norm", "chunks"), lexicon
    )


def count_words(
    chunks: DataFrame, keys: Sequence[str], order: Sequence[str] = READING_ORDER
) -> DataFrame:
    """Compute ``uses``, ``first_seen`` and ``is_name`` for each key and ``word``.

    Each chunk also emits a null sentinel word, whose ``uses`` is the chunk count, so a key with no
    words still gets a row. Combine counts from separate chunks with ``merge_word_counts``.
    """
    entity_names = transform(
        null_to_empty_array("entities.text"),
        lambda name: strip_punctuation(lower(name)),
    )
    is_occurrence = col("_place") <= col("_uses")
    entries = concat(array(lit(None)), "_words", array_compact(entity_names))
    return merge_word_counts(
        chunks.withColumn("_words", _eligible_words())
        .withColumn("_uses", size("_words"))
        .select("*", posexplode(entries).alias("_place", "word"))
        .select(
            *keys,
            "word",
            is_occurrence.cast("bigint").alias("uses"),
            when(is_occurrence, struct(*order, col("_place").alias("place"))).alias(
                "first_seen"
            ),
            (~is_occurrence).alias("is_name"),
        ),
        keys,
    )


def merge_word_counts(word_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return word_counts.groupBy("word", *keys).agg(
        F.sum("uses").alias("uses"),
        F.min("first_seen").alias("first_seen"),
        bool_or("is_name").alias("is_name"),
    )


def noise_words(
    word_counts: DataFrame, keys: Sequence[str], top_k: int = PROFILE_WORDS
) -> DataFrame:
    """Return each key's ``chunks`` count and ``noise_words``, its top words excluding entity names.

    Ties are broken by first occurrence. Names are excluded after ranking and are not backfilled.
    """
    is_word = col("word").isNotNull()
    top_words = top_per_group(
        word_counts.where(col("uses") > 0),
        keys,
        [is_word, desc("uses"), "first_seen"],
        top_k + 1,
    )
    return top_words.groupBy(*keys).agg(
        F.sum(when(~is_word, col("uses"))).alias("chunks"),
        sort_array(collect_list(when(~col("is_name"), col("word")))).alias(
            "noise_words"
        ),
    )


def build_business_profiles(chunks: DataFrame, last_updated: datetime) -> DataFrame:
    """Build a noise word profile for each business from all of its chunks."""
    profiles = noise_words(count_words(chunks, ["business_id"]), ["business_id"])
    return profiles.select(
        "business_id", lit(last_updated).alias("last_updated"), "noise_words"
    )


def build_upload_profiles(word_counts: DataFrame) -> DataFrame:
    """Build profiles from one upload per business, using the upload time as ``last_updated``."""
    return noise_words(word_counts, UPLOAD_KEY).withColumnRenamed(
        "upload_timestamp", "last_updated"
    )


def estimate_frequent_words(
    chunks: DataFrame, top_k: int = PROFILE_WORDS, max_items_tracked: int = SKETCH_WORDS
) -> DataFrame:
    """Estimate each business's most frequent words with bounded-size frequent-item sketches.

    A sketch omits words whose counts fall within its error bound. If too few words remain, the
    business has a near-uniform word distribution, and only that business falls back to exact counts.
    """
    words = chunks.select("business_id", explode(_eligible_words()).alias("word"))
    sketch = call_function(
        "approx_top_k", col("word"), lit(top_k), lit(max_items_tracked)
    )
    covered_token_count = aggregate(
        "top.count", lit(0).cast("bigint"), lambda total, n: total + n
    )
    sketches = checkpointed(
        words.groupBy("business_id")
        .agg(sketch.alias("top"), count("*").alias("total_tokens"))
        .withColumn(
            "is_full",
            (size("top") == top_k) | (covered_token_count == col("total_tokens")),
        )
    )
    estimates = sketches.where("is_full").select(
        "business_id", inline("top").alias("word", "estimated_count"), "total_tokens"
    )
    fallback_businesses = sketches.where(~col("is_full")).select(
        "business_id", "total_tokens"
    )
    if fallback_businesses.isEmpty():
        return estimates
    exact_counts = (
        join_skewed(chunks, broadcast_if_small(fallback_businesses), ["business_id"])
        .withColumn("word", explode(_eligible_words()))
        .groupBy("business_id", "word", "total_tokens")
        .agg(count("*").alias("estimated_count"))
    )
    exact_top_words = top_per_group(
        exact_counts, ["business_id"], [desc("estimated_count"), "word"], top_k
    )
    return estimates.unionByName(exact_top_words.select(*estimates.columns))


def _eligible_words() -> Column:
    """Return a chunk's lowercased words in text order, excluding punctuation and short words."""
    eligible_tokens = F.filter(
        "tokens",
        lambda token: (length(token["word"]) >= MIN_WORD_LENGTH)
        & ~token["pos"].eqNullSafe("PUNCT"),
    )
    return null_to_empty_array(transform(eligible_tokens["word"], lower))
