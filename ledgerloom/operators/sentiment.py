"""Lexicon-based sentiment scoring of text chunks from word polarities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    col,
    greatest,
    lit,
    size,
    transform,
    when,
)

from ledgerloom.functions.segments import joined, extract_lowercase_tokens
from ledgerloom.operators.lexicon import with_lookup

POSITIVE = "Positive"
NEUTRAL = "Neutral"
NEGATIVE = "Negative"
NEUTRAL_BAND = 0.2


def with_sentiment(
    chunks: DataFrame, keys: Sequence[str], lexicon: DataFrame
) -> DataFrame:
    """Add the ``scored_words`` count, mean ``polarity`` and ``sentiment`` label of ``sentences``.

    The mean is rounded before labeling so that floating-point error cannot push a value on the
    boundary out of the neutral band.
    """
    tokenized_df = chunks.withColumn(
        "_words", extract_lowercase_tokens(joined(col("sentences")), r"\p{L}")
    )
    tokenized_df, get_polarity = with_lookup(
        tokenized_df, keys, col("_words"), lexicon, "polarity"
    )
    total = aggregate("_scores", lit(0.0), lambda acc, score: acc + score)
    rounded = F.round("polarity", 12)
    label = when(rounded > NEUTRAL_BAND, POSITIVE).when(
        rounded < -NEUTRAL_BAND, NEGATIVE
    )
    return (
        tokenized_df.withColumn(
            "_scores", array_compact(transform("_words", get_polarity))
        )
        .select(
            *chunks.columns,
            size("_scores").alias("scored_words"),
            (total / greatest(size("_scores"), lit(1))).alias("polarity"),
        )
        .withColumn("sentiment", label.otherwise(NEUTRAL))
    )
