"""Keyword and sentiment aggregates over each business's indexed documents."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    count_if,
    explode,
    inline,
    lower,
    transform,
    trunc,
    when,
)

from ledgerloom.functions.columns import deduplicate_by_field
from ledgerloom.functions.times import utc_date
from ledgerloom.operators.relational import top_per_group
from ledgerloom.operators.sentiment import NEGATIVE, POSITIVE

TOP_KEYWORDS = 20


def top_keywords(entries: DataFrame, k: int = TOP_KEYWORDS) -> DataFrame:
    """Return each business's top ``k`` keywords by total score.

    A keyword counts once per entry, with its highest score. Keywords are deduplicated by sorting
    within the row, so only per-business sums are shuffled.
    """
    valid_keywords = F.filter(
        "indexed_metadata.ranked_keywords",
        lambda pair: pair["keyword"].isNotNull() & _is_finite(pair["score"]),
    )
    lowercased = transform(
        valid_keywords, lambda pair: pair.withField("keyword", lower(pair["keyword"]))
    )
    weights = (
        entries.select(
            "business_id",
            inline(deduplicate_by_field(lowercased, "keyword", ascending=False)),
        )
        .groupBy("business_id", "keyword")
        .agg(count("*").alias("entries"), F.sum("score").alias("weight"))
    )
    order = [F.round("weight", 6).desc(), "keyword"]
    return top_per_group(weights, ["business_id"], order, k, "keyword_rank").select(
        "business_id", "keyword_rank", "keyword", "entries", "weight"
    )


def entity_sentiment_by_month(entries: DataFrame) -> DataFrame:
    """Count the entries mentioning each entity and aggregate sentiment by business and month."""
    sentiment = col("sentiment")
    polarity = col("polarity")
    mean_polarity = avg(when(_is_finite(polarity), polarity))
    return (
        entries.select(
            "business_id",
            explode(array_distinct("indexed_metadata.entities")).alias("entity"),
            trunc(utc_date(col("indexed_at")), "month").alias("month_start"),
            "sentiment_analysis.*",
        )
        .where(col("entity").isNotNull())
        .groupBy("business_id", "entity", "month_start")
        .agg(
            count("*").alias("mentions"),
            count_if(sentiment == POSITIVE).alias("positive"),
            count_if(sentiment == NEGATIVE).alias("negative"),
            when(F.abs(mean_polarity) <= 1e-12, 0.0)
            .otherwise(mean_polarity)
            .alias("mean_polarity"),
        )
    )


def _is_finite(value: Column) -> Column:
    """Check that a value is finite. Spark orders NaN above infinity, so one test excludes both."""
    return F.abs(value) < math.inf
