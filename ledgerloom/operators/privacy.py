"""PII auditing, and redaction of sensitive data before it is logged or shared."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    regexp_count,
    regexp_replace,
    struct,
    when,
)

from ledgerloom.functions.sensitive import (
    PII_RULES,
    REDACTED,
    SECRET_PATTERNS,
    SENSITIVE_KEYS,
    redact_secrets,
)


def count_pii_matches(notes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the PII matches in ``text`` and the notes containing them, per key and PII kind."""
    notes_with_counts = _replace_and_count(
        notes, PII_RULES.values(), "_masked", "_counts"
    )
    findings = (
        struct(
            lit(kind).alias("kind"),
            F.sum(col("_counts")[index]).alias("matches"),
            count_if(col("_counts")[index] > 0).alias("notes"),
        )
        for index, kind in enumerate(PII_RULES)
    )
    return (
        notes_with_counts.groupBy(*keys)
        .agg(count("*").alias("_all_notes"), array(*findings).alias("_findings"))
        .select(*keys, "_all_notes", inline("_findings"))
        .where(col("matches") > 0)
        .withColumn("note_share", col("notes") / col("_all_notes"))
        .drop("_all_notes")
    )


def redact_texts(texts: DataFrame, extra_patterns: Sequence[str] = ()) -> DataFrame:
    """Redact ``text`` into ``redacted_text``, with per-pattern match counts in ``pattern_counts``.

    ``extra_patterns`` are Java regular expressions, applied and counted before the built-in ones.
    """
    rules = [
        (pattern, REDACTED) for pattern in (*extra_patterns, *SECRET_PATTERNS.values())
    ]
    return _replace_and_count(texts, rules, "redacted_text", "pattern_counts")


def redact_attributes(
    messages: DataFrame, sensitive_keys: Sequence[str] = SENSITIVE_KEYS
) -> DataFrame:
    """Return one row per message attribute, redacting values by sensitive key or else by pattern."""
    name = col("_attribute.attr_name")
    value = col("_attribute.attr_value")
    is_sensitive = name.isin(*sensitive_keys)
    redacted_by = when(is_sensitive, "key").when(col("attr_value") != value, "pattern")
    return (
        messages.select(
            "delivery_id",
            posexplode("message_attributes").alias("_place", "_attribute"),
        )
        .where(col("_attribute").isNotNull())
        .withColumn(
            "attr_value", when(is_sensitive, REDACTED).otherwise(redact_secrets(value))
        )
        .select(
            "delivery_id",
            (col("_place") + 1).alias("attr_no"),
            name.alias("attr_name"),
            "attr_value",
            redacted_by.alias("redacted_by"),
        )
    )


def _replace_and_count(
    texts: DataFrame, rules: Iterable[tuple[str, str]], output_col: str, counts_col: str
) -> DataFrame:
    """Apply rules to ``text`` in order, counting matches only where a rule changed the text."""
    staged = texts
    current_text = col("text")
    match_counts = []
    for index, (pattern, replacement) in enumerate(rules):
        temp_col = f"_after_{index}"
        staged = staged.withColumn(
            temp_col, regexp_replace(current_text, pattern, replacement)
        )
        replaced_text = col(temp_col)
        match_counts.append(
            when(replaced_text == current_text, 0).otherwise(
                regexp_count(current_text, lit(pattern))
            )
        )
        current_text = replaced_text
    return staged.select(
        *texts.columns,
        current_text.alias(output_col),
        when(col("text").isNotNull(), array(*match_counts)).alias(counts_col),
    )
