"""Pseudonymization of personal data (PII) with realistic surrogates.

Entities map one-to-one to surrogates across the corpus, and no surrogate is itself an entity in
the corpus. A model can therefore still learn coreference without learning about real people.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    explode,
    inline_outer,
    isnotnull,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ledgerloom.functions.columns import null_to_empty_array
from ledgerloom.llm.corpus import doc_key
from ledgerloom.llm.entities import find_mentions
from ledgerloom.llm.lookalikes import candidate, match_mention_format
from ledgerloom.llm.names import GIVEN_NAMES, NAME_KINDS, UNKNOWN_GENDER
from ledgerloom.llm.texts import as_string, apply_per_row
from ledgerloom.operators.relational import checkpoint_lookup, join_skewed, union_all
from ledgerloom.session import checkpointed, scratch_folder, get_shuffle_partitions

_ENTITY_KEY = ["kind", "value"]
_CANDIDATES_PER_ROUND = 6
_MENTIONS_TYPE = "array<struct<start: long, end: long, kind: string, value: string>>"
_REWRITTEN_SCHEMA = (
    "text string, entities array<struct<start: long, end: long, kind: string>>"
)


def replace_personal_data(
    docs: DataFrame,
    key: bytes | None = None,
    given_names: Mapping[str, str] = GIVEN_NAMES,
) -> DataFrame:
    """Return each row's ``doc_id``, rewritten ``text`` and updated entity spans (``entities``).

    Replaces names; street, e-mail, IP and MAC addresses; phone, card, IBAN, PAN, Aadhaar and
    social security numbers; and passwords, tokens and keys. ``given_names`` maps lowercase names
    to ``FEMALE`` or ``MALE``. Long texts are scanned in full. Texts with no detected entities are
    returned unchanged, and null texts stay null.

    The same ``key`` gives an entity the same surrogate across corpora, barring collisions. By
    default the key is a digest of all detected entities, so reruns are deterministic and no secret
    is stored. Pass a key if the corpus has so few entities that all of them could be guessed.
    """
    texts = docs.select(doc_key(), "text")
    mentions_col = apply_per_row(
        partial(find_mentions, given_names=given_names), _MENTIONS_TYPE, as_string()
    )
    mentions = checkpointed(
        texts.select("doc_key", inline_outer(mentions_col))
        .where(isnotnull("kind"))
        .distinct()
    )
    entities = checkpointed(_deduplicate_entities(mentions))
    surrogates = assign_surrogates(entities, key or _hash_entities(entities))
    surrogates = _with_entity_category(surrogates).drop("kind")
    edit = struct("start", "end", "kind", "surrogate")
    edits = checkpoint_lookup(
        join_skewed(_with_entity_category(mentions), surrogates, ["sort", "value"])
        .groupBy("doc_key")
        .agg(sort_array(collect_list(edit)).alias("edits"))
    )
    rewritten = apply_per_row(
        _apply_edits, _REWRITTEN_SCHEMA, when(isnotnull("edits"), as_string()), "edits"
    )
    return (
        texts.join(edits, "doc_key", "left")
        .withColumn("new", rewritten)
        .select(
            "doc_key.doc_id",
            coalesce("new.text", "text").alias("text"),
            null_to_empty_array("new.entities").alias("entities"),
        )
    )


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign each distinct (``kind``, ``value``) a unique ``surrogate`` that matches no real value.

    Each round generates several candidates per entity and drops those already in use. Collisions
    are resolved by lowest attempt number, and unassigned entities are retried in the next round.
    """
    spark = entities.sparkSession
    candidate_col = apply_per_row(
        partial(candidate, key), "string", *_ENTITY_KEY, "attempt"
    )
    used_values = entities.select(col("value").alias("surrogate"))
    unassigned = entities
    assignments = []
    num_remaining = entities.count()
    with scratch_folder(spark) as scratch_dir:
        for first_attempt in count(0, _CANDIDATES_PER_ROUND):
            attempts = explode(
                lit(list(range(first_attempt, first_attempt + _CANDIDATES_PER_ROUND)))
            )
            assigned = (
                unassigned.repartition(get_shuffle_partitions(spark), *_ENTITY_KEY)
                .withColumn("attempt", attempts)
                .withColumn("surrogate", candidate_col)
                .join(used_values, "surrogate", "left_anti")
                .groupBy("surrogate")
                .agg(F.min(struct("attempt", *_ENTITY_KEY)).alias("winner"))
                .groupBy("winner.kind", "winner.value")
                .agg(min_by("surrogate", "winner.attempt").alias("surrogate"))
            )
            assigned.write.parquet(f"{scratch_dir}/{first_attempt}")
            assigned = spark.read.schema(assigned.schema).parquet(
                f"{scratch_dir}/{first_attempt}"
            )
            assignments.append(assigned)
            num_remaining -= assigned.count()
            if not num_remaining:
                break
            used_values = used_values.unionByName(assigned.select("surrogate"))
            unassigned = entities.join(union_all(assignments), _ENTITY_KEY, "left_anti")
        return checkpointed(union_all(assignments))


def _deduplicate_entities(mentions: DataFrame) -> DataFrame:
    """Return distinct entities. Each name gets its most frequent kind, ranking unknown gender last."""
    priority = struct(col("kind") != UNKNOWN_GENDER, "count", "kind")
    mention_counts = _with_entity_category(mentions.groupBy(*_ENTITY_KEY).count())
    return (
        mention_counts.groupBy("sort", "value")
        .agg(max_by("kind", priority).alias("kind"))
        .drop("sort")
    )


def _with_entity_category(df: DataFrame) -> DataFrame:
    kind = col("kind")
    return df.withColumn("sort", when(kind.isin(NAME_KINDS), "name").otherwise(kind))


def _hash_entities(entities: DataFrame) -> bytes:
    checksums = entities.agg(
        *(bit_xor(xxhash64(lit(salt), *_ENTITY_KEY)) for salt in range(4))
    )
    return hashlib.sha256(repr(tuple(checksums.first())).encode()).digest()


def _apply_edits(
    text: str | None, edits: list[dict] | None
) -> tuple[str, list[tuple]] | None:
    if edits is None:
        return None
    parts, entities, cursor, shift = [], [], 0, 0
    for start, end, kind, surrogate in map(dict.values, edits):
        replacement = match_mention_format(text[start:end], kind, surrogate)
        parts += [text[cursor:start], replacement]
        entities.append((start + shift, start + shift + len(replacement), kind))
        cursor = end
        shift = shift + len(replacement) - (end - start)
    return "".join([*parts, text[cursor:]]), entities
