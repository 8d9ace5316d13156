"""Jobs that run the operators on ``documents``, ``labels``, ``benchmark`` and ``embeddings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    crc32,
    get,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from ledgerloom.llm.centroids import (
    NUM_CLUSTERS,
    NUM_ITERATIONS,
    cluster_vectors,
    total_distance,
)
from ledgerloom.llm.corpus import (
    MAX_LABELLED,
    assign_fold,
    read_benchmark,
    read_documents,
    read_labels,
)
from ledgerloom.llm.curriculum import plan_mix, assign_schedules_round_robin
from ledgerloom.llm.decontamination import compute_benchmark_overlap
from ledgerloom.llm.filter_audit import TextFilters, audit_orders, count_masks
from ledgerloom.llm.language import identify_languages, fit_language_filters
from ledgerloom.llm.quality import fit_text_classifier, score_quality
from ledgerloom.llm.repeats import WINDOW_BYTES, remove_duplicate_substrings
from ledgerloom.llm.simhash import find_near_duplicate_groups
from ledgerloom.llm.surrogates import replace_personal_data
from ledgerloom.llm.syncmers import fingerprint_documents
from ledgerloom.llm.token_shards import read_token_shards, write_token_shards
from ledgerloom.llm.toxicity import learn_lexicon, score_toxicity
from ledgerloom.llm.word_windows import WINDOW_WORDS, remove_repeated_windows
from ledgerloom.session import new_scratch_path
from ledgerloom.sources.inputs import repartition_if_small, table_path

# DuckDB reference query for ``benchmark_contamination``; compares all windows.
BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), widths AS (
    SELECT list(DISTINCT least(len(words), 13)) AS every FROM texts WHERE is_item AND words <> []
), sized AS (
    SELECT *, unnest(if(is_item, [least(len(words), 13)], (SELECT every FROM widths))) AS width
    FROM texts WHERE words <> []
), windows AS (
    SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS place,
        unnest([array_to_string(words[p : p + width - 1], ' ')
                FOR p IN range(1, len(words) - width + 2)]) AS passage
    FROM sized
), hit_words AS (
    SELECT doc.id, item.id::VARCHAR AS item_id, unnest(range(doc.place, doc.place + doc.width)) AS p
    FROM windows doc JOIN windows item USING (passage) WHERE item.is_item AND NOT doc.is_item
), hits AS (
    SELECT id, count(DISTINCT p) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
"""

# DuckDB reference query for ``repeated_windows``; ranks all windows.
REPEATED_WINDOWS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
    FROM placed QUALIFY place + 19 <= n
), repeats AS (
    FROM windows QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed
    ANTI JOIN (SELECT doc_id, unnest(range(place, place + 20)) AS place FROM repeats)
        USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

# DuckDB reference query for ``filter_interactions``; evaluates every filter order on every text.
FILTER_INTERACTIONS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, quality, toxic, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), steps AS (
    SELECT concat(a.x, b.x, c.x, d.x, e.x) AS filter_order, unnest([1, 2, 3, 4, 5]) AS step
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE list_unique([a.x, b.x, c.x, d.x, e.x]) = 5
), tried AS (
    SELECT *, contains(failed, filter_order[step]) AS fails,
        translate(failed, left(filter_order, step - 1), '') <> failed AS is_gone
    FROM judged, steps
), counted AS (
    SELECT part, filter_order, step,
        count(*) FILTER (NOT fails AND NOT is_gone) AS kept,
        count(*) FILTER (fails AND NOT is_gone) AS removed,
        count(*) FILTER (fails AND is_gone) AS redundant,
        count(*) FILTER (failed = filter_order[step]) AS unique_fails,
        count(*) FILTER (fails AND NOT is_gone AND quality = 1) AS good_lost,
        count(*) FILTER (fails AND NOT is_gone AND toxic = 1) AS toxic_lost
    FROM tried GROUP BY ALL
)
SELECT *, sum(removed) OVER (PARTITION BY part, filter_order[step])::BIGINT AS shapley FROM counted
"""


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write token shards in ``doc_id`` order and return a per-document summary of their contents."""
    shard_dir = output_dir or new_scratch_path(spark)
    write_token_shards(read_documents(spark, data_dir), shard_dir, tokenizer)
    return token_checksums(read_token_shards(spark, shard_dir))


def token_checksums(tokenized_docs: DataFrame) -> DataFrame:
    """Replace the token ids in the output of ``read_token_shards`` with a checksum."""
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def document_quality(
    spark: SparkSession, data_dir: str, most_labelled: int = MAX_LABELLED
) -> DataFrame:
    """Score the quality of every document, training on 80% of the labels.

    The documents have no URL, so ``source`` is used as the host and ``lang`` as the path.
    """
    docs = read_documents(spark, data_dir)
    is_holdout = assign_fold(5) == 0
    labels = read_labels(spark, data_dir, "quality").where(~is_holdout)
    scores = score_quality(
        docs, fit_text_classifier(docs, labels, most_labelled), "source", "lang"
    )
    return scores.drop("doc_key").withColumn("held_out", is_holdout)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document, training on 75% of the documents."""
    docs = read_documents(spark, data_dir)
    is_holdout = assign_fold(4) == 2
    return identify_languages(
        docs, fit_language_filters(docs.where(~is_holdout))
    ).select("doc_id", is_holdout.alias("held_out"), "lang_pred", "score")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document, so that later versions can be matched without its text."""
    return fingerprint_documents(read_documents(spark, data_dir)).select(
        "doc_id", "fingerprint"
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = WINDOW_BYTES
) -> DataFrame:
    """Return per-document statistics after removing substrings found in earlier documents."""
    return remove_duplicate_substrings(read_documents(spark, data_dir), window).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the personal data and secrets in every document with surrogates."""
    pseudonymized = replace_personal_data(read_documents(spark, data_dir))
    return pseudonymized.withColumn("n_entities", size("entities").cast("long"))


def training_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Plan each document's sample count and training positions, ordered by first position."""
    docs = read_documents(spark, data_dir)
    return (
        plan_mix(docs, assign_schedules_round_robin(docs), seed=seed)
        .select(
            "doc_id", "size", "source_size", "target", "taken", "source", "positions"
        )
        .orderBy(get("positions", 0).asc_nulls_last(), "doc_id")
    )


def document_toxicity(
    spark: SparkSession, data_dir: str, most_labelled: int = MAX_LABELLED
) -> DataFrame:
    """Score the toxicity of every document, training on 80% of the labels."""
    docs = read_documents(spark, data_dir)
    is_holdout = assign_fold(5) == 0
    labels = read_labels(spark, data_dir, "toxic").where(~is_holdout)
    return score_toxicity(
        docs, learn_lexicon(docs, labels, most_labelled=most_labelled)
    ).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "terms",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.select("doc_id", "fingerprint", "component_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, with a count and hash of the matching items."""
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    overlap = compute_benchmark_overlap(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_windows(
    spark: SparkSession, data_dir: str, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return per-document statistics after removing word n-grams that occurred earlier."""
    return remove_repeated_windows(read_documents(spark, data_dir), window).select(
        "doc_id", "n_words", "n_removed", sha2("kept", 256).alias("kept_sha256")
    )


def embedding_clusters(
    spark: SparkSession,
    data_dir: str,
    k: int = NUM_CLUSTERS,
    rounds: int = NUM_ITERATIONS,
) -> DataFrame:
    """Assign each valid embedding to a cluster and report per-cluster and total inertia."""
    vectors = repartition_if_small(
        spark.read.parquet(table_path(data_dir, "embeddings")), ["vec_id"]
    )
    assignments, clusters = cluster_vectors(vectors, k, rounds)
    (inertia,) = assignments.agg(total_distance("distance")).first()
    centroid_csv = array_join(col("centroid").cast("array<string>"), ",")
    cluster_stats = clusters.select(
        "cluster",
        col("inertia").alias("cluster_inertia"),
        lit(inertia).cast("long").alias("inertia"),
        sha2(centroid_csv, 256).alias("centroid_sha256"),
    )
    return assignments.join(broadcast(cluster_stats), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def filter_interactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    filters: TextFilters = TextFilters(),
) -> DataFrame:
    """Report what each of the five filters removes, per language and for every filter order.

    Reruns with the same ``output_dir`` are incremental and read only new document files.
    """
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    documents_path = table_path(data_dir, "documents")
    return audit_orders(count_masks(spark, documents_path, labels, output_dir, filters))
