"""Streaming jobs that incrementally update chunks, noise profiles and search results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, size

from ledgerloom.conventions import INDEX_DIMENSION, UPLOAD_KEY
from ledgerloom.operators import noise
from ledgerloom.operators.chunking import clean_chunks
from ledgerloom.operators.cleaning import CleaningConfig
from ledgerloom.operators.relational import join_skewed, latest_per_key
from ledgerloom.operators.text_search import DEFAULT_TOP_K, rank_hits
from ledgerloom.operators.vector_search import VectorSearch, find_nearest_entries
from ledgerloom.plans.loading import Load
from ledgerloom.session import checkpointed, run_concurrently
from ledgerloom.sources import service_tables
from ledgerloom.sources.history import History, read_before_batch
from ledgerloom.sources.inputs import read_table
from ledgerloom.sources.json_folders import JsonFiles
from ledgerloom.sources.outputs import OutputFolder
from ledgerloom.streaming.feeds import Feed

_PROFILE_SCHEMA = """
    business_id string, last_updated timestamp, chunks bigint, noise_words array<string>"""


def stream_index_notes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = Feed(),
    cleaning: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Clean, chunk and hash notes as they arrive, and return the chunks.

    Processing is stateless. Each chunk is appended once to ``note_chunks``,
    which is read with ``spark.read.parquet``.
    """
    notes = feed.open(OutputFolder(spark, output_dir), data_dir, "business_notes")
    chunks = clean_chunks(notes.rows, cleaning).drop("chunk_text")
    return notes.appended(chunks, "note_chunks").select(
        "doc_id",
        "batch_id",
        "business_id",
        "business_region",
        "subscription_type",
        "data_type",
        size("sentences").alias("sentence_count"),
        "text_hash",
    )


def stream_noise_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = Feed(),
) -> DataFrame:
    """Maintain and return each business's noise profile, based on its latest text file.

    Writes one JSON file per business to ``noise_profiles``. ``word_tallies`` holds the latest
    file's word counts, which are incremented as more of its chunks arrive.
    """
    output = OutputFolder(spark, output_dir)
    profiles = service_tables.noise_profile_files(output)
    counts_table = output.table(
        "word_tallies", ["business_id"], located_by="upload_timestamp"
    )

    def update_profiles(chunks: DataFrame, batch_id: int | None) -> None:
        history = History(get_latest_uploads(chunks, profiles), batch_id)
        current_chunks = join_skewed(chunks, history.arrived, UPLOAD_KEY, "left_semi")
        batch_counts = noise.count_words(current_chunks, UPLOAD_KEY)
        prior_counts = history.of(counts_table, like=batch_counts)
        totals = checkpointed(
            noise.merge_word_counts(batch_counts.union(prior_counts), UPLOAD_KEY)
        )
        run_concurrently(
            spark,
            lambda: counts_table.upsert(totals, batch_id),
            lambda: profiles.write(noise.build_upload_profiles(totals)),
        )

    feed.consume(
        output, data_dir, "tagged_chunks", update_profiles, unused=["sentences"]
    )
    return profiles.read(_PROFILE_SCHEMA)


def refresh_profiles(load: Load, chunks: DataFrame) -> None:
    """Update each business's noise profile to match its latest text upload.

    ``chunks`` must contain every chunk of the uploads it covers. The ``upload_profiles`` table
    stores the profile of every text upload as a fallback in case a correction retracts the latest
    one. If a business has no text uploads left, its profile file is emptied.
    """
    current = service_tables.noise_profile_files(load.output)
    archive = load.output.table("upload_profiles", UPLOAD_KEY, located_by="business_id")
    new_profiles = checkpointed(
        noise.build_upload_profiles(noise.count_words(chunks, UPLOAD_KEY))
    )
    archive_rows = new_profiles.withColumnRenamed("last_updated", "upload_timestamp")
    candidates = current.look_up(new_profiles, _PROFILE_SCHEMA)
    if load.outdated is not None:
        history = History(
            load.outdated.select("business_id"), load.batch, ["business_id"]
        )
        fallbacks = history.of(archive, like=archive_rows).join(
            load.outdated, UPLOAD_KEY, "left_anti"
        )
        candidates = candidates.join(history.arrived, "business_id", "left_anti").union(
            fallbacks
        )
    latest = latest_per_key(
        new_profiles.union(candidates), ["business_id"], ["last_updated"]
    )
    run_concurrently(
        load.output.spark,
        lambda: archive.upsert(archive_rows, load.batch, load.outdated),
        lambda: current.write(checkpointed(latest), withdraw=load.outdated),
    )


def get_latest_uploads(chunks: DataFrame, profiles: JsonFiles) -> DataFrame:
    """Return each business's latest upload in ``chunks``, unless its stored profile is newer."""
    latest = checkpointed(
        chunks.groupBy("business_id").agg(
            F.max("upload_timestamp").alias("upload_timestamp")
        )
    )
    return (
        latest.join(profiles.look_up(latest, _PROFILE_SCHEMA), "business_id", "left")
        .where("last_updated IS NULL OR upload_timestamp >= last_updated")
        .select(*UPLOAD_KEY)
    )


def stream_search_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = Feed(),
    k: int = DEFAULT_TOP_K,
    dimension: int = INDEX_DIMENSION,
) -> DataFrame:
    """Maintain and return the ``k`` nearest in-scope entries for each saved search.

    Each batch's top hits are re-ranked with the stored hits, so ``current_hits`` is the only state.
    """
    output = OutputFolder(spark, output_dir)
    hits_table = output.table("current_hits")
    requests = read_table(spark, data_dir, "search_requests")
    search = VectorSearch(k, scoped=True, dimension=dimension)

    def update_top_hits(entries: DataFrame, batch_id: int | None) -> None:
        batch_hits = find_nearest_entries(entries, requests, search).drop("hit_rank")
        candidates = batch_hits.union(
            read_before_batch(hits_table, batch_id, like=batch_hits)
        )
        hits_table.replace(rank_hits(candidates, [desc("score")], k), batch_id)

    text_columns = ["sentences", "sentiment_analysis", "indexed_metadata"]
    feed.consume(
        output, data_dir, "search_entries", update_top_hits, unused=text_columns
    )
    return hits_table.read()
