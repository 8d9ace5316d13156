"""Worker jobs that consume work messages and write records, search documents and final statuses."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerloom.conventions import INDEX_DIMENSION, ROUTED, SNAPSHOT_TIME, UPLOAD_KEY
from ledgerloom.operators import processors, routing
from ledgerloom.operators.cleaning import CleaningConfig
from ledgerloom.operators.documents import CHUNK_KEY, IndexingPipeline
from ledgerloom.operators.models import ModelLoader
from ledgerloom.operators.noise import build_business_profiles
from ledgerloom.operators.work_messages import (
    MESSAGE_KEY,
    get_latest_queued_files,
    as_deliveries,
    as_files,
    check_work_messages,
    get_invalid_messages,
)
from ledgerloom.plans.learning import choose_annotator, ensure_annotator_model
from ledgerloom.plans.loading import (
    Load,
    Loader,
    chunk_loader,
    document_loader,
    load_other_csv,
    load_sales,
)
from ledgerloom.plans.router import run_router
from ledgerloom.session import cached, checkpointed, run_concurrently
from ledgerloom.sources import service_tables
from ledgerloom.sources.history import History
from ledgerloom.sources.inputs import QueueFormat, read_queue, read_table
from ledgerloom.sources.mailbox import WorkQueue
from ledgerloom.sources.outputs import OutputFolder
from ledgerloom.sources.stores import StoreFormat, open_store

TRIAL_SIZE_THRESHOLD = 2048


def run_worker_queue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    queue: str | None = None,
    queue_format: QueueFormat = "parquet",
    store: str | None = None,
    store_format: StoreFormat = "parquet",
    registry: str | None = None,
    cleaning: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Dispatch each queued file to the processor for its format and return the outcomes.

    Writes ``sales_records``, ``inventory``, ``marketing`` and ``text_chunks``, the quarantine
    tables ``rejected_messages``, ``rejected_files`` and ``rejected_sales_rows``, and finally
    ``file_outcomes`` and the ``registry``.
    """
    output = OutputFolder(spark, output_dir)
    with _consume_queued_files(
        output, "all_workers", data_dir, queue, queue_format
    ) as (files, retracted_keys):
        load = Load(output, files.select(*UPLOAD_KEY).union(retracted_keys))
        fetcher = open_store(spark, data_dir, store, store_format)
        outcomes = load.process(files, fetcher, *_all_loaders(cleaning))
        load.conclude(outcomes, read_table(spark, data_dir, "file_registry", registry))
    if queue_format == "routed":
        outcomes = _read_recorded_outcomes(
            output, WorkQueue(spark, queue), routing.WORKER_ROUTES
        )
        outcomes = outcomes.where(processors.rejection_reason().isNull())
    return outcomes.select(
        *UPLOAD_KEY, "s3_key", "data_type", "file_format", "status", "error_code"
    )


def load_sales_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    queue: str | None = None,
    queue_format: QueueFormat = "parquet",
    store: str | None = None,
    store_format: StoreFormat = "parquet",
    registry: str | None = None,
) -> DataFrame:
    """Load the queued sales CSV files and return the sales table.

    An invalid row never fails the whole file. Writes ``sales_records``, the quarantine tables
    ``rejected_messages``, ``rejected_files`` and ``rejected_sales_rows``, and finally
    ``file_outcomes`` and the ``registry``.
    """
    output = OutputFolder(spark, output_dir)
    with _consume_queued_files(
        output, "sales_worker", data_dir, queue, queue_format
    ) as (files, retracted_keys):
        files = files.where(processors.is_sales_csv())
        load = Load(output, files.select(*UPLOAD_KEY).union(retracted_keys))
        outcomes = load.process(
            files, open_store(spark, data_dir, store, store_format), load_sales
        )
        load.conclude(outcomes, read_table(spark, data_dir, "file_registry", registry))
    return output.read("sales_records")


def index_text_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    queue: str | None = None,
    queue_format: QueueFormat = "parquet",
    store: str | None = None,
    store_format: StoreFormat = "parquet",
    cleaning: CleaningConfig = CleaningConfig(),
    subwords: bool = False,
    models: str | None = None,
    load_annotator: ModelLoader | None = None,
    load_embedder: ModelLoader | None = None,
    dimension: int = INDEX_DIMENSION,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Decode, clean, chunk, annotate and embed the queued text files, and return their chunks.

    Uses a custom annotator, the one saved in ``models`` by ``learn_annotator``, or otherwise a
    baseline that detects no named entities. Writes ``text_documents`` (timestamped with ``now``),
    ``noise_profiles``, ``file_outcomes``, and the quarantine tables ``rejected_messages``,
    ``rejected_files`` and ``rejected_chunks`` (for invalid embeddings).
    """
    output = OutputFolder(spark, output_dir)
    lexicon = read_table(spark, data_dir, "word_lexicon")
    annotator = choose_annotator(spark, models, load_annotator)
    pipeline = IndexingPipeline(
        lexicon, cleaning, subwords, annotator, load_embedder, dimension, now
    )
    fetcher = open_store(spark, data_dir, store, store_format)
    with _consume_queued_files(
        output, "text_worker", data_dir, queue, queue_format
    ) as (files, retracted_keys):
        files = files.where(processors.is_text())
        load = Load(output, files.select(*UPLOAD_KEY).union(retracted_keys))
        load.record(load.process(files, fetcher, _document_loader(pipeline)))
    keywords = col("indexed_metadata.all_terms").alias("keywords")
    return _read_written_chunks(output, keywords).drop("piece_count")


def ingest_uploads_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    queue: str | None = None,
    queue_format: QueueFormat = "parquet",
    store: str | None = None,
    store_format: StoreFormat = "parquet",
    registry: str | None = None,
    size_threshold: int = routing.SIZE_THRESHOLD,
    cleaning: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Route the upload notifications, run the workers and return each file's final status.

    Workers consume each routed message once, so later runs fetch only new and changed files.
    Writes the output tables of ``route_uploads`` and ``run_worker_queue``.
    """
    output = OutputFolder(spark, output_dir)
    registered_files = read_table(spark, data_dir, "file_registry", registry)
    notifications = read_queue(spark, data_dir, "upload_messages", queue, queue_format)
    routed = run_router(output, notifications, registered_files, size_threshold)

    fetcher = open_store(spark, data_dir, store, store_format)
    with service_tables.work_messages(output).unread(
        output, "whole_service"
    ) as messages:
        unroutable = routing.as_work_messages(routed.where(col("route").isNull()))
        unqueued_messages = unroutable.join(messages, MESSAGE_KEY, "left_anti")
        pending_messages = messages.where(
            col("route") != routing.BATCH_ROUTE
        ).unionByName(unqueued_messages)
        _load_routed(
            output, pending_messages, fetcher, registered_files, *_all_loaders(cleaning)
        )
    routed_history = History(
        routed.where(col("status") == ROUTED).select(*UPLOAD_KEY), None
    )
    outcomes = service_tables.per_upload_table(output, "file_outcomes")
    return processors.resolve_final_outcomes(
        routed, routed_history.of(outcomes, outcomes.read())
    ).select(
        *UPLOAD_KEY,
        "s3_key",
        "route",
        "status",
        "error_code",
        col("rows_stored").alias("records_stored"),
    )


def index_uploads_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    queue: str | None = None,
    queue_format: QueueFormat = "parquet",
    store: str | None = None,
    store_format: StoreFormat = "parquet",
    registry: str | None = None,
    size_threshold: int = routing.SIZE_THRESHOLD,
    cleaning: CleaningConfig = CleaningConfig(mask_pii=True),
    models: str | None = None,
    load_embedder: ModelLoader | None = None,
    dimension: int = INDEX_DIMENSION,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Index the text files from upload notifications and return their chunks with named entities.

    Text is masked before any of it is written, then split into subword chunks, annotated and
    embedded. If ``models`` is not set, the annotator is trained on the tagged chunks and saved with
    the output. Writes the output tables of ``route_uploads`` and ``index_text_files``. To search
    the result, pass the ``text_documents`` path to a search job as ``entries``.
    """
    output = OutputFolder(spark, output_dir)
    registered_files = read_table(spark, data_dir, "file_registry", registry)
    notifications = read_queue(spark, data_dir, "upload_messages", queue, queue_format)
    _, annotator = run_concurrently(
        spark,
        lambda: run_router(output, notifications, registered_files, size_threshold),
        lambda: choose_annotator(
            spark, models or ensure_annotator_model(output, data_dir)
        ),
    )
    lexicon = read_table(spark, data_dir, "word_lexicon")
    pipeline = IndexingPipeline(
        lexicon, cleaning, True, annotator, load_embedder, dimension, now
    )

    fetcher = open_store(spark, data_dir, store, store_format)
    with service_tables.work_messages(output).unread(
        output, "upload_indexer"
    ) as messages:
        text_messages = messages.where(
            processors.is_text() & (col("route") != routing.BATCH_ROUTE)
        )
        _load_routed(
            output, text_messages, fetcher, registered_files, _document_loader(pipeline)
        )
    return _read_written_chunks(output, col("names"))


def run_batch_tier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    queue: str | None = None,
    store: str | None = None,
    store_format: StoreFormat = "parquet",
    registry: str | None = None,
    size_threshold: int = routing.SIZE_THRESHOLD,
    cleaning: CleaningConfig = CleaningConfig(),
) -> DataFrame:
    """Load the files that the router marked as too large for a worker and return their outcomes.

    ``queue`` is the path of the router's ``work_messages``, by default in ``output_dir``. Each
    message is consumed once. If the default queue does not exist, the router runs first and sends
    files above ``size_threshold`` to the batch tier. Rows are written to the tables of
    ``run_worker_queue`` exactly as a worker would write them. With a directory-backed store, each
    file is read by multiple tasks and can be of any size.
    """
    output = OutputFolder(spark, output_dir)
    registered_files = read_table(spark, data_dir, "file_registry", registry)
    work_queue = (
        WorkQueue(spark, queue) if queue else service_tables.work_messages(output)
    )
    if not queue:
        work_queue.complete()
        if not work_queue.exists():
            notifications = read_queue(spark, data_dir, "upload_messages")
            run_router(output, notifications, registered_files, size_threshold)
    fetcher = open_store(spark, data_dir, store, store_format)
    with work_queue.unread(output, "batch_tier") as messages:
        batch_messages = messages.where(col("route") == routing.BATCH_ROUTE)
        _load_routed(
            output, batch_messages, fetcher, registered_files, *_all_loaders(cleaning)
        )

    last_rejected_rows = (
        output.read("rejected_sales_rows").groupBy(*UPLOAD_KEY).max("row_no")
    )
    outcomes = _read_recorded_outcomes(output, work_queue, [routing.BATCH_ROUTE])
    return outcomes.join(last_rejected_rows, UPLOAD_KEY, "left").select(
        *UPLOAD_KEY,
        "s3_key",
        "file_size",
        "data_type",
        "status",
        "error_code",
        col("rows_stored").alias("records_stored"),
        (col("rows_read") - col("rows_stored")).alias("rows_rejected"),
        col("max(row_no)").alias("last_rejected_row"),
    )


def try_batch_tier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the batch tier with a 2 KiB threshold so that normal-sized files are routed to it."""
    return run_batch_tier(
        spark, data_dir, output_dir, size_threshold=TRIAL_SIZE_THRESHOLD
    )


@contextmanager
def _consume_queued_files(
    output: OutputFolder,
    worker: str,
    data_dir: str,
    queue: str | None,
    queue_format: QueueFormat,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the files for ``worker`` to load and the keys of files no longer queued for loading.

    For a routed queue, only messages that this worker has not yet finished processing are read.
    """
    if queue_format != "routed" or not queue:
        messages = read_queue(
            output.spark, data_dir, "work_messages", queue, queue_format
        )
        files = _accept_messages(output, messages)
        yield files, files.select(*UPLOAD_KEY).limit(0)
        return
    with WorkQueue(output.spark, queue).unread(output, worker) as messages:
        worker_messages = messages.where(col("route").isin(routing.WORKER_ROUTES))
        retracted_files = as_files(messages.where(col("route") != routing.BATCH_ROUTE))
        retracted_files = retracted_files.where(
            processors.rejection_reason().isNotNull()
        )
        yield _accept_messages(
            output, as_deliveries(worker_messages)
        ), retracted_files.select(*UPLOAD_KEY)


def _load_routed(
    output: OutputFolder,
    messages: DataFrame,
    fetcher: processors.FileFetcher,
    registered_files: DataFrame,
    *loaders: Loader,
) -> None:
    """Load or reject the files in the given routed messages and record their final statuses."""
    files = as_files(messages)
    load = Load(output, files, from_router=True)
    worker_deliveries = as_deliveries(
        messages.where(col("route").isin(routing.WORKER_ROUTES))
    )
    invalid_messages = get_invalid_messages(check_work_messages(worker_deliveries))
    run_concurrently(
        output.spark,
        lambda: load.conclude(load.process(files, fetcher, *loaders), registered_files),
        lambda: service_tables.rejected_messages(output).upsert(invalid_messages),
    )


def _read_recorded_outcomes(
    output: OutputFolder, work_queue: WorkQueue, routes: list[str]
) -> DataFrame:
    """Read the outcomes, from this or earlier runs, of files currently assigned to ``routes``."""
    keys = (
        work_queue.read()
        .where(col("route").isin(routes))
        .select(*MESSAGE_KEY)
        .toDF(*UPLOAD_KEY)
    )
    return output.read("file_outcomes").join(keys, UPLOAD_KEY, "left_semi")


def _accept_messages(output: OutputFolder, messages: DataFrame) -> DataFrame:
    """Quarantine invalid work messages and return the files referenced by the valid ones."""
    with cached(check_work_messages(messages)) as checked:
        files, _ = run_concurrently(
            output.spark,
            lambda: checkpointed(get_latest_queued_files(checked)),
            lambda: service_tables.rejected_messages(output).upsert(
                get_invalid_messages(checked)
            ),
        )
    return files


def _all_loaders(cleaning: CleaningConfig) -> list[Loader]:
    return [load_sales, load_other_csv, chunk_loader(cleaning)]


def _document_loader(pipeline: IndexingPipeline) -> Loader:
    def write_noise_profiles(load: Load, chunks: DataFrame) -> None:
        service_tables.noise_profile_files(load.output).write(
            build_business_profiles(chunks, pipeline.now)
        )

    return document_loader(pipeline, write_noise_profiles)


def _read_written_chunks(output: OutputFolder, annotation_col: Column) -> DataFrame:
    return output.read("text_documents").select(
        *CHUNK_KEY,
        "business_region",
        "subscription_type",
        "data_type",
        "piece_count",
        "sentences",
        "text_hash",
        "sentiment_analysis.polarity",
        "sentiment_analysis.sentiment",
        annotation_col,
        "embedding",
    )
