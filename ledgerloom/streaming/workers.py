"""Streams that consume the work queue and load sales rows."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    isnotnull,
    lit,
    nullif,
    sort_array,
    struct,
    when,
)

from ledgerloom.conventions import ROW_KEY, SKIPPED, SNAPSHOT_TIME, UPLOAD_KEY
from ledgerloom.functions.columns import null_to_empty_array
from ledgerloom.operators import processors, routing, sales
from ledgerloom.operators.cleaning import CleaningConfig
from ledgerloom.operators.dead_letters import RETENTION_DAYS, dead_letters
from ledgerloom.operators.documents import IndexingPipeline
from ledgerloom.operators.registry import as_registry_rows
from ledgerloom.operators.work_messages import (
    DELIVERY_ORDER,
    MESSAGE_FIELDS,
    REVISION_ORDER,
    WITHDRAWN,
    get_latest_queued_files,
    as_files,
    check_work_messages,
    get_invalid_messages,
)
from ledgerloom.plans.learning import choose_annotator
from ledgerloom.plans.loading import (
    Load,
    Loader,
    document_loader,
    load_other_csv,
    load_sales,
)
from ledgerloom.session import cached, checkpointed, run_concurrently
from ledgerloom.sources import service_tables
from ledgerloom.sources.filesystem import Location
from ledgerloom.sources.history import History, merge_latest_records
from ledgerloom.sources.inputs import read_table
from ledgerloom.sources.outputs import OutputFolder
from ledgerloom.sources.stores import StoreFormat, open_store
from ledgerloom.streaming.feeds import Feed, Stream, run_streams
from ledgerloom.streaming.router import build_router_stream
from ledgerloom.streaming.texts import refresh_profiles


def stream_worker_queue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = Feed(),
    store: str | None = None,
    store_format: StoreFormat = "parquet",
) -> DataFrame:
    """Load each announced sales file once, whatever is redelivered, and return their outcomes.

    A file is loaded again only if a later message says something else about it, and then its old
    rows go. The feed may be the ``routed`` messages of a router. Keeps ``sales_records``,
    ``file_outcomes``, ``announced_files``, and the quarantines ``rejected_messages``,
    ``rejected_files`` and ``rejected_sales_rows``.
    """
    output = OutputFolder(spark, output_dir)
    objects = open_store(spark, data_dir, store, store_format)

    def work(load: Load, files: DataFrame) -> None:
        load.record(
            load.process(files.where(processors.is_sales_csv()), objects, load_sales)
        )

    run_streams(_build_worker_stream(feed, output, data_dir, work))
    outcomes = output.read("file_outcomes")
    return outcomes.select(
        *UPLOAD_KEY, "status", "error_code", "rows_read", "rows_stored"
    )


def stream_announced_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = Feed(),
    store: str | None = None,
    store_format: StoreFormat = "parquet",
    cleaning: CleaningConfig = CleaningConfig(),
    models: str | None = None,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Run all workers on the queue, and return where each announced file's rows went.

    CSV files go to ``sales_records``, ``inventory`` or ``marketing``. Text files are cut into
    subword chunks and become searchable ``text_documents``, and a business's newest one gives its
    file in ``noise_profiles``. A later message that says something else replaces all that its file
    had stored. Also keeps the ``registry`` and the other tables of ``stream_worker_queue``.
    """
    output = OutputFolder(spark, output_dir)
    objects = open_store(spark, data_dir, store, store_format)
    loaders = _build_loaders(spark, data_dir, cleaning, models, now)
    known = read_table(spark, data_dir, "file_registry").withColumn(
        "first_status", col("status")
    )
    registry = service_tables.file_registry_table(output, known)

    def work(load: Load, files: DataFrame) -> None:
        outcomes = load.process(files, objects, *loaders)
        ending = nullif("status", lit(SKIPPED)).alias("ending")
        history = History(outcomes.select(*UPLOAD_KEY, ending), load.batch)
        # A skipped file goes back to its first status, in case an earlier message had changed it.
        restated = (
            history.of(registry, like=known)
            .join(history.arrived, UPLOAD_KEY)
            .withColumn("status", coalesce("ending", "first_status"))
            .select(*known.columns)
        )
        run_concurrently(
            spark,
            lambda: load.record(outcomes),
            lambda: registry.upsert(restated, load.batch),
        )

    run_streams(_build_worker_stream(feed, output, data_dir, work))
    return _get_load_outcomes(output)


def stream_uploads_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = Feed(),
    store: str | None = None,
    store_format: StoreFormat = "parquet",
    registry: str | None = None,
    size_threshold: int = routing.SIZE_THRESHOLD,
    cleaning: CleaningConfig = CleaningConfig(),
    models: str | None = None,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Run the whole service as two chained streams, and return how each notified file ended.

    The router reads the ``feed`` of notifications and writes one folder of work messages per
    route. The workers stream those folders, the batch tier's too, and load each file once however
    large it is. Each of the two resumes from its own progress. With a ``routed`` feed only the
    workers run, behind a router elsewhere.

    A changed notification replaces all that its file had stored, and a redelivery changes nothing.
    The router keeps ``routed_files``, where a waiting file has its status, and its quarantine. The
    workers keep the tables of ``stream_announced_files``, and add the files to the ``registry``.
    """
    output = OutputFolder(spark, output_dir)
    objects = open_store(spark, data_dir, store, store_format)
    loaders = _build_loaders(spark, data_dir, cleaning, models, now)
    known = read_table(spark, data_dir, "file_registry", registry)
    registered = service_tables.file_registry_table(output, known)

    def work(load: Load, files: DataFrame) -> None:
        outcomes = load.process(files, objects, *loaders)
        ending = nullif("status", lit(SKIPPED))
        status = coalesce(ending, routing.routed_status(col("route")))
        rows = outcomes.withColumns(
            {"status": status, "data_type": col("written_type")}
        )
        run_concurrently(
            spark,
            lambda: load.record(outcomes),
            lambda: registered.upsert(as_registry_rows(rows), load.batch),
        )

    upstream = []
    if feed.file_format != "routed":
        notifications = feed.open(
            output, data_dir, "upload_messages", ["message_attributes"]
        )
        winners = service_tables.per_upload_table(output, "routed_files")
        upstream.append(
            build_router_stream(notifications, winners, size_threshold, tells_all=True)
        )
        mailbox = service_tables.work_messages(output)
        Location(spark, mailbox.path).create_folder()
        feed = Feed(mailbox.path, "routed", interval=notifications.interval)
    run_streams(*upstream, _build_worker_stream(feed, output, data_dir, work))

    route = nullif("route", lit(WITHDRAWN)).alias("route")
    statuses = registered.read().select(
        *UPLOAD_KEY, col("status").alias("registry_status")
    )
    return (
        output.read("announced_files")
        .select(*UPLOAD_KEY, "s3_key", route)
        .join(_get_load_outcomes(output).drop("data_type", "file_format"), UPLOAD_KEY)
        .join(statuses, UPLOAD_KEY)
    )


def stream_load_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = Feed(),
) -> DataFrame:
    """Clean and store sales rows as they arrive, each once, and return every upload's counts.

    Keeps ``sales_records``, ``rejected_sales_rows`` and ``upload_outcomes``.
    """
    output = OutputFolder(spark, output_dir)
    records = output.table("sales_records", located_by="upload_timestamp")
    rejects = output.table("rejected_sales_rows", located_by="upload_timestamp")
    outcomes = service_tables.per_upload_table(output, "upload_outcomes")

    def load(rows: DataFrame, batch: int | None) -> None:
        history = History(rows.select(*UPLOAD_KEY).distinct(), batch)
        keys = rows.select(*ROW_KEY)
        seen = history.of(records, like=keys).union(history.of(rejects, like=keys))
        unseen = rows.distinct().join(seen, ROW_KEY, "left_anti")
        with cached(sales.validate_sales_rows(unseen)) as checked:
            amount = when(col("reason").isNull(), col("total_sales")).otherwise(0.0)
            added = checkpointed(
                sales.count_rows_by_outcome(checked, F.sum(amount).alias("total_sales"))
            )
            totals = (
                added.union(history.of(outcomes, like=added))
                .groupBy(*UPLOAD_KEY)
                .agg(
                    *(
                        F.sum(name).alias(name)
                        for name in (*sales.ROW_COUNTS, "total_sales")
                    )
                )
            )
            run_concurrently(
                spark,
                lambda: records.append(
                    sales.sales_records(checked, sales.LINE_COLUMNS), batch
                ),
                lambda: rejects.append(
                    sales.get_rejected_rows(checked, "file_name"), batch
                ),
                lambda: outcomes.upsert(
                    totals.withColumn("status", sales.load_status()), batch
                ),
            )

    feed.consume(output, data_dir, "raw_sales_rows", load)
    return outcomes.read().select(
        *UPLOAD_KEY,
        "rows_stored",
        "rows_skipped",
        "rows_failed",
        "total_sales",
        "status",
    )


def stream_dead_letters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = Feed(),
) -> DataFrame:
    """Move work messages to ``dead_letters`` at their second failure, and return that table.

    Every failed delivery is kept, with its payload and errors, in ``failed_deliveries``. A dead
    letter's ``delivery_id`` points there.
    """
    output = OutputFolder(spark, output_dir)
    message_key = ["queue_name", "message_id"]
    quarantine = output.table("failed_deliveries", located_by="message_id")
    dead = output.table("dead_letters", message_key)

    def bury(messages: DataFrame, batch: int | None) -> None:
        failed = checkpointed(get_invalid_messages(check_work_messages(messages)))
        history = History(
            failed.select(*message_key).dropna().distinct(), batch, message_key
        )
        failures = failed.union(history.of(quarantine, like=failed))
        letters = dead_letters(failures, "queue_name", RETENTION_DAYS["work"])
        run_concurrently(
            spark,
            lambda: quarantine.append(failed, batch),
            lambda: dead.upsert(letters, batch),
        )

    feed.consume(output, data_dir, "work_messages", bury)
    return dead.read().drop("delivery_id")


def _build_loaders(
    spark: SparkSession,
    data_dir: str,
    cleaning: CleaningConfig,
    models: str | None,
    now: datetime,
) -> list[Loader]:
    lexicon = read_table(spark, data_dir, "word_lexicon")
    annotator = choose_annotator(spark, models)
    indexing = IndexingPipeline(
        lexicon, cleaning, subwords=True, annotator=annotator, now=now
    )
    return [load_sales, load_other_csv, document_loader(indexing, refresh_profiles)]


def _build_worker_stream(
    feed: Feed,
    output: OutputFolder,
    data_dir: str,
    work: Callable[[Load, DataFrame], None],
) -> Stream:
    """Call ``work`` with the files about which a micro-batch of work messages says anything new."""
    announced = service_tables.per_upload_table(output, "announced_files")
    from_router = feed.file_format == "routed"

    def load_news(
        files: DataFrame, batch: int | None, order: list[str], *more: str
    ) -> None:
        content = [*MESSAGE_FIELDS.values(), *more]
        winners, corrected = merge_latest_records(
            announced, batch, files, order, content
        )
        load = Load(output, corrected, batch, from_router)
        run_concurrently(
            output.spark,
            lambda: work(load, winners.where(isnotnull("change"))),
            lambda: announced.upsert(winners.drop("change"), batch),
        )

    def accept_routed(messages: DataFrame, batch: int | None) -> None:
        load_news(as_files(messages), batch, REVISION_ORDER, "route")

    def accept_queued(messages: DataFrame, batch: int | None) -> None:
        checked = checkpointed(check_work_messages(messages))
        invalid = get_invalid_messages(checked)
        run_concurrently(
            output.spark,
            lambda: load_news(get_latest_queued_files(checked), batch, DELIVERY_ORDER),
            lambda: service_tables.rejected_messages(output).upsert(invalid, batch),
        )

    arrivals = feed.open(output, data_dir, "work_messages")
    return arrivals.into(accept_routed if from_router else accept_queued)


def _get_load_outcomes(output: OutputFolder) -> DataFrame:
    """Each file's outcome, the table that has its rows, and the hashes of its chunks."""
    in_order = sort_array(collect_list(struct("batch_id", "text_hash")))["text_hash"]
    hashes = (
        output.read("text_documents").groupBy(*UPLOAD_KEY).agg(in_order.alias("hashes"))
    )
    target = (
        when(col("error_code").isNotNull(), None)
        .when(processors.is_text(), "documents")
        .when(col("data_type").isin(routing.WORKER_ROUTES), col("data_type"))
    )
    return (
        output.read("file_outcomes")
        .join(hashes, UPLOAD_KEY, "left")
        .select(
            *UPLOAD_KEY,
            "data_type",
            "file_format",
            "status",
            "error_code",
            target.alias("target"),
            when(target.isNull(), 0)
            .otherwise(col("rows_stored"))
            .alias("records_stored"),
            null_to_empty_array("hashes").alias("text_hashes"),
        )
    )
