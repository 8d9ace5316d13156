"""Shared worker logic for storing file rows and recording each file's outcome."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerloom.conventions import SKIPPED, UPLOAD_KEY
from ledgerloom.operators import documents, processors
from ledgerloom.operators.cleaning import CleaningConfig
from ledgerloom.operators.column_aliases import DECLARED_FIELDS
from ledgerloom.operators.registry import get_status_updated_rows
from ledgerloom.operators.sales import (
    get_rejected_rows,
    count_rows_by_outcome,
    sales_records,
)
from ledgerloom.session import cached, checkpointed, run_concurrently
from ledgerloom.sources import service_tables
from ledgerloom.sources.history import History
from ledgerloom.sources.outputs import OutputFolder

# A loader filters the fetched files to its data type, stores their rows, and returns row counts.
Loader = Callable[["Load", DataFrame], DataFrame]


@dataclass(frozen=True)
class Load:
    """One worker run or micro-batch. Rows previously stored for ``outdated`` files are deleted.

    With ``from_router``, the files' messages have not been validated, so files may be rejected.
    """

    output: OutputFolder
    outdated: DataFrame | None
    batch: int | None = None
    from_router: bool = False

    def process(
        self, files: DataFrame, fetcher: processors.FileFetcher, *loaders: Loader
    ) -> DataFrame:
        """Fetch checkpointed files, run the loaders concurrently, and return the outcomes."""
        accepted = (
            files.where(processors.rejection_reason().isNull())
            if self.from_router
            else files
        )
        with cached(processors.fetch_files(accepted, fetcher)) as fetched:
            tasks = (partial(loader, self, fetched) for loader in loaders)
            counts = run_concurrently(self.output.spark, *tasks)
            outcomes = processors.file_outcomes(accepted, fetched, *counts)
            if self.from_router:
                outcomes = outcomes.unionByName(
                    processors.build_rejected_outcomes(files)
                )
            return checkpointed(outcomes)

    def store(self, **tables: DataFrame) -> None:
        """Upsert into each table, replacing the rows previously stored for the same files."""

        def upsert_table(name: str) -> None:
            table = service_tables.per_upload_table(self.output, name)
            table.upsert(tables[name], self.batch, self.outdated)

        run_concurrently(
            self.output.spark, *(partial(upsert_table, name) for name in tables)
        )

    def record(self, outcomes: DataFrame) -> None:
        """Write ``file_outcomes`` and ``rejected_files``. Call it only after the data is stored."""
        self.store(
            file_outcomes=outcomes.select(*processors.OUTCOME_COLUMNS),
            rejected_files=outcomes.where(col("error_code").isNotNull()).select(
                *UPLOAD_KEY, "bucket_name", "s3_key", "error_code"
            ),
        )

    def conclude(self, outcomes: DataFrame, known_files: DataFrame) -> None:
        """Record checkpointed outcomes and update each registered file's status unless skipped."""

        def update_registry() -> None:
            registry = service_tables.file_registry_table(self.output, known_files)
            changes = outcomes.where(col("status") != SKIPPED).select(
                *UPLOAD_KEY, "status"
            )
            history = History(changes, None)
            registry.upsert(
                get_status_updated_rows(
                    history.of(registry, registry.read()), history.arrived
                )
            )

        run_concurrently(
            self.output.spark, lambda: self.record(outcomes), update_registry
        )


def load_sales(load: Load, fetched: DataFrame) -> DataFrame:
    with cached(processors.process_sales(fetched)) as validated:
        records = sales_records(validated)
        rejects = get_rejected_rows(validated, "s3_key")
        counts, _ = run_concurrently(
            load.output.spark,
            lambda: checkpointed(count_rows_by_outcome(validated)),
            lambda: load.store(sales_records=records, rejected_sales_rows=rejects),
        )
    return counts


def load_other_csv(load: Load, fetched: DataFrame) -> DataFrame:
    load.store(
        **{
            name: processors.process_typed_csv(fetched, name)
            for name in DECLARED_FIELDS
        }
    )
    return processors.count_other_csv_rows(fetched)


def chunk_loader(cleaning: CleaningConfig) -> Loader:
    """Return a loader that writes ``text_chunks`` for an external annotator and embedder."""

    def load_chunks(load: Load, fetched: DataFrame) -> DataFrame:
        chunks = checkpointed(
            processors.process_texts(fetched, cleaning).drop("chunk_text")
        )
        load.store(text_chunks=chunks)
        return processors.count_chunks(chunks)

    return load_chunks


def document_loader(
    indexing: documents.IndexingPipeline, profile: Callable[[Load, DataFrame], None]
) -> Loader:
    """Return a loader for searchable ``text_documents``. ``profile`` gets the annotated chunks."""

    def load_documents(load: Load, fetched: DataFrame) -> DataFrame:
        with indexing.drafts(fetched) as drafts:
            valid = documents.search_documents(
                drafts, indexing.now, "piece_count", "names"
            )
            rejected = documents.rejected_chunks(drafts)
            counts, *_ = run_concurrently(
                load.output.spark,
                lambda: checkpointed(processors.count_chunks(drafts)),
                lambda: load.store(text_documents=valid, rejected_chunks=rejected),
                lambda: profile(load, drafts),
            )
        return counts

    return load_documents
