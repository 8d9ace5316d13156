"""Streaming sources and trigger configuration."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from typing import Literal
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    make_valid_utf8,
    regexp_extract,
    struct,
    trim,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom.functions.columns import all_not_null
from ledgerloom.functions.json_values import is_json_object
from ledgerloom.operators.work_messages import MESSAGE_FIELDS
from ledgerloom.session import cached, checkpointed, bind_to_session
from ledgerloom.sources.filesystem import Location
from ledgerloom.sources.inputs import read_table, table_path
from ledgerloom.sources.outputs import OutputFolder
from ledgerloom.sources.schemas import (
    REQUIRED_COLUMNS,
    ROUTED_MESSAGE_SCHEMA,
    TABLE_SCHEMAS,
)

BatchHandler = Callable[[DataFrame, int | None], None]
SignalHandler = Callable[[DataFrame, DataFrame, int | None], None]

_POLL_SECONDS = 1


@dataclass(frozen=True)
class Stream:
    """A streaming query that is ready to start or to resume from its checkpoint."""

    writer: DataStreamWriter
    is_endless: bool
    finish: Callable[[], None] = lambda: None


def run_streams(*streams: Stream) -> None:
    """Run streams, each of which may consume the output of the previous one.

    If any stream runs indefinitely, all run concurrently until one is stopped or fails.
    Otherwise they run sequentially.
    """
    runs_indefinitely = any(stream.is_endless for stream in streams)
    for stream_group in [streams] if runs_indefinitely else zip(streams):
        with ExitStack() as stack:
            queries = []
            for stream in stream_group:
                queries.append(stream.writer.start())
                stack.callback(queries[-1].stop)
            while not any(query.awaitTermination(_POLL_SECONDS) for query in queries):
                continue
        for stream in stream_group:
            stream.finish()


@dataclass(frozen=True)
class Feed:
    """Configuration for a streaming file source: Parquet, JSON Lines, or routed work messages.

    A ``routed`` folder is the router's ``work_messages`` folder or one of its route subfolders.

    With an ``interval`` such as ``"30 seconds"`` the stream runs until it is stopped; without one
    it processes the available data and terminates. Without a ``folder``, the job's input table is
    replayed in about ``replay_batches`` batches, for backfills or testing.
    """

    folder: str | None = None
    file_format: Literal["parquet", "json", "routed"] = "parquet"
    files_per_batch: int = 1_000
    interval: str | None = None
    replay_batches: int = 3

    def consume(
        self,
        output: OutputFolder,
        data_dir: str,
        table: str,
        handler: BatchHandler,
        unused: Sequence[str] = (),
    ) -> None:
        """Run the stream, calling ``handler`` with each micro-batch's rows and batch id."""
        run_streams(self.open(output, data_dir, table, unused).into(handler))

    def open(
        self,
        output: OutputFolder,
        data_dir: str,
        table: str,
        unused: Sequence[str] = (),
        replay_order: str | None = None,
    ) -> FeedSource:
        """Open the source with the declared schema of ``table``, dropping the ``unused`` columns.

        Replayed batches are ordered by the ``replay_order`` column, if given.
        """
        is_routed = self.file_format == "routed"
        if is_routed and not (self.folder and table == "work_messages"):
            raise ValueError(
                "A 'routed' feed needs a folder, and a stream of the workers."
            )
        feed = (
            self if self.folder else self._replay(output, data_dir, table, replay_order)
        )
        reader = output.spark.readStream.option(
            "maxFilesPerTrigger", feed.files_per_batch
        )
        if feed.file_format == "parquet":
            df = reader.schema(TABLE_SCHEMAS[table]).parquet(feed.folder)
            return FeedSource(output, df.drop(*unused), None, feed.interval)

        lines = reader.text(feed.folder, recursiveFileLookup=is_routed)
        if is_routed:
            route = regexp_extract("file_path", r"/route=([^/]+)/[^/]+\z", 1)
            parsed = _parse_json_lines(
                lines, ROUTED_MESSAGE_SCHEMA, list(MESSAGE_FIELDS), unused
            )
            parsed = parsed.withColumn("row", col("row").withField("route", route))
        else:
            parsed = _parse_json_lines(
                lines, TABLE_SCHEMAS[table], REQUIRED_COLUMNS[table], unused
            )
        prefix = "worker_" if is_routed else ""
        return FeedSource(
            output, _select_valid_rows(parsed), parsed, feed.interval, prefix
        )

    def _replay(
        self, output: OutputFolder, data_dir: str, table: str, order_by: str | None
    ) -> Feed:
        """Build a replay feed, copying the table if it needs sorting or has too few files."""
        df = read_table(output.spark, data_dir, table)
        folder = table_path(data_dir, table)
        if order_by or len(df.inputFiles()) < max(2, self.replay_batches):
            replay_table = output.table("replayed_input")
            if not replay_table.exists():
                num_files = (
                    self.replay_batches * output.spark.sparkContext.defaultParallelism
                )
                split_table = replace(
                    replay_table, rows_per_file=math.ceil(df.count() / num_files)
                )
                split_table.replace(df.orderBy(order_by) if order_by else df)
            df, (folder,) = replay_table.read(), replay_table.live_folders()
        if order_by:
            # Part file names follow the sort order, but the file source reads by modification time.
            for mtime, file in enumerate(
                sorted(df.inputFiles(), key=_parse_part_file_index), 1
            ):
                Location(output.spark, unquote(file)).date_at(mtime)
        return Feed(
            folder,
            files_per_batch=math.ceil(len(df.inputFiles()) / self.replay_batches),
        )


@dataclass(frozen=True)
class FeedSource:
    """An open feed: its streaming ``rows`` and, for JSON feeds, all parsed ``lines``.

    Invalid lines are quarantined in ``unreadable_lines``. That table and the ``progress``
    checkpoint use ``prefix`` so that the router and its workers can share an output folder.
    """

    output: OutputFolder
    rows: DataFrame
    lines: DataFrame | None
    interval: str | None
    prefix: str = ""

    def into(self, handler: BatchHandler) -> Stream:
        """Build a stream that calls ``handler`` with each micro-batch's rows and batch id.

        If no data has ever arrived, ``handler`` is called once with an empty DataFrame so that
        its output tables are created.
        """

        def handle_lines(lines: DataFrame, batch_id: int | None) -> None:
            with cached(lines):
                self._quarantine(lines, batch_id)
                handler(_select_valid_rows(lines), batch_id)

        if self.lines is None:
            return self._in_batches(self.rows, handler)
        return self._in_batches(self.lines, handle_lines)

    def with_signals(self, signals: DataFrame, handler: SignalHandler) -> Stream:
        """Like ``into``, but also pass a stateful operator's output ``signals`` to ``handler``."""
        df = self.lines or self.rows.select(struct("*").alias("row"))
        combined = df.unionByName(signals.select(struct("*").alias("signal")), True)

        def handle_combined(combined: DataFrame, batch_id: int | None) -> None:
            # Evaluating the batch updates the state, so materialize it once, even on replay.
            combined = bind_to_session(self.output.spark, checkpointed(combined))
            if self.lines is not None:
                self._quarantine(combined.drop("signal"), batch_id)
            handler(
                _select_valid_rows(combined),
                combined.where("signal IS NOT NULL").select("signal.*"),
                batch_id,
            )

        return self._in_batches(combined, handle_combined)

    def appended(self, results: DataFrame, name: str) -> DataFrame:
        """Append stateless ``results`` to Spark's built-in file sink and return all of its rows."""
        folder = f"{self.output.path}/{name}"
        sink = (
            self._triggered(results, f"{name}_progress")
            .format("parquet")
            .option("path", folder)
        )
        quarantine_streams = (
            []
            if self.lines is None
            else [self._in_batches(self.lines, self._quarantine)]
        )
        run_streams(Stream(sink, bool(self.interval)), *quarantine_streams)
        return self.output.spark.read.schema(results.schema).parquet(folder)

    def _quarantine(self, lines: DataFrame, batch_id: int | None) -> None:
        invalid_lines = lines.where(col("reason").isNotNull()).drop("row")
        self.output.table(f"{self.prefix}unreadable_lines").append(
            invalid_lines, batch_id
        )

    def _in_batches(self, df: DataFrame, handler: BatchHandler) -> Stream:
        spark = self.output.spark
        checkpoint_name = f"{self.prefix}progress"

        def ensure_output_tables() -> None:
            if not Location(
                spark, f"{self.output.path}/{checkpoint_name}/offsets"
            ).children():
                handler(spark.createDataFrame([], df.schema), None)

        writer = self._triggered(df, checkpoint_name).foreachBatch(handler)
        return Stream(writer, bool(self.interval), ensure_output_tables)

    def _triggered(self, df: DataFrame, checkpoint_name: str) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = df.writeStream.trigger(**trigger)
        return writer.option(
            "checkpointLocation", f"{self.output.path}/{checkpoint_name}"
        )


def _parse_part_file_index(file: str) -> list[int]:
    """Parse the task number and per-task file counter from a part file's name."""
    return [
        int(number)
        for number in re.search(r"/part-(\d+)-[^/]*c(\d+)\.[^/]*$", file).groups()
    ]


def _select_valid_rows(lines: DataFrame) -> DataFrame:
    return lines.where(col("row").isNotNull()).select("row.*")


def _parse_json_lines(
    lines: DataFrame, schema: str, required: Sequence[str], unused: Sequence[str]
) -> DataFrame:
    """Parse non-blank lines into ``row``; invalid ones get a ``payload`` and ``reason`` instead."""
    line = make_valid_utf8("value")
    row = col("row")
    is_valid = col("reason").isNull()
    options = {"timeZone": "UTC", "columnNameOfCorruptRecord": "_mistyped"}
    reason = (
        when(~is_json_object(line), "not_a_json_object")
        .when(row["_mistyped"].isNotNull(), "wrong_type")
        .when(~all_not_null(row[name] for name in required), "missing_fields")
    )
    return (
        lines.select("value", "_metadata.file_path")
        .where(trim("value") != "")
        .withColumn("row", from_json(line, f"{schema}, _mistyped string", options))
        .withColumn("reason", reason)
        .select(
            "file_path",
            when(~is_valid, line).alias("payload"),
            "reason",
            when(is_valid, row.dropFields("_mistyped", *unused)).alias("row"),
        )
    )
