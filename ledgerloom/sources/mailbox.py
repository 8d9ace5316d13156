"""A queue of the router's work messages, with offsets so each consumer processes them once."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from hashlib import sha1

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from ledgerloom.operators.relational import latest_per_key, checkpoint_with_metrics
from ledgerloom.operators.work_messages import MESSAGE_KEY, REVISION_ORDER, WITHDRAWN
from ledgerloom.sources.filesystem import Location
from ledgerloom.sources.history import History
from ledgerloom.sources.json_folders import JSON_OPTIONS
from ledgerloom.sources.outputs import OutputFolder, OutputTable
from ledgerloom.sources.schemas import ROUTED_MESSAGE_SCHEMA


@dataclass(frozen=True)
class WorkQueue:
    """Work messages stored as JSON Lines, in one persistent partition per route, e.g. ``route=sales``.

    A new message with a higher ``revision`` is published for a file only when its details change.
    A message without a route is a tombstone: it goes to ``route=withdrawn`` and cancels earlier ones.

    Messages are published in batches numbered by the ``posting`` column. Each batch is first
    committed to a write-ahead log table next to the folder. The log is used to recover interrupted
    batches and lets batch jobs avoid scanning the JSON. Streams read the route partitions directly.
    """

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        return self._ledger.exists()

    def read(self) -> DataFrame:
        """Return the latest message for each file, excluding withdrawn files."""
        latest_df = _get_latest_messages(self._sent())
        return latest_df.where(col("route") != WITHDRAWN).drop("revision", "posting")

    @contextmanager
    def unread(self, output: OutputFolder, consumer: str) -> Iterator[DataFrame]:
        """Yield the latest message per file published after the consumer's committed offset.

        The offset is stored in ``output`` and advances only if the ``with`` block succeeds.
        """
        queue_hash = sha1(
            Location(self.spark, self.path).qualified().encode()
        ).hexdigest()
        offsets_path = f"{output.path}/offsets/{consumer}-{queue_hash[:12]}"
        committed_offsets = filter(
            str.isdigit, Location(self.spark, offsets_path).children()
        )
        unread_df = self._sent().where(
            col("posting") > max(map(int, committed_offsets), default=-1)
        )
        messages_df, _, last_offset = checkpoint_with_metrics(
            _get_latest_messages(unread_df), F.max("posting")
        )
        yield messages_df.drop("revision", "posting")
        if last_offset is not None:
            Location(self.spark, f"{offsets_path}/{last_offset}").create_text("")

    def news(self, messages_df: DataFrame) -> DataFrame:
        """Return the messages that are new or differ from the last one published for their file."""
        messages_df = messages_df.fillna({"route": WITHDRAWN})
        has_route = col("route") != WITHDRAWN
        if not self.exists():
            return messages_df.where(has_route)
        payload = struct(*messages_df.drop(*MESSAGE_KEY).columns)
        history = History(messages_df.select(*MESSAGE_KEY), None, MESSAGE_KEY)
        previous_df = _get_latest_messages(
            history.of(self._ledger, like=messages_df.withColumn("revision", lit(0)))
        )
        return (
            messages_df.join(
                previous_df.select(*MESSAGE_KEY, payload.alias("before")),
                MESSAGE_KEY,
                "left",
            )
            .where(coalesce(payload != col("before"), has_route))
            .drop("before")
        )

    def send(self, messages_df: DataFrame) -> None:
        """Publish messages as the next batch."""
        last_batch_id = self._ledger.last_batch()
        self.post(messages_df, 0 if last_batch_id is None else last_batch_id + 1)

    def post(self, messages_df: DataFrame, batch_id: int | None) -> None:
        """Publish a stream's messages, unless ``batch_id`` is already committed to the log.

        The batch ID is used as the revision if the messages have no ``revision`` column.
        """
        self.complete()
        if batch_id is None or batch_id != self._ledger.last_batch():
            batch_id_col = lit(batch_id).cast("bigint")
            revision = (
                col("revision") if "revision" in messages_df.columns else batch_id_col
            )
            batch_df = messages_df.withColumns(
                {"revision": revision, "posting": batch_id_col}
            )
            batch_df = batch_df.fillna({"route": WITHDRAWN})
            self._ledger.append(batch_df, batch_id)
            self._deliver(batch_df, batch_id)

    def complete(self) -> None:
        """Write the missing messages of an interrupted batch. The JSON is scanned only in that case."""
        batch_id = self._ledger.last_batch()
        if batch_id is not None and not self._receipt(batch_id).exists():
            delivered_df = self._lines()
            logged_df = self._ledger.read().where(col("posting") == batch_id)
            self._deliver(
                logged_df.select(*delivered_df.columns).exceptAll(delivered_df),
                batch_id,
            )

    @property
    def _ledger(self) -> OutputTable:
        return OutputTable(
            self.spark, f"{self.path.rstrip('/')}_sent", located_by="event_time"
        )

    def _receipt(self, batch_id: int) -> Location:
        return Location(self.spark, f"{self._ledger.path}/delivered/{batch_id}")

    def _deliver(self, batch_df: DataFrame, batch_id: int | None) -> None:
        (
            batch_df.drop("posting")
            .write.options(**JSON_OPTIONS)
            # Commit files per task, so a failed job leaves no staged output for the next to commit.
            .option("mapreduce.fileoutputcommitter.algorithm.version", 2)
            .save(self.path, "json", "append", partitionBy="route")
        )
        if batch_id is not None:
            self._receipt(batch_id).create_text("")

    def _sent(self) -> DataFrame:
        """Read all messages with their ``posting`` number, scanning the JSON if there is no log."""
        if self.exists():
            return self._ledger.read()
        messages_df = self.spark.read.load(
            self.path, "json", ROUTED_MESSAGE_SCHEMA, **JSON_OPTIONS
        )
        return messages_df.withColumn("posting", col("revision"))

    def _lines(self) -> DataFrame:
        Location(self.spark, self.path).create_folder()
        return self.spark.read.load(
            self.path, "json", ROUTED_MESSAGE_SCHEMA, **JSON_OPTIONS
        )


def _get_latest_messages(messages_df: DataFrame) -> DataFrame:
    return latest_per_key(messages_df, MESSAGE_KEY, REVISION_ORDER)
