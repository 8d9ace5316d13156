"""Job output tables, stored as versioned folders of plain Parquet.

Every write goes to a new folder (``v000001``, ``v000002``, ...) and becomes visible only once its
``_commit.json`` exists. A job can therefore read the table it is updating, readers never see partial
writes, and a failed job can simply be rerun. An upsert writes only the changed keys. Nothing is
overwritten or deleted; ``superseded_folders`` lists what a retention policy can safely remove.

Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64
from pyspark.sql.types import StructType

from ledgerloom.functions.times import epoch_hour
from ledgerloom.operators.relational import join_skewed, union_all
from ledgerloom.session import new_scratch_path
from ledgerloom.sources.filesystem import Location

MOST_LIVE_FOLDERS = 16

_VERSION_PATTERN = re.compile(r"v(\d{6,})")
_WITHDRAWN_SUFFIX = "-withdrawn"
_FOLLOWED = "_followed"
_SLOT = "lookup_slot"

_max_seen_versions: dict[str, int] = {}


def compute_lookup_slot(rows: DataFrame, column: str) -> Column:
    """Return the slot used for data skipping: the epoch hour for timestamps, otherwise a hash."""
    is_timestamp = dict(rows.dtypes)[column] == "timestamp"
    return epoch_hour(col(column)) if is_timestamp else xxhash64(column)


@dataclass(frozen=True)
class OutputTable:
    """A versioned Parquet output table.

    ``keys`` are the non-null columns that an upsert matches on; a key may have multiple rows.
    ``located_by`` names a column whose lookup slot is stored with each row, so that reads filtered
    by slot can skip unrelated row groups.

    Streams pass their micro-batch ID as ``batch``. A write whose ID is already committed is skipped,
    which makes batch replays idempotent.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    located_by: str | None = None
    rows_per_file: int | None = None

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> OutputTable:
        """Open an existing table with the layout recorded in its latest commit."""
        return cls(spark, path, **cls(spark, path)._required_commit()["layout"])

    def exists(self, before_batch: int | None = None) -> bool:
        return self._last_commit(before_batch) is not None

    def last_batch(self) -> int | None:
        """Return the micro-batch ID of the latest commit, if any."""
        return (self._last_commit() or {}).get("batch")

    def read(
        self, before_batch: int | None = None, slots: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the one before a micro-batch, optionally filtered by slot."""
        commit = self._required_commit(before_batch)
        return self._merged(commit, commit["live"], slots)

    def replace(self, rows: DataFrame, batch: int | None = None) -> OutputTable:
        """Replace the table's contents with ``rows``."""
        if not self._has_batch(self._last_commit(), batch):
            self._write(rows, None, [], batch)
        return self

    def append(self, rows: DataFrame, batch: int | None = None) -> OutputTable:
        """Append rows to a table without keys, creating it if absent."""
        if self.keys:
            raise ValueError(f"{self.path} has keys; use upsert.")
        return self._add(rows, None, batch)

    def upsert(
        self,
        rows: DataFrame,
        batch: int | None = None,
        withdraw: DataFrame | None = None,
    ) -> OutputTable:
        """Insert or replace all rows for the keys in ``rows``, creating the table if absent.

        Existing rows for the keys in ``withdraw`` are deleted, even if nothing replaces them.
        """
        if not self.keys:
            raise ValueError(f"{self.path} has no keys; use append.")
        return self._add(rows, withdraw, batch)

    def compact(self, keep: int = 0) -> OutputTable:
        """Merge the live folders, except the oldest ``keep``, into one."""
        commit = self._required_commit()
        retained_parts = commit["live"][:keep]
        parts_to_merge = commit["live"][keep:]
        tombstone_dfs = [
            self._withdrawn(commit, part)
            for part in parts_to_merge
            if part["withdraws"]
        ]
        rows = self._merged(commit, parts_to_merge, None)
        if self.located_by:
            slot = compute_lookup_slot(rows, self.located_by)
            rows = rows.repartitionByRange(slot, self.located_by).sortWithinPartitions(
                slot
            )
        else:
            rows = rows.hint("rebalance", *self.partition_by)
        self._write(
            rows,
            union_all(tombstone_dfs) if retained_parts and tombstone_dfs else None,
            retained_parts,
            commit["batch"],
        )
        return self

    def live_folders(self) -> list[str]:
        """Return the folders in the current snapshot, oldest first."""
        return [
            f"{self.path}/{part['name']}" for part in self._required_commit()["live"]
        ]

    def superseded_folders(self) -> list[str]:
        """Return the folders not needed for the current snapshot or to replay the last micro-batch."""
        last_commit = self._required_commit()
        previous_commit = self._last_commit(last_commit["batch"]) or last_commit
        referenced = {
            part["name"] for part in last_commit["live"] + previous_commit["live"]
        }
        latest_version = _parse_version(last_commit["live"][-1]["name"])
        return [
            f"{self.path}/{name}"
            for name in sorted(Location(self.spark, self.path).children())
            if 0 < _parse_version(name) < latest_version
            and name.removesuffix(_WITHDRAWN_SUFFIX) not in referenced
        ]

    def _add(
        self, rows: DataFrame, withdraw: DataFrame | None, batch: int | None
    ) -> OutputTable:
        commit = self._last_commit()
        if self._has_batch(commit, batch):
            return self
        if commit and _column_types(StructType.fromJson(commit["schema"])) != dict(
            rows.dtypes
        ):
            raise ValueError(
                f"{self.path} has other columns than {rows.schema.simpleString()}."
            )
        if withdraw is not None and (commit is None or withdraw.isEmpty()):
            withdraw = None
        live = self._write(rows, withdraw, commit["live"] if commit else [], batch)
        if len(live) > MOST_LIVE_FOLDERS:
            # Size-tiered compaction: rewrite an old folder only once newer ones add up to its size.
            sizes = [
                Location(self.spark, f"{self.path}/{part['name']}").size()
                for part in live
            ]
            keep = len(live) - 2
            while keep and sizes[keep - 1] <= sum(sizes[keep:]):
                keep -= 1
            self.compact(keep)
        return self

    def _write(
        self,
        rows: DataFrame,
        withdraw: DataFrame | None,
        live: list[dict],
        batch: int | None,
    ) -> list[dict]:
        if latest_version := self._highest_number():
            Location(
                self.spark, f"{self.path}/{_FOLLOWED}/{_format_version(latest_version)}"
            ).create_folder()
        name, _max_seen_versions[self.path] = (
            _format_version(latest_version + 1),
            latest_version + 1,
        )
        folder = f"{self.path}/{name}"
        writer = rows.write
        if self.located_by:
            writer = rows.withColumn(
                _SLOT, compute_lookup_slot(rows, self.located_by)
            ).write
            writer = writer.option(f"parquet.bloom.filter.enabled#{_SLOT}", True)
            writer = writer.option("parquet.bloom.filter.adaptive.enabled", True)
        if self.rows_per_file:
            writer = writer.option("maxRecordsPerFile", self.rows_per_file)
        writer.parquet(folder, partitionBy=list(self.partition_by))
        if withdraw is not None:
            withdraw.select(*self.keys).write.parquet(folder + _WITHDRAWN_SUFFIX)
        commit = {
            "batch": batch,
            "live": [*live, {"name": name, "withdraws": withdraw is not None}],
            "schema": rows.schema.jsonValue(),
            "layout": {
                field: getattr(self, field)
                for field in ("keys", "partition_by", "located_by")
            },
        }
        Location(self.spark, f"{folder}/_commit.json").create_text(json.dumps(commit))
        return commit["live"]

    def _merged(
        self, commit: dict, parts: list[dict], slots: Sequence[int] | None
    ) -> DataFrame:
        """Merge ``parts`` on read, dropping rows whose key a later part replaces or deletes."""
        part_dfs = [self._rows(commit, part, slots) for part in parts]
        if not self.keys or len(parts) == 1:
            return union_all(part_dfs)
        part_dfs = [
            df.withColumn("_part", lit(index)) for index, df in enumerate(part_dfs)
        ]
        change_dfs = [df.select(*self.keys, "_part") for df in part_dfs[1:]] + [
            self._withdrawn(commit, part).withColumn("_part", lit(index))
            for index, part in enumerate(parts)
            if part["withdraws"]
        ]
        last_change_df = (
            union_all(change_dfs).groupBy(*self.keys).agg(F.max("_part").alias("_last"))
        )
        return (
            join_skewed(union_all(part_dfs[:-1]), last_change_df, self.keys, "left")
            .where(col("_part") == coalesce("_last", lit(0)))
            .drop("_last")
            .unionByName(part_dfs[-1])
            .select(*StructType.fromJson(commit["schema"]).names)
        )

    def _rows(self, commit: dict, part: dict, slots: Sequence[int] | None) -> DataFrame:
        schema = StructType.fromJson(commit["schema"])
        columns = schema.fieldNames()
        folder = f"{self.path}/{part['name']}"
        if slots is None or not self.located_by:
            return self.spark.read.schema(schema).parquet(folder).select(*columns)
        rows = self.spark.read.schema(schema.add(_SLOT, "long")).parquet(folder)
        slot_literals = ", ".join(f"{slot:d}L" for slot in slots)
        return rows.where(f"{_SLOT} IN ({slot_literals})" if slots else "false").select(
            *columns
        )

    def _withdrawn(self, commit: dict, part: dict) -> DataFrame:
        schema = StructType.fromJson(commit["schema"])
        return self.spark.read.schema(
            StructType([schema[key] for key in self.keys])
        ).parquet(f"{self.path}/{part['name']}{_WITHDRAWN_SUFFIX}")

    def _highest_number(self) -> int:
        """Return the highest version number, whether committed or not.

        Each version gets a marker before the next is written, so the table folder only needs to be
        listed when the cached version is marked or missing.
        """
        table = Location(self.spark, self.path)
        name = _format_version(_max_seen_versions.get(self.path, 0))
        if not table.has(name) or table.has(f"{_FOLLOWED}/{name}"):
            name = max(table.children(), key=_parse_version, default="")
        _max_seen_versions[self.path] = _parse_version(name)
        return _parse_version(name)

    def _last_commit(self, before_batch: int | None = None) -> dict | None:
        for version in range(self._highest_number(), 0, -1):
            commit_file = Location(
                self.spark, f"{self.path}/{_format_version(version)}/_commit.json"
            )
            if commit_file.exists():
                commit = json.loads(commit_file.read_text())
                if not self._has_batch(commit, before_batch):
                    return commit
        return None

    def _required_commit(self, before_batch: int | None = None) -> dict:
        commit = self._last_commit(before_batch)
        if commit is None:
            raise FileNotFoundError(f"Nothing has been committed to {self.path}.")
        return commit

    def _has_batch(self, commit: dict | None, batch: int | None) -> bool:
        if commit is None or batch is None or commit["batch"] is None:
            return False
        if commit["batch"] > batch:
            raise RuntimeError(
                f"{self.path} already holds micro-batch {commit['batch']}, but the stream is at "
                f"{batch}: its saved progress is lost or belongs to another stream."
            )
        return commit["batch"] == batch


class OutputFolder:
    """The root folder for a job's tables. Defaults to a new path in the shared scratch folder."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/") if path else new_scratch_path(spark)

    def table(self, name: str, keys: Sequence[str] = (), **layout: Any) -> OutputTable:
        return OutputTable(self.spark, f"{self.path}/{name}", keys, **layout)

    def publish(self, name: str, rows: DataFrame, **layout: Any) -> DataFrame:
        """Replace the contents of table ``name`` with ``rows`` and read the result back."""
        return self.table(name, **layout).replace(rows).read()

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table in this folder."""
        return OutputTable.open(self.spark, f"{self.path}/{name}").read()


def _format_version(number: int) -> str:
    return f"v{number:06d}"


def _parse_version(folder_name: str) -> int:
    match = _VERSION_PATTERN.match(folder_name)
    return int(match[1]) if match else 0


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
