"""State lookups for streams and incremental loads: table contents before the current batch."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, struct, when

from ledgerloom.conventions import UPLOAD_KEY
from ledgerloom.operators.relational import (
    collect_if_small,
    join_skewed,
    latest_per_key,
    checkpoint_with_metrics,
)
from ledgerloom.sources.outputs import OutputTable, compute_lookup_slot

MAX_PUSHDOWN_SLOTS = 20_000


class History:
    """Look up previously written rows for the keys in ``incoming_df``.

    Each table's ``located_by`` must be the last column in ``keys``. Only row groups containing its
    incoming values are read, so the cost scales with the batch size rather than the table's history.
    """

    def __init__(
        self,
        incoming_df: DataFrame,
        batch: int | None,
        keys: Sequence[str] = UPLOAD_KEY,
    ):
        self.arrived, self._is_small, self._count = checkpoint_with_metrics(
            incoming_df, count("*")
        )
        self._batch, self._keys, self.is_empty = batch, keys, not self._count

    def of(self, table: OutputTable, like: DataFrame) -> DataFrame:
        """Return the incoming keys' rows in ``table`` before this batch, with the columns of ``like``."""
        if not table.exists(self._batch):
            return like.limit(0)
        keys_df = self.arrived.select(*self._keys)
        keys_df = broadcast(keys_df) if self._is_small else keys_df
        existing_df = table.read(self._batch, self._slots)
        return join_skewed(existing_df, keys_df, self._keys, "left_semi").select(
            *like.columns
        )

    @cached_property
    def _slots(self) -> set[int] | None:
        slots_df = self.arrived.select(
            compute_lookup_slot(self.arrived, self._keys[-1])
        )
        if self._count <= MAX_PUSHDOWN_SLOTS:
            slot_rows = slots_df.collect()
        else:
            slot_rows = collect_if_small(slots_df.distinct(), MAX_PUSHDOWN_SLOTS)
        return None if slot_rows is None else {slot for (slot,) in slot_rows}


def read_before_batch(
    table: OutputTable, batch: int | None, like: DataFrame
) -> DataFrame:
    """Read ``table`` as it was before a micro-batch, with the columns of ``like``."""
    return (
        table.read(batch).select(*like.columns)
        if table.exists(batch)
        else like.limit(0)
    )


def merge_latest_records(
    table: OutputTable,
    batch: int | None,
    incoming_df: DataFrame,
    order_by: Sequence[str],
    content_columns: Iterable[str],
    **aggregates: Column,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the latest record by ``order_by`` for each incoming upload, considering ``table`` too.

    ``change`` is ``new`` for a previously unseen upload, ``corrected`` if the latest record differs
    from the stored one in ``content_columns``, and null if it is unchanged. The second return value
    contains only the corrected records, or is None if there are none.
    """
    history = History(incoming_df, batch)
    payload = struct(*content_columns)
    existing_df = history.of(table, like=history.arrived).withColumn("before", payload)
    combined_df = existing_df.unionByName(history.arrived, allowMissingColumns=True)
    change_type = when(col("before").isNull(), "new").when(
        payload != col("before"), "corrected"
    )
    latest_df = latest_per_key(
        combined_df, UPLOAD_KEY, order_by, before=F.max("before"), **aggregates
    )
    is_corrected = col("change") == "corrected"
    latest_df, _, corrected_count = checkpoint_with_metrics(
        latest_df.withColumn("change", change_type).drop("before"),
        count_if(is_corrected),
    )
    return latest_df, latest_df.where(is_corrected) if corrected_count else None
