"""A sharded count-min sketch (Cormode and Muthukrishnan, 2005) that scales with its input.

To distinguish one occurrence from two, a sketch needs more counters than there are items, which for
a large corpus will not fit on one machine. The counters are therefore sharded. An item's hash
determines a shard and an address, and the address maps to one counter in each of that shard's rows.

Each input block touches only a small fraction of the counters, so its sketch is stored sparsely:
one partial sketch per shard, listing addresses and counts. Each shard merges the partials from all
blocks and returns to each block the estimates for its own items. Nothing is broadcast or collected.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerloom.llm.arrays import mix_bits, find_runs
from ledgerloom.session import get_shuffle_partitions

PARTIAL_SKETCH_SCHEMA = "block int, shard int, addresses binary, counts binary"
MAX_COUNT = 2**16 - 1

_ADDRESS = np.dtype("<u4")
_COUNT = np.dtype("<u2")


@dataclass(frozen=True)
class CountMinSketch:
    """A sketch split into ``shards``, each with ``depth`` rows of ``width`` counters.

    Estimates never undercount, except that they saturate at ``MAX_COUNT``.
    """

    shards: int
    width: int
    depth: int = 4

    def sketch(self, block_id: int, hashes: np.ndarray) -> pa.Table:
        """Build the partial sketches for one block's uint64 hashes. Runs on executors."""
        keys, counts = np.unique(self._keys(hashes), return_counts=True)
        starts, _ = find_runs(keys >> 32)
        bounds = np.append(starts, len(keys))
        return _pack_parts(
            np.full(len(starts), block_id), keys[starts] >> 32, bounds, keys, counts
        )

    def merged(self, partials: DataFrame) -> DataFrame:
        """Replace partial counts with merged estimates, dropping items whose estimate is 1."""
        n_partitions = min(self.shards, get_shuffle_partitions(partials.sparkSession))
        by_shard = partials.repartitionById(n_partitions, "shard").groupBy("shard")
        return by_shard.applyInArrow(
            lambda shard: self.merge_shard(shard), PARTIAL_SKETCH_SCHEMA
        )

    def merge_shard(self, partials: pa.Table) -> pa.Table:
        """Merge all partial sketches of one shard, as in ``merged``. Runs on executors."""
        sizes, addresses, counts = _unpack_parts(partials)
        estimates = np.full(len(addresses), np.inf)
        for row in range(self.depth):
            buckets = (mix_bits(addresses | row << 32) % self.width).view(np.int64)
            counters = np.bincount(buckets, counts, self.width)
            np.minimum(estimates, counters[buckets], out=estimates)
        repeated_idx = np.flatnonzero(estimates > 1)
        bounds = np.searchsorted(repeated_idx, np.append(0, np.cumsum(sizes)))
        block_ids = partials["block"].to_numpy()
        shard_ids = partials["shard"].to_numpy()
        merged = _pack_parts(
            block_ids,
            shard_ids,
            bounds,
            addresses[repeated_idx],
            estimates[repeated_idx],
        )
        return merged.filter(np.diff(bounds) > 0)

    def estimator(self, merged: pa.Table) -> Callable[[np.ndarray], np.ndarray]:
        """Build a count lookup for a block's hashes from its merged partials. Runs on executors."""
        merged = merged.sort_by("shard")
        sizes, addresses, estimates = _unpack_parts(merged)
        keys = (
            np.repeat(merged["shard"].to_numpy().astype(np.uint64), sizes) << 32
            | addresses
        )
        keys, estimates = np.append(keys, ~np.uint64(0)), np.append(estimates, 1)

        def estimate(hashes: np.ndarray) -> np.ndarray:
            query_keys = self._keys(hashes)
            idx = keys.searchsorted(query_keys)
            return np.where(keys[idx] == query_keys, estimates[idx], 1)

        return estimate

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32) % self.shards << 32 | hashes & 0xFFFFFFFF


def _pack_parts(
    block_ids: np.ndarray,
    shard_ids: np.ndarray,
    bounds: np.ndarray,
    addresses: np.ndarray,
    counts: np.ndarray,
) -> pa.Table:
    def to_binary_array(values: np.ndarray) -> pa.Array:
        offsets = (bounds * values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
        return pa.Array.from_buffers(pa.binary(), len(block_ids), buffers)

    return pa.table(
        {
            "block": block_ids.astype(np.int32),
            "shard": shard_ids.astype(np.int32),
            "addresses": to_binary_array(addresses.astype(_ADDRESS)),
            "counts": to_binary_array(np.minimum(counts, MAX_COUNT).astype(_COUNT)),
        }
    )


def _unpack_parts(partials: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each partial sketch's entry count, plus the concatenated addresses and counts."""
    sizes = pc.binary_length(partials["counts"]).to_numpy() // _COUNT.itemsize
    addresses = np.frombuffer(b"".join(partials["addresses"].to_pylist()), _ADDRESS)
    counts = np.frombuffer(b"".join(partials["counts"].to_pylist()), _COUNT)
    return sizes, addresses.astype(np.uint64), counts
