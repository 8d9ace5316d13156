"""Depth-limited suffix sorting using a most-significant-digit (MSD) radix sort."""

from __future__ import annotations

import numpy as np


def find_shared_prefixes(
    windows: np.ndarray, starts: np.ndarray, group_ids: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find suffixes that share their first ``depth`` bytes with another suffix in the same group.

    ``starts`` are offsets into a ``uint64_windows`` view, and ``group_ids`` are small integers used
    as the leading digit. Each pass sorts every group by its next few bytes, splits it where they
    differ, and drops singleton groups. Returns the remaining suffix array, as indices into
    ``starts``, and new group ids that are equal for suffixes with matching prefixes.
    """
    suffixes = np.arange(len(starts))
    group_ids = group_ids.astype(np.uint64)
    offset = 0
    while offset < depth and len(suffixes):
        # Each digit uses as many bytes as fit in a 64-bit key alongside the group id.
        width = min((64 - int(group_ids.max()).bit_length()) // 8, 7, depth - offset)
        keys = (
            group_ids << 8 * width
            | windows[starts[suffixes] + offset] >> 64 - 8 * width
        )
        # After the first pass the keys are nearly sorted, which the stable sort exploits.
        order = np.argsort(keys, stable=offset > 0)
        keys = keys[order]
        is_boundary = np.ones(len(keys) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        duplicate_indices = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        suffixes = suffixes[order[duplicate_indices]]
        group_ids = np.cumsum(is_boundary[duplicate_indices], dtype=np.uint64)
        offset += width
    return suffixes, group_ids
