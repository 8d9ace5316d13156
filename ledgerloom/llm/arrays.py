"""NumPy helpers for hashing, sliding windows and run-length encoding, for use on executors."""

from __future__ import annotations

from functools import reduce

import numpy as np


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply an avalanche mix to unsigned 64-bit values. Distinct values stay distinct."""
    mixed = values * 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 32
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 29
    return mixed


def extend_hashes(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Extend each sequence hash with the hash of the next element."""
    return hashes * 0x9E3779B97F4A7C15 + following


def uint64_windows(data: bytes) -> np.ndarray:
    """View the eight bytes at each offset as a big-endian uint64, which preserves sort order."""
    return uint64_windows_no_copy(data + bytes(8))


def uint64_windows_no_copy(padded: bytes | bytearray) -> np.ndarray:
    """Zero-copy variant of ``uint64_windows`` for data ending in at least eight padding bytes."""
    return np.ndarray(len(padded) - 8, ">u8", padded, strides=(1,))


def hash_substrings(
    windows: np.ndarray, length: int, positions: np.ndarray | None = None
) -> np.ndarray:
    """Hash ``length`` bytes at each of ``positions`` (default all) in a ``uint64_windows`` view."""
    unused_bits = 8 * max(8 - length, 0)
    offsets = [*range(0, length - 8, 8), max(length - 8, 0)]
    if positions is not None:
        return reduce(
            extend_hashes,
            (
                mix_bits(windows[positions + offset] >> unused_bits)
                for offset in offsets
            ),
        )
    mixed = mix_bits(windows >> unused_bits)
    count = len(windows) - length + 1
    return reduce(extend_hashes, (mixed[offset : offset + count] for offset in offsets))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each window of ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and each repeat's 0-based ordinal."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]
