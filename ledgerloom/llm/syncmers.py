"""Document fingerprinting and positional matching with closed syncmers (Edgar, 2021).

A k-mer (k consecutive bytes) is an anchor if its minimum-hash s-mer is its first or last s-mer.
Selection is context-independent, so a passage has the same anchors wherever it occurs, and
consecutive anchors are at most k - s bytes apart.

A fingerprint is the Base64 encoding of a 64-bit hash of the full text followed by one little-endian
32-bit word per anchor: its hash in the high 24 bits and its distance from the previous anchor in
the low 8.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from xxhash import xxh3_64_digest

from ledgerloom.llm.arrays import (
    uint64_windows,
    find_runs,
    sliding_min,
    hash_substrings,
)
from ledgerloom.llm.texts import as_bytes, byte_slices, apply_per_row

_DIGEST_BYTES = 8
_PASSAGES_TYPE = "array<struct<start: long, other_start: long, length: long>>"


@dataclass(frozen=True)
class Syncmers:
    """Closed syncmer parameters. Fingerprints are only comparable if built with the same k and s."""

    k: int = 32
    s: int = 6

    def __post_init__(self):
        if not 0 < self.s < self.k <= 255:
            raise ValueError("Closed syncmers need 0 < s < k <= 255.")

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the fingerprint of the full text, treating null as an empty string."""
        return apply_per_row(self._fingerprint, "string", as_bytes(text))

    def likeness(self, fingerprint: Column | str, other: Column | str) -> Column:
        """Compute similarity from 0 to 1 as the fraction of both texts' anchors in shared passages.

        Returns 1 only for identical texts, 0 for different texts without anchors, and null if
        either fingerprint is null.
        """
        return apply_per_row(self._likeness, "double", fingerprint, other)

    def shared_passages(self, fingerprint: Column | str, other: Column | str) -> Column:
        """Find matching byte ranges using only the two fingerprints; null if either is null."""
        return apply_per_row(self._shared_passages, _PASSAGES_TYPE, fingerprint, other)

    def _fingerprint(self, text: bytes) -> bytes:
        packed = [xxh3_64_digest(text)]
        previous_offset = 0
        for start, chunk in byte_slices(text, self.k):
            windows = uint64_windows(chunk)
            smer_hashes = hash_substrings(windows, self.s)
            minima = sliding_min(smer_hashes, self.k - self.s + 1)
            indices = np.flatnonzero(
                (minima == smer_hashes[: len(minima)])
                | (minima == smer_hashes[-len(minima) :])
            )
            offsets = np.concatenate([[previous_offset], start + indices])
            hashes = (hash_substrings(windows, self.k, indices) >> 40).view(np.int64)
            packed.append(
                (hashes << 8 | offsets[1:] - offsets[:-1]).astype("<u4").tobytes()
            )
            previous_offset = offsets[-1]
        return b64encode(b"".join(packed))

    def _likeness(self, fingerprint: str | None, other: str | None) -> float | None:
        if fingerprint is None or other is None:
            return None
        if fingerprint == other:
            return 1.0
        left_anchors = anchors(fingerprint)
        right_anchors = anchors(other)
        num_shared = self._passages(left_anchors, right_anchors)[-1].sum()
        # The full-text hashes count as two additional, non-matching anchors.
        return 2 * num_shared / (len(left_anchors[0]) + len(right_anchors[0]) + 2)

    def _shared_passages(
        self, fingerprint: str | None, other: str | None
    ) -> list[tuple] | None:
        if fingerprint is None or other is None:
            return None
        return list(zip(*self._passages(anchors(fingerprint), anchors(other))[:-1]))

    def _passages(
        self, left_anchors: tuple, right_anchors: tuple
    ) -> tuple[np.ndarray, ...]:
        """Return starts in both texts, lengths and anchor counts for match runs with a constant shift.

        The n-th occurrence of a hash is matched to its n-th occurrence in the other text, so
        repeats do not produce a cross product. An isolated match may be coincidental, so it only
        counts if it is at the same offset in both texts.
        """
        (left_hashes, left_offsets), (right_hashes, right_offsets) = (
            left_anchors,
            right_anchors,
        )
        left_order, right_order = (
            np.argsort(hashes, stable=True) for hashes in (left_hashes, right_hashes)
        )
        left_sorted = left_hashes[left_order]
        right_sorted = np.append(right_hashes[right_order], 1 << 24)
        occurrence = np.arange(len(left_sorted)) - left_sorted.searchsorted(left_sorted)
        match_indices = np.empty_like(left_order)
        match_indices[left_order] = np.minimum(
            right_sorted.searchsorted(left_sorted) + occurrence, len(right_order)
        )
        is_match = right_sorted[match_indices] == left_hashes
        left_starts = left_offsets[is_match]
        right_starts = right_offsets[right_order[match_indices[is_match]]]

        shift = right_starts - left_starts
        is_boundary = np.zeros(len(left_starts), bool)
        is_boundary[1:] = (shift[1:] != shift[:-1]) | (
            left_starts[1:] - left_starts[:-1] > self.k
        )
        run_starts, counts = find_runs(is_boundary.cumsum())
        is_valid = (counts > 1) | (shift[run_starts] == 0)
        run_starts = run_starts[is_valid]
        counts = counts[is_valid]
        lengths = (
            left_starts[run_starts + counts - 1] + self.k - left_starts[run_starts]
        )
        return left_starts[run_starts], right_starts[run_starts], lengths, counts


def anchors(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    """Decode a fingerprint into its anchor hashes and their byte offsets."""
    packed = np.frombuffer(b64decode(fingerprint)[_DIGEST_BYTES:], "<u4").astype(
        np.int64
    )
    return packed >> 8, (packed & 0xFF).cumsum()


def fingerprint_documents(
    docs: DataFrame, *versions: str, syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """Add a ``fingerprint`` column and compare each text with other versions in the same row.

    For a version ``old``, reads ``old_text`` and adds ``old_fingerprint`` and ``near_old``, its
    similarity to ``text``. Existing columns with these names are overwritten. A fingerprint covers
    the full text, so its size grows with the text length.
    """
    version_fingerprints = {
        f"{name}_fingerprint": syncmers.fingerprint(f"{name}_text") for name in versions
    }
    similarities = {
        f"near_{name}": syncmers.likeness("fingerprint", f"{name}_fingerprint")
        for name in versions
    }
    fingerprinted = docs.withColumns(
        {"fingerprint": syncmers.fingerprint("text"), **version_fingerprints}
    )
    return fingerprinted.withColumns(similarities)
