"""Shuffle format for suffixes: pieces of text that each hold many overlapping windows.

A window is a fixed-length prefix of a suffix. Its anchor is its minimizer, the substring with the
smallest hash. Equal windows have equal anchors, so the anchor serves as the bucketing key.
Consecutive windows usually share an anchor and are shuffled together, which costs under four bytes
per suffix instead of a full window each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
from zstandard import ZstdCompressor, ZstdDecompressor

from ledgerloom.llm.arrays import (
    mix_bits,
    uint64_windows,
    uint64_windows_no_copy,
    find_runs,
    sliding_min,
    hash_substrings,
    expand_counts,
)
from ledgerloom.llm.bitmaps import might_contain
from ledgerloom.llm.suffix_sort import find_shared_prefixes

# A piece stores ``size`` bytes from ``start`` in its document, with its anchor at offset ``anchor``.
# Its span covers ``beyond`` more bytes than it stores. A piece of size 0 is a known duplicate.
_PIECE_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("beyond", "<i4"),
        ("size", "<i2"),
        ("anchor", "<i2"),
    ]
)
_NO_ANCHOR = -1
_POSITION_BITS = 12
_MAX_POSITIONS = 1 << _POSITION_BITS
_SUFFIX_BATCH_SIZE = 1 << 16
_COMBINE_THRESHOLD = 8


@dataclass(frozen=True)
class WindowLengths:
    """Window and anchor lengths in bytes."""

    window: int
    anchor: int

    def __post_init__(self):
        if not 0 < self.anchor <= self.window < _MAX_POSITIONS:
            raise ValueError(
                f"A window has 1 to {_MAX_POSITIONS - 1} bytes, and its anchor no more."
            )

    def padding(self) -> bytes:
        """Return enough zero padding to read a maximum-length piece from any data offset."""
        return bytes(2 * self.window + 8)


@dataclass(frozen=True)
class Pieces:
    """A batch of pieces at offsets ``at`` in the zero-padded ``data``, with metadata in ``about``."""

    lengths: WindowLengths
    data: bytes | bytearray
    at: np.ndarray
    about: np.ndarray

    @classmethod
    def cut(
        cls,
        slices: Sequence[tuple[int, int, bytes]],
        lengths: WindowLengths,
        hot_anchors: np.ndarray | None,
    ) -> Pieces:
        """Split ``(doc_id, start, text)`` slices into pieces that cover every window.

        A window whose anchor is in the ``hot_anchors`` bitmap becomes its own piece, keyed by all
        of its bytes.
        """
        doc_ids, starts, texts = zip(*slices)
        data = b"".join(texts)
        max_windows = lengths.window - lengths.anchor + 1
        slice_offsets = np.cumsum([0, *map(len, texts)])
        stops = slice_offsets[1:] - lengths.window + 1

        # Store each position in the low bits of its hash, so the minimum also locates the anchor.
        hashes = (
            hash_substrings(uint64_windows(data), lengths.anchor)
            >> _POSITION_BITS
            << _POSITION_BITS
        )
        minimizers = sliding_min(
            hashes | np.arange(len(hashes), dtype=np.uint64) & _MAX_POSITIONS - 1,
            max_windows,
        )
        is_boundary = np.zeros(len(minimizers) + 1, bool)
        is_boundary[1:-1] = minimizers[1:] ^ minimizers[:-1] >= _MAX_POSITIONS
        is_boundary[slice_offsets[:-1]] = is_boundary[stops] = True
        boundaries = np.flatnonzero(is_boundary)
        run_starts = boundaries[:-1]
        counts = np.diff(boundaries)
        slice_ids = np.searchsorted(slice_offsets, run_starts, "right") - 1
        counts[run_starts >= stops[slice_ids]] = 0

        is_hot = np.zeros(len(run_starts), bool)
        if hot_anchors is not None:
            is_hot = might_contain(
                hot_anchors, mix_bits(minimizers[run_starts] >> _POSITION_BITS)
            )
        strides = np.where(is_hot, 1, max_windows)
        run, part = expand_counts(-(-counts // strides))
        offsets = run_starts[run] + part * strides[run]
        slice_ids = slice_ids[run]
        metadata = np.zeros(len(offsets), _PIECE_DTYPE)
        metadata["doc_id"] = np.array(doc_ids)[slice_ids]
        metadata["start"] = (
            np.array(starts)[slice_ids] + offsets - slice_offsets[slice_ids]
        )
        metadata["size"] = (
            np.minimum(strides[run], counts[run] - part * strides[run])
            + lengths.window
            - 1
        )
        anchors = (minimizers[offsets].view(np.int64) - offsets) & _MAX_POSITIONS - 1
        metadata["anchor"] = np.where(is_hot[run], _NO_ANCHOR, anchors)
        return cls(lengths, data + lengths.padding(), offsets, metadata)

    @classmethod
    def joined(cls, batches: Sequence[Pieces]) -> Pieces:
        offsets = np.cumsum([0, *(len(batch.data) for batch in batches)])
        return cls(
            batches[0].lengths,
            b"".join(batch.data for batch in batches),
            np.concatenate(
                [batch.at + offset for batch, offset in zip(batches, offsets)]
            ),
            np.concatenate([batch.about for batch in batches]),
        )

    @classmethod
    def unpacked(
        cls,
        metadata_blobs: Iterable[bytes],
        text_blobs: Iterable[bytes],
        lengths: WindowLengths,
    ) -> Pieces:
        decompress = ZstdDecompressor().decompress
        planes = [np.frombuffer(decompress(blob), np.uint8) for blob in metadata_blobs]
        records = np.hstack(
            [plane.reshape(_PIECE_DTYPE.itemsize, -1) for plane in planes]
        ).T
        metadata = np.ascontiguousarray(records).view(_PIECE_DTYPE).ravel()
        offsets = np.cumsum(metadata["size"], dtype=np.int64) - metadata["size"]
        data = bytearray()
        for chunk in chain(map(decompress, text_blobs), [lengths.padding()]):
            data += chunk
        return cls(lengths, data, offsets, metadata)

    def packed(self, num_buckets: int) -> Iterator[tuple[int, bytes, bytes]]:
        """Yield the id, compressed metadata and compressed text of each non-empty bucket."""
        compress = ZstdCompressor(level=2).compress
        positions = np.arange(self.about["size"].max(), dtype=np.int16)
        data = np.frombuffer(self.data, np.uint8)
        sliding_view = np.lib.stride_tricks.sliding_window_view(data, len(positions))
        bucket_ids = (self.keys() % num_buckets).astype(np.min_scalar_type(num_buckets))
        order = np.argsort(bucket_ids, stable=True)
        for start, count in zip(*find_runs(bucket_ids[order])):
            indices = order[start : start + count]
            metadata = self.about.take(indices)
            text = sliding_view[self.at[indices]][positions < metadata["size"][:, None]]
            planes = metadata.view(np.uint8).reshape(count, -1).T
            yield int(bucket_ids[indices[0]]), compress(planes.tobytes()), compress(
                text
            )

    def weight(self) -> int:
        """Return the size in bytes, including metadata, once each piece has a copy of its text."""
        return int(self.about["size"].sum()) + self.about.nbytes

    def keys(self) -> np.ndarray:
        """Return a hash key for each piece. Pieces that share a window get the same key."""
        view = uint64_windows_no_copy(self.data)
        metadata = self.about
        keys = mix_bits(metadata["doc_id"].astype(np.uint64)) + (
            metadata["start"] >> 16
        ).astype(np.uint64)
        is_single = (metadata["size"] > 0) & (metadata["anchor"] == _NO_ANCHOR)
        is_anchored = (metadata["size"] > 0) & ~is_single
        anchors = (self.at + metadata["anchor"])[is_anchored]
        keys[is_anchored] = (
            hash_substrings(view, self.lengths.anchor, anchors) >> _POSITION_BITS
        )
        keys[is_single] = hash_substrings(view, self.lengths.window, self.at[is_single])
        return mix_bits(keys)

    def combined(self) -> Pieces:
        """Apply a map-side combine, so that a frequent window is shuffled only a few times.

        A piece's text is dropped if all its windows also occur in an earlier document. Equal
        single windows that overlap in one document, as in a run of dashes, merge into the first.
        """
        metadata = self.about.copy()
        keep_mask = np.ones(len(self.about), bool)
        unresolved = self._windows()
        for piece_ids, _, group_ids, is_duplicate in self._equal_windows(
            _COMBINE_THRESHOLD
        ):
            np.subtract.at(unresolved, piece_ids[is_duplicate], 1)
            is_single = ~is_duplicate & (metadata["anchor"][piece_ids] == _NO_ANCHOR)
            piece_ids = piece_ids[is_single]
            group_ids = group_ids[is_single].astype(np.int64)
            starts = group_ids << 32 | metadata["start"][piece_ids]
            order = np.argsort(starts)
            piece_ids = piece_ids[order]
            starts = starts[order]
            span_lengths = self.lengths.window + metadata["beyond"][piece_ids]
            first_indices, ends = merge_spans(starts, starts + span_lengths)
            metadata["beyond"][piece_ids[first_indices]] = (
                ends - starts[first_indices] - self.lengths.window
            )
            keep_mask[np.delete(piece_ids, first_indices)] = False
        metadata["beyond"][unresolved == 0] += metadata["size"][unresolved == 0]
        metadata["size"][unresolved == 0] = 0
        return Pieces(
            self.lengths, self.data, self.at[keep_mask], metadata.compress(keep_mask)
        )

    def repeats(self) -> Iterator[np.ndarray]:
        """Yield ``[doc_ids, starts, ends]`` spans of windows that occur in an earlier document."""
        resolved = self.about.compress(self.about["size"] == 0)
        yield np.array(
            [
                resolved["doc_id"],
                resolved["start"],
                resolved["start"] + resolved["beyond"],
            ]
        )
        for piece_ids, offsets, _, is_duplicate in self._equal_windows(2):
            windows = np.sort((piece_ids << _POSITION_BITS | offsets)[is_duplicate])
            run_starts, counts = find_runs(windows - np.arange(len(windows)))
            metadata = self.about.take(windows[run_starts] >> _POSITION_BITS)
            starts = metadata["start"] + (windows[run_starts] & _MAX_POSITIONS - 1)
            ends = starts + counts - 1 + self.lengths.window + metadata["beyond"]
            yield np.array([metadata["doc_id"], starts, ends])

    def _windows(self) -> np.ndarray:
        return np.maximum(
            self.about["size"].astype(np.int64) - self.lengths.window + 1, 0
        )

    def _equal_windows(self, min_pieces: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Find equal windows by sorting suffixes, in batches of keys with ``min_pieces`` or more.

        For windows that occur more than once, yields the piece index, the offset in that piece,
        the group id, and whether the group contains a window from an earlier document.
        """
        view = uint64_windows_no_copy(self.data)
        keys = self.keys()
        window_counts = self._windows()
        order = np.argsort(keys)
        _, key_counts = find_runs(keys[order])
        order = order[np.repeat(key_counts >= min_pieces, key_counts)]
        key_counts = key_counts[key_counts >= min_pieces]
        ranks = np.repeat(np.arange(len(key_counts)), key_counts)
        batch_ids = (
            np.cumsum(window_counts[order])[np.cumsum(key_counts) - 1]
            // _SUFFIX_BATCH_SIZE
        )
        for start, count in zip(*find_runs(batch_ids[ranks])):
            piece_ids = order[start : start + count]
            local_ids, offsets = expand_counts(window_counts[piece_ids])
            leading_digits = ranks[start : start + count][local_ids] - ranks[start]
            suffixes, group_ids = find_shared_prefixes(
                view,
                self.at[piece_ids][local_ids] + offsets,
                leading_digits,
                self.lengths.window,
            )
            doc_ids = self.about["doc_id"][piece_ids][local_ids[suffixes]]
            group_starts, counts = find_runs(group_ids)
            is_duplicate = doc_ids > np.repeat(
                np.minimum.reduceat(doc_ids, group_starts), counts
            )
            yield piece_ids[local_ids[suffixes]], offsets[
                suffixes
            ], group_ids, is_duplicate


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans, which must be sorted by start.

    Returns the index of the first span in each merged group, and the group's end.
    """
    is_first = np.ones(len(starts), bool)
    is_first[1:] = starts[1:] > np.maximum.accumulate(ends)[:-1]
    first_indices = np.flatnonzero(is_first)
    return first_indices, np.maximum.reduceat(ends, first_indices)
