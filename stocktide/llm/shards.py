"""In-memory shards of concatenated document pieces, used by a single task to find repeated windows.

A window is a substring with a fixed length in bytes. Its anchor is the substring of a given shorter length with the
smallest hash (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Identical windows have identical anchors, and
adjacent windows usually share one, so partitioning by anchor co-locates identical windows at a fraction of the cost
of shuffling every window.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stocktide.llm.batches import lengths_to_offsets
from stocktide.llm.suffix_array import (
    build_plcp_array,
    build_suffix_array,
    sliding_uint64_words,
)

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


class Piece(NamedTuple):
    """A slice of a document beginning at byte offset `start`, representing all windows it fully contains."""

    doc_id: int
    start: int
    content: bytes


class WindowRuns(NamedTuple):
    """Runs of consecutive windows as half-open ranges `[firsts, stops)` of shard positions, with one key per run."""

    firsts: np.ndarray
    stops: np.ndarray
    keys: np.ndarray


class Shard:
    """The concatenation of one or more rows with the `Piece` schema, each at least `window` bytes long.

    Window masks have one entry per byte position.
    """

    def __init__(self, pieces: pa.RecordBatch, window: int):
        all_contents = pa.ListArray.from_arrays([0, len(pieces)], pieces["content"])
        self.window = window
        self.data = pc.binary_join(all_contents, b"")[0].as_py()
        self._doc_ids = pieces["doc_id"].to_numpy()
        self._starts = pieces["start"].to_numpy()
        self._offsets = content_offsets(pieces)

    @classmethod
    def of(cls, pieces: Sequence[Piece], window: int) -> "Shard":
        return cls(pa.record_batch(dict(zip(Piece._fields, zip(*pieces)))), window)

    def windows(self, piece_mask: np.ndarray | bool = True) -> np.ndarray:
        """Return a mask of window starts that fit within one piece, for the pieces in `piece_mask` (default: all)."""
        sizes = np.diff(self._offsets)
        counts = np.column_stack(
            [sizes - (self.window - 1), np.full_like(sizes, self.window - 1)]
        )
        flags = np.column_stack(
            [np.broadcast_to(piece_mask, len(sizes)), np.zeros(len(sizes), bool)]
        )
        return np.repeat(flags.ravel(), counts.ravel())

    def repeated_windows(self) -> np.ndarray:
        """Return a mask of the windows that also occur earlier in the shard.

        Identical windows are adjacent in the suffix array and share a prefix of at least `window` bytes.
        """
        suffixes = build_suffix_array(self.data)
        is_window = self.windows()
        group_starts = np.flatnonzero(
            (build_plcp_array(self.data, suffixes) < self.window)[suffixes]
        )
        earliest = np.minimum.reduceat(
            np.where(is_window[suffixes], suffixes, len(suffixes)), group_starts
        )
        is_repeated = np.empty(len(suffixes), bool)
        is_repeated[suffixes] = suffixes > np.repeat(
            earliest, np.diff(group_starts, append=len(suffixes))
        )
        return is_repeated & is_window

    def stretches(self, window_mask: np.ndarray, anchor_bytes: int) -> WindowRuns:
        """Group the windows in `window_mask` into runs that share an anchor occurrence, keyed by the anchor's hash.

        Windows within a run are distinct because each contains the anchor at a different offset.
        """
        hashes = _substring_hashes(self.data, anchor_bytes)
        minimizers = hashes & ~_LOW_32_BITS_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        for step in _doubling_steps(1, self.window - anchor_bytes + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        starts, stops = find_runs(
            window_mask[: len(minimizers)], minimizers[1:] == minimizers[:-1]
        )
        return WindowRuns(
            starts, stops, hashes[minimizers[starts] & _LOW_32_BITS_MASK].view(np.int64)
        )

    def pieces_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the piece containing each position."""
        return np.searchsorted(self._offsets, positions, side="right") - 1

    def origins(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each shard position to its document id and byte offset within that document."""
        piece_idx = self.pieces_at(positions)
        return (
            self._doc_ids[piece_idx],
            self._starts[piece_idx] + positions - self._offsets[piece_idx],
        )


def content_offsets(pieces: pa.RecordBatch) -> np.ndarray:
    """Return each piece's start offset in the concatenated content, followed by the total length."""
    return lengths_to_offsets(pc.binary_length(pieces["content"]).to_numpy())


def find_runs(
    mask: np.ndarray, can_extend: np.ndarray | bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of runs of True in `mask`. A run also ends at `i` unless `can_extend[i]`."""
    joined = mask[:-1] & mask[1:] & can_extend
    return (
        np.flatnonzero(mask & ~np.append(False, joined)),
        np.flatnonzero(mask & ~np.append(joined, False)) + 1,
    )


def _substring_hashes(data: bytes, length: int) -> np.ndarray:
    width = min(length, 8)
    hashes = _mix_bits(
        sliding_uint64_words(data)[: len(data) - width + 1] << np.uint64(64 - 8 * width)
    )
    for step in _doubling_steps(width, length):
        hashes = _mix_bits(hashes[:-step] * _ODD_MULTIPLIER + hashes[step:])
    return hashes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values ^= values >> np.uint64(32)
    values *= _ODD_MULTIPLIER
    return values


def _doubling_steps(width: int, target: int) -> list[int]:
    """Return the shifts that widen a sliding aggregate from `width` to `target` by combining it with itself."""
    steps = []
    while width < target:
        steps.append(min(width, target - width))
        width += steps[-1]
    return steps
