"""NumPy helpers for hashing, ragged ranges and lookups, used by tasks on one batch of rows at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The odd multipliers of SplitMix64.
GOLDEN_RATIO = 0x9E3779B97F4A7C15
_MIXERS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers to unsigned 64-bit hashes with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    for shift, multiplier in _MIXERS:
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def ngram_hashes(values: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the hash of every n-gram in an unsigned integer array, indexed by start position."""
    count = max(len(values) - ngram_size + 1, 0)
    hashes = np.full(count, ngram_size, np.uint64)
    for offset in range(ngram_size):
        hashes *= GOLDEN_RATIO
        hashes += values[offset : offset + count]
    return mix64(hashes)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive rows with equal values in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_offsets(sorted_values)[:-1]]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class HashIndex:
    """An index of 64-bit hashes that allows duplicates. A bitmap prefilter skips the binary search for most misses."""

    def __init__(self, keys: np.ndarray) -> None:
        self._entries = np.argsort(keys, kind="stable")
        self._keys = keys[self._entries]
        prefix_bits = min(len(keys).bit_length() + 6, 24)
        self._shift = 64 - prefix_bits
        self._occupied = np.zeros(1 << prefix_bits, bool)
        self._occupied[keys >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all matches as parallel arrays of indices into `hashes` (ascending) and into the original keys."""
        candidates = np.flatnonzero(
            self._occupied[(hashes >> self._shift).view(np.int64)]
        )
        starts = np.searchsorted(self._keys, hashes[candidates])
        counts = np.searchsorted(self._keys, hashes[candidates], "right") - starts
        return (
            np.repeat(candidates, counts),
            self._entries[concat_ranges(starts, counts)],
        )
