"""Suffix array construction for a chunk of passages, using two-stage induced sorting.

Based on Itoh and Tanaka, "An efficient method for in memory construction of suffix arrays" (1999), with the suffix
types of Ko and Aluru (2003). Suffixes are compared up to a given depth, treating the text as zero-padded.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from claimstrata.llm.arrays import concat_ranges, run_offsets

_COMPARISON_BATCH_SIZE = 1 << 12


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array of `text`, ordered by the first `depth` bytes of each suffix.

    Only S-type suffixes (smaller than their successor) are sorted directly. The order of L-type suffixes (greater
    than their successor) is induced: a single ascending scan of the buckets reaches the successor first, so each
    suffix can be placed in the next free slot of its own bucket.
    """
    if not len(text):
        return np.empty(0, np.int64)
    run_bounds = run_offsets(text)
    run_lengths = np.diff(run_bounds)
    is_s_type = np.append(text[run_bounds[1:-1]] > text[run_bounds[:-2]], False)
    s_suffixes = _sort_directly(
        text, np.flatnonzero(np.repeat(is_s_type, run_lengths)), depth
    )
    s_bucket_offsets = np.searchsorted(text[s_suffixes], np.arange(257))
    run_length_by_end = np.zeros(len(text), np.int32)
    run_length_by_end[run_bounds[1:] - 1] = run_lengths

    induced = [[s_suffixes[:0]] for _ in range(256)]
    induced[text[-1]].append(np.array([len(text) - 1]))
    buckets = []
    for byte in np.flatnonzero(np.bincount(text)):
        l_suffixes = _induce_within_bucket(
            np.concatenate(induced[byte]), run_length_by_end
        )
        buckets.append(
            np.concatenate(
                [
                    l_suffixes,
                    s_suffixes[s_bucket_offsets[byte] : s_bucket_offsets[byte + 1]],
                ]
            )
        )
        predecessors = buckets[-1] - 1
        predecessors = predecessors[(text[predecessors] > byte) & (predecessors >= 0)]
        predecessors = predecessors[np.argsort(text[predecessors], kind="stable")]
        for start, end in pairwise(run_offsets(text[predecessors]).tolist()):
            induced[text[predecessors[start]]].append(predecessors[start:end])
    return np.concatenate(buckets)


def adjacent_common_prefixes(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) array, capped at `depth` bytes.

    Each entry compares a suffix with the previous one in `suffix_array`. The first entry is 0.
    """
    prefixes = _prefixes(text, depth + 1)
    lcp = np.zeros(len(suffix_array), np.int32)
    for start in range(1, len(suffix_array), _COMPARISON_BATCH_SIZE):
        batch = prefixes[suffix_array[start - 1 : start + _COMPARISON_BATCH_SIZE]]
        mismatches = batch[1:] != batch[:-1]
        mismatches[:, depth] = True
        lcp[start : start + _COMPARISON_BATCH_SIZE] = mismatches.argmax(axis=1)
    return lcp


def _prefixes(text: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(np.pad(text, (0, depth)), depth)


def _sort_directly(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    keys = pa.py_buffer(_prefixes(text, depth)[suffixes].ravel())
    return suffixes[
        pc.sort_indices(
            pa.Array.from_buffers(pa.binary(depth), len(suffixes), [None, keys])
        ).to_numpy()
    ]


def _induce_within_bucket(
    run_ends: np.ndarray, run_length_by_end: np.ndarray
) -> np.ndarray:
    """Induce the order of a bucket's L-type suffixes: run ends first, then positions one byte earlier, and so on."""
    run_lengths = run_length_by_end[run_ends]
    offsets_from_end = concat_ranges(0, run_lengths)
    return (np.repeat(run_ends, run_lengths) - offsets_from_end)[
        np.argsort(offsets_from_end, kind="stable")
    ]
