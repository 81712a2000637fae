"""Order MinHash signatures over word shingles, and verification of near-duplicate candidate blocks.

Based on Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance" (2019).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from claimstrata.llm.alignment import banded_distance
from claimstrata.llm.arrays import (
    GOLDEN_RATIO,
    lengths_to_offsets,
    ngram_hashes,
    mix64,
    concat_ranges,
    run_offsets,
)

_MAX_HASHED_CELLS = 1 << 20


@dataclass(frozen=True)
class OrderMinHash:
    """Near-duplicate criteria and the locality-sensitive hashing (LSH) scheme used to find candidates.

    A text is represented as a sequence of overlapping shingles of `shingle_words` words. Two texts are near
    duplicates if their similarity, 1 - edit distance / longer length, is at least `threshold`. Each must also
    contain that fraction of the other's distinct shingles; otherwise enough repeated boilerplate would make any
    two texts match.

    Each of a text's `sketches` contains the `picks` shingles with the smallest values under one hash function, in
    text order. With the defaults, the probability that two texts share no sketch is at most about 2 in 10,000 at
    the threshold, and below 1 in a million at a similarity of 0.87 or higher.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    picks: int = 3
    sketches: int = 24

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.sketches < 64
            and self.picks > 0
            and self.shingle_words > 0
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], sketches in 1 to 63, and the lengths be positive"
            )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return mix64(np.arange(1, self.sketches + 1)).astype(np.uint32) | 1

    def shingles(self, words: np.ndarray) -> np.ndarray:
        """Return the shingle hashes of a non-empty text. A text shorter than `shingle_words` yields one shingle."""
        return ngram_hashes(words, min(self.shingle_words, len(words)))

    def sketch(self, words: np.ndarray) -> np.ndarray:
        """Return one signed 64-bit LSH bucket ID per sketch. The text must have at least one word."""
        occurrence_hashes = _label_occurrences(self.shingles(words))
        hashes32 = occurrence_hashes.astype(np.uint32)
        min_positions = np.empty(
            (self.sketches, min(self.picks, len(occurrence_hashes))), np.int64
        )
        batch_size = max(1, _MAX_HASHED_CELLS // len(hashes32))
        for start in range(0, self.sketches, batch_size):
            permuted_hashes = (
                self._multipliers[start : start + batch_size, None] * hashes32
            )
            for positions in min_positions[start : start + batch_size].T:
                positions[:] = permuted_hashes.argmin(axis=1)
                permuted_hashes[np.arange(len(permuted_hashes)), positions] = 0xFFFFFFFF
        min_positions.sort(axis=1)
        buckets = self._multipliers.astype(np.uint64)
        for shingle_hashes in occurrence_hashes[min_positions.T]:
            buckets = buckets * GOLDEN_RATIO + shingle_hashes
        return buckets.view(np.int64)

    def overlap_needed(self, shingles: np.ndarray) -> tuple[int, int, np.ndarray]:
        """Return the minimum total and distinct shingle overlap for a near duplicate, and a first-occurrence mask."""
        is_first = _label_occurrences(shingles) == shingles
        counts = np.array([len(shingles), np.count_nonzero(is_first)])
        return *(counts - self.allowed_edits(counts)), is_first

    def allowed_edits(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance between near duplicates, given the length of the longer text."""
        return ((1 - self.threshold) * lengths + 1e-9).astype(np.int64)


class CandidateBlock:
    """A block of candidates verified together. Two share an LSH bucket if their `bucket_masks` have a common bit."""

    def __init__(
        self,
        minhash: OrderMinHash,
        texts: Sequence[np.ndarray],
        bucket_masks: np.ndarray,
        labels: np.ndarray,
    ):
        self._method = minhash
        self._masks = bucket_masks
        self._labels = labels.copy()
        self._sequences = [minhash.shingles(words) for words in texts]
        self._lengths = np.array([len(sequence) for sequence in self._sequences])
        self._bounds = lengths_to_offsets(self._lengths)
        encoded = pa.array(np.concatenate(self._sequences)).dictionary_encode()
        self._numbers = encoded.indices.to_numpy()
        self._distinct = len(encoded.dictionary)
        *min_overlap, first_occurrence_masks = zip(
            *map(minhash.overlap_needed, self._sequences)
        )
        self._needed = np.array(min_overlap)
        self._is_first = np.concatenate(first_occurrence_masks)
        self._open = np.ones(len(texts), bool)

    def link(self) -> np.ndarray:
        """Merge the clusters of near duplicates that share a bucket and return the updated cluster labels.

        Each merge keeps the smaller label. The first text is compared with all others, which resolves most of a
        cluster. The rest are compared only across clusters, and only if enough of their shingles also occur in
        other clusters.
        """
        self._link_to(0)
        if (self._labels != self._labels[0]).any():
            self._open &= self._may_match_another_label()
            for index in np.flatnonzero(self._open & (self._labels != self._labels[0])):
                self._link_to(index)
        return self._labels

    def _link_to(self, index: int) -> None:
        labels = self._labels
        self._open[index] = False
        is_candidate = (
            self._open
            & (labels != labels[index])
            & (self._masks & self._masks[index] != 0)
        )
        if not is_candidate.any():
            return
        in_text = np.zeros(self._distinct, bool)
        in_text[self._numbers[self._bounds[index] : self._bounds[index + 1]]] = True
        max_edits = self._method.allowed_edits(
            np.maximum(self._lengths, self._lengths[index])
        )
        for other in np.flatnonzero(
            is_candidate
            & self._has_enough(
                in_text, np.maximum(self._needed, self._needed[:, [index]])
            )
        ):
            if labels[other] == labels[index]:
                continue
            if (
                banded_distance(
                    self._sequences[index],
                    self._sequences[other],
                    int(max_edits[other]),
                )
                is not None
            ):
                labels[labels == max(labels[index], labels[other])] = min(
                    labels[index], labels[other]
                )

    def _may_match_another_label(self) -> np.ndarray:
        labels = np.repeat(self._labels, self._lengths)
        label_by_shingle = np.empty(self._distinct, np.int64)
        label_by_shingle[self._numbers] = labels
        is_cross_cluster = np.zeros(self._distinct, bool)
        is_cross_cluster[self._numbers[label_by_shingle[self._numbers] != labels]] = (
            True
        )
        return self._has_enough(is_cross_cluster, self._needed)

    def _has_enough(
        self, shingle_mask: np.ndarray, min_overlap: np.ndarray
    ) -> np.ndarray:
        """Check whether each text's total and distinct overlap with `shingle_mask` both reach `min_overlap`."""
        is_match = shingle_mask.take(self._numbers)
        counts = np.add.reduceat(
            [is_match, is_match & self._is_first],
            self._bounds[:-1],
            axis=1,
            dtype=np.int32,
        )
        return (counts >= min_overlap).all(axis=0)


def _label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Make repeated shingle hashes unique by mixing in each one's zero-based occurrence index."""
    sorted_hashes = np.sort(shingles)
    if not (sorted_hashes[1:] == sorted_hashes[:-1]).any():
        return shingles
    result = np.empty_like(shingles)
    result[np.argsort(shingles, kind="stable")] = sorted_hashes ^ mix64(
        concat_ranges(0, np.diff(run_offsets(sorted_hashes)))
    )
    return result
