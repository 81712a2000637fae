"""Word tokenization: words are lowercased runs of letters, marks and digits, delimited by punctuation and spaces."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from claimstrata.llm.arrays import (
    GOLDEN_RATIO,
    HashIndex,
    lengths_to_offsets,
    ngram_hashes,
    mix64,
)

_INVERSE_RATIO = pow(GOLDEN_RATIO, -1, 1 << 64)


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, in order. Text `n` spans `bounds[n]:bounds[n + 1]`."""

    hashes: np.ndarray
    bounds: np.ndarray
    # Start and end offsets of each word within its text, in code points.
    starts: np.ndarray
    ends: np.ndarray

    def of(self, text_index: int) -> np.ndarray:
        """Return the word hashes of one text."""
        return self.hashes[self.bounds[text_index] : self.bounds[text_index + 1]]

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def grams(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and hash of every word n-gram that does not cross a text boundary."""
        hashes = ngram_hashes(self.hashes, ngram_size)
        positions = np.flatnonzero(self._fits(np.arange(len(hashes)), ngram_size))
        return positions, hashes[positions]

    def find(self, index: HashIndex, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram position and index entry of each match in `index`, in ascending position order."""
        positions, entries = index.find(ngram_hashes(self.hashes, ngram_size))
        in_bounds = self._fits(positions, ngram_size)
        return positions[in_bounds], entries[in_bounds]

    def _fits(self, positions: np.ndarray, ngram_size: int) -> np.ndarray:
        return positions + ngram_size <= self.bounds[self.text_at(positions) + 1]


def to_code_points(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of the texts, each padded with a space per side. Nulls count as empty."""
    padded = [f" {text or ''} " for text in texts]
    return np.frombuffer(
        "".join(padded).encode("utf-32-le"), "<u4"
    ), lengths_to_offsets([len(text) for text in padded])


def fold(code_points: np.ndarray, categories: str) -> np.ndarray:
    """Lowercase the code points, replacing those outside the given major Unicode categories with 0."""
    alphabet = [*range(128), *np.unique(code_points[code_points > 127]).tolist()]
    lookup_table = np.zeros(alphabet[-1] + 1, np.uint32)
    allowed = [
        code_point
        for code_point in alphabet
        if unicodedata.category(chr(code_point))[0] in categories
    ]
    lookup_table[allowed] = [ord(chr(code_point).lower()[0]) for code_point in allowed]
    return lookup_table.take(code_points)


def split_words(texts: Sequence[str | None]) -> TokenizedTexts:
    """Split the texts into words and hash each word. Hashes are stable across texts and chunks."""
    code_points, text_offsets = to_code_points(texts)
    code_points = fold(code_points, "LMN")
    word_boundaries = np.flatnonzero(np.diff(code_points != 0)) + 1
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    # Use one polynomial hash over the chunk; dividing by a word's first power makes it position-independent.
    terms = _compute_powers(GOLDEN_RATIO, len(code_points))
    terms *= code_points
    hashes = mix64(
        np.add.reduceat(terms, starts)
        * _compute_powers(_INVERSE_RATIO, len(code_points))[starts]
    )
    bounds = np.searchsorted(starts, text_offsets)
    base_offsets = np.repeat(text_offsets[:-1] + 1, np.diff(bounds))
    return TokenizedTexts(hashes, bounds, starts - base_offsets, ends - base_offsets)


def _compute_powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    return np.cumprod(powers, out=powers)
