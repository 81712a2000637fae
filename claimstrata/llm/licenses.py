"""Detect licence texts and notices using the Dice coefficient of their word bigrams.

A passage is a span of whole sentences or lines, up to the entire text. If it has `a` bigrams and shares `c` of them
with a template that has `b`, its coefficient is `2c / (a + b)`. To reach threshold `t`, both `a` and `c` must be at
least `bt / (2 - t)` and `a` at most `b(2 - t) / t`. These bounds prune nearly all templates and passages up front.
"""

from __future__ import annotations

import re
import tomllib
from collections.abc import Iterator, Mapping, Sequence
from importlib import resources
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from claimstrata.llm.arrays import (
    HashIndex,
    lengths_to_offsets,
    distinct,
    concat_ranges,
    run_offsets,
)
from claimstrata.llm.documents import repartition_if_small, with_struct_fields
from claimstrata.llm.tasks import map_texts, broadcast_with_code
from claimstrata.llm.words import TokenizedTexts, split_words

MAX_TEMPLATE_CHARACTERS = 1 << 23
_SENTENCE_END = re.compile(r"[\n\r]|[.!?](?=\s)")
_EPSILON = 1e-9
_MATCH_SCHEMA = "license string, kind string, dice double, start long, end long"
_RESULT_SCHEMA = f"license string, license_kind string, dice double, license_matches array<struct<{_MATCH_SCHEMA}>>"


class Template(NamedTuple):
    """A reference text for a licence, with the kind of use the licence permits."""

    license: str
    kind: str
    text: str


class Match(NamedTuple):
    """A passage that matches a template; `start` and `end` are code point offsets."""

    license: str
    kind: str
    dice: float
    start: int
    end: int


def load_standard_templates() -> list[Template]:
    """Load the texts, one-line notices, SPDX tags and `license_texts` files for the licences in `licenses.toml`."""
    catalogue, templates = _load_catalogue(), []
    for identifier, entry in catalogue["licenses"].items():
        notices = [
            notice.format(name)
            for notice in catalogue["notices"]
            for name in entry.get("names", ())
        ]
        texts = [
            *entry.get("texts", ()),
            *notices,
            f"SPDX-License-Identifier: {identifier}",
        ]
        if (
            license_file := resources.files(__package__)
            / "license_texts"
            / f"{identifier}.txt"
        ).is_file():
            texts.append(license_file.read_text(encoding="utf-8"))
        templates += [Template(identifier, entry["kind"], text) for text in texts]
    return templates


def load_templates_from_dir(directory: str) -> list[Template]:
    """Load full licence texts from a local directory of `<identifier>.txt` files, as laid out in the SPDX list.

    Licences not listed in `licenses.toml` get the kind `unknown`.
    """
    kinds = {
        identifier: entry["kind"]
        for identifier, entry in _load_catalogue()["licenses"].items()
    }
    files = sorted(file for file in Path(directory).iterdir() if file.suffix == ".txt")
    return [
        Template(
            file.stem, kinds.get(file.stem, "unknown"), file.read_text(encoding="utf-8")
        )
        for file in files
    ]


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] | None = None, min_dice: float = 0.85
) -> DataFrame:
    """Add `license_matches`, sorted best first, and the top match's `license`, `license_kind` and `dice`.

    Matching ignores case, punctuation, whitespace and word variants. Among overlapping passages, the one with the
    highest coefficient is reported; ties are broken by longer passage, earlier passage, then earlier template. Texts
    with no match, including null and empty ones, get an empty list and nulls. All rows are preserved, existing
    columns with the same names are overwritten, and no shuffle is needed.
    """
    templates = load_standard_templates() if templates is None else templates
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            "the templates are too long to broadcast; scan for them in several calls"
        )
    matcher = broadcast_with_code(
        docs.sparkSession,
        _Matcher(templates, _load_catalogue()["same_words"], min_dice),
    )

    def scan_batch(texts: list[str | None]) -> list[tuple]:
        return [
            (*(matches[0][:3] if matches else (None, None, None)), matches)
            for matches in matcher.value.scan(texts)
        ]

    return with_struct_fields(
        repartition_if_small(docs), map_texts(docs, scan_batch, _RESULT_SCHEMA)
    )


class _Matcher:
    def __init__(
        self,
        templates: Sequence[Template],
        word_variants: Mapping[str, list[str]],
        min_dice: float,
    ) -> None:
        self._templates = list(templates)
        self._min_dice = min_dice
        canonical_words = {
            variant: word
            for word, variants in word_variants.items()
            for variant in variants
        }
        self._variants = HashIndex(split_words(list(canonical_words)).hashes)
        self._standards = split_words(list(canonical_words.values())).hashes

        words = self._normalise([template.text for template in templates])
        positions, bigrams = words.grams(2)
        template_bigrams = np.stack([words.text_at(positions), bigrams.view(np.int64)])
        # One index entry per distinct (template, bigram) pair.
        (self._template_of, keys), self._times = np.unique(
            template_bigrams, axis=1, return_counts=True
        )
        self._bigrams = distinct(bigrams)
        self._bigram_index = HashIndex(self._bigrams)
        self._entry_index = HashIndex(keys.astype(np.uint64))
        self._sizes = np.bincount(template_bigrams[0], minlength=len(templates))
        self._least = np.maximum(
            np.ceil(self._sizes * min_dice / (2 - min_dice) - _EPSILON), 1
        )
        self._most = np.floor(self._sizes * (2 - min_dice) / min_dice + _EPSILON)

    def scan(self, texts: Sequence[str | None]) -> list[list[Match]]:
        words = self._normalise(texts)
        positions, bigrams = words.find(self._bigram_index, 2)
        text_indices = words.text_at(positions)
        matches: list[list[Match]] = [[] for _ in texts]
        for start, end in pairwise(run_offsets(text_indices)):
            idx = text_indices[start]
            matches[idx] = self._scan_text(
                texts[idx], words, idx, positions[start:end], bigrams[start:end]
            )
        return matches

    def _normalise(self, texts: Sequence[str | None]) -> TokenizedTexts:
        words = split_words(texts)
        positions, variants = self._variants.find(words.hashes)
        words.hashes[positions] = self._standards[variants]
        return words

    def _scan_text(
        self,
        text: str,
        words: TokenizedTexts,
        text_idx: int,
        hits: np.ndarray,
        bigrams: np.ndarray,
    ) -> list[Match]:
        # Deduplicate bigrams before the template lookup so memory does not scale with hits * templates.
        unique_bigrams, counts = np.unique(bigrams, return_counts=True)
        bigram_indices, entries = self._entry_index.find(self._bigrams[unique_bigrams])
        template_ids = self._template_of[entries]
        overlap = np.bincount(
            template_ids,
            np.minimum(counts[bigram_indices], self._times[entries]),
            len(self._sizes),
        )
        candidates = np.flatnonzero(overlap >= self._least)
        if not len(candidates):
            return []
        word_slice = slice(*words.bounds[text_idx : text_idx + 2])
        starts = words.starts[word_slice]
        ends = words.ends[word_slice]
        hits = hits - word_slice.start
        sentence_ends = [
            0,
            *(delimiter.end() for delimiter in _SENTENCE_END.finditer(text)),
            len(text),
        ]
        boundaries = np.unique(np.searchsorted(starts, sentence_ends))
        passages = []
        inverse = np.searchsorted(unique_bigrams, bigrams)
        for template_id in candidates:
            entry_by_bigram = np.full(len(unique_bigrams), -1)
            entry_by_bigram[bigram_indices[template_ids == template_id]] = entries[
                template_ids == template_id
            ]
            in_template = entry_by_bigram[inverse] >= 0
            passages += self._passages(
                template_id,
                hits[in_template],
                entry_by_bigram[inverse[in_template]],
                boundaries,
            )

        matches, covered = [], np.zeros(len(starts), bool)
        for dice, start, end, template_id in sorted(passages, key=_match_sort_key):
            if not covered[start:end].any():
                covered[start:end] = True
                matches.append(
                    Match(
                        *self._templates[template_id][:2],
                        dice,
                        starts[start],
                        ends[end - 1],
                    )
                )
        return matches

    def _passages(
        self,
        template_id: int,
        hits: np.ndarray,
        entries: np.ndarray,
        boundaries: np.ndarray,
    ) -> Iterator[tuple]:
        """Yield `(dice, start, end, template_id)`, using word offsets, for each passage that meets the threshold."""
        template_size = self._sizes[template_id]
        # Skip leading and trailing sentences with no shared bigram: they can only lower the coefficient.
        starts = np.unique(boundaries[np.searchsorted(boundaries, hits, "right") - 1])
        ends = np.unique(boundaries[np.searchsorted(boundaries, hits + 2)])
        lower_bounds = np.searchsorted(ends, starts + 1 + self._least[template_id])
        upper_bounds = np.searchsorted(
            ends, starts + 1 + self._most[template_id], "right"
        )
        exhausted_from = self._used_up_from(hits, entries)
        for start, low, high in np.column_stack([starts, lower_bounds, upper_bounds])[
            lower_bounds < upper_bounds
        ]:
            hit_start = np.searchsorted(hits, start)
            hit_ends = np.searchsorted(hits, ends[low:high] - 1)
            overlap = lengths_to_offsets(
                exhausted_from[hit_start : hit_ends[-1]] < start
            )[hit_ends - hit_start]
            dice = 2 * overlap / (ends[low:high] - start - 1 + template_size)
            for idx in np.flatnonzero(dice >= self._min_dice):
                yield dice[idx], start, ends[low + idx], template_id

    def _used_up_from(self, hits: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """For each hit, return the last passage start at which it exceeds its bigram's count in the template, or -1."""
        order = np.argsort(entries, kind="stable")
        template_counts = self._times[entries[order]]
        excess = np.flatnonzero(
            concat_ranges(0, np.diff(run_offsets(entries[order]))) >= template_counts
        )
        starts = np.full(len(hits), -1)
        starts[order[excess]] = hits[order[excess - template_counts[excess]]]
        return starts


def _match_sort_key(passage: tuple) -> tuple:
    dice, start, end, template_id = passage
    return -dice, start - end, start, template_id


def _load_catalogue() -> dict:
    return tomllib.loads(
        resources.files(__package__)
        .joinpath("licenses.toml")
        .read_text(encoding="utf-8")
    )
