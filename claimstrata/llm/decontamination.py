"""Benchmark decontamination: find exact and edited copies of test items in training documents by seed-and-extend.

Test items are processed in size-bounded blocks, usually just one. Each block scans the corpus once without a
shuffle. Every item n-gram is a seed regardless of frequency, so heavily duplicated items are still detected and each
document's result is independent of the others. An exact upper bound on the score prunes spurious hits, and the
remaining candidate pairs are scored by word-level Smith-Waterman alignment.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimstrata.llm.alignment import MATCH_SCORE, smith_waterman
from claimstrata.llm.arrays import (
    HashIndex,
    lengths_to_offsets,
    distinct,
    ngram_hashes,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from claimstrata.llm.documents import (
    KEY_TYPE,
    document_key,
    to_keyed_rows,
    repartition_if_small,
)
from claimstrata.llm.tasks import map_chunks, broadcast_with_code
from claimstrata.llm.words import TokenizedTexts, split_words
from claimstrata.operators.bloom import BatchKeyFilter
from claimstrata.sources.scratch import materialize

_MATCH_SCHEMA = (
    f"key {KEY_TYPE}, item_id long, score long, similarity double, start long, end long"
)
# Approximate number of seed hits or candidate words that a task processes at a time.
_BATCH_SIZE = 1 << 17


@dataclass(frozen=True)
class LeakRules:
    """Seeding parameters and match thresholds. Score thresholds are expressed in matching words."""

    # Seed n-gram length. A passage is compared with every item that shares an n-gram of this many words.
    seed_words: int = 3
    # Number of words by which the alignment window extends past the outermost seeds.
    reach: int = 48
    # The match threshold is this fraction of a perfect score, capped at `enough_words` and floored at `min_words`.
    min_similarity: float = 0.5
    enough_words: int = 13
    min_words: int = 8

    def least_score(self, item_length: int) -> float:
        """Return the minimum score for a passage to match an item of `item_length` words."""
        return MATCH_SCORE * max(
            self.min_words, min(self.min_similarity * item_length, self.enough_words)
        )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rules: LeakRules = LeakRules(),
    block_bytes: int = 1 << 23,
) -> DataFrame:
    """Return one row per document passage that matches one of the test `items` (`item_id`, `text`).

    Each row has the document `key` (see `document_key`), the `item_id`, the alignment `score`, the `similarity` as
    a fraction of a perfect score, and the passage's `start` and `end` offsets in code points. Matching ignores case
    and punctuation. Null and empty texts never match, nor do items shorter than `min_words`, which occur by chance.
    Items are deduplicated, but duplicate documents produce duplicate rows.
    """
    items = (
        items.filter(F.isnotnull("text"))
        .select(F.col("item_id").cast("long"), "text")
        .distinct()
    )
    n_blocks = max(
        1,
        math.ceil(
            (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes
        ),
    )
    texts = repartition_if_small(docs).select(document_key().alias("key"), "text")
    block_id = F.pmod(F.xxhash64("item_id", "text"), n_blocks)
    block_matches = [
        _find_matches(texts, items.filter(block_id == i).toArrow(), rules)
        for i in range(n_blocks)
    ]
    return reduce(DataFrame.union, block_matches)


def flag_contaminated(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag, `n_items` and the best match (see `find_leaks`) for each input row.

    The best match has the highest score, with ties broken by lowest item id and then start offset. The match
    columns are null for clean documents.
    """
    ranked_match = F.struct(
        (-F.col("score")).alias("order"),
        "item_id",
        "start",
        "end",
        "score",
        "similarity",
    )
    leaks = find_leaks(docs, items, rules).groupBy("key")
    leaks = leaks.agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        F.min(ranked_match).alias("best"),
    )
    return (
        docs.select(document_key().alias("key"))
        .join(materialize(leaks, "leaked-documents"), "key", "left")
        .select(
            "key.doc_id",
            F.isnotnull("best").alias("contaminated"),
            F.zeroifnull("n_items").alias("n_items"),
            *(
                f"best.{name}"
                for name in ("item_id", "score", "similarity", "start", "end")
            ),
        )
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the documents matched by `find_leaks`. All other rows, including duplicates, are returned unchanged.

    Clean documents are not shuffled as long as the filter of leaked keys is small enough to broadcast.
    """
    leaked_keys = find_leaks(docs, items, rules).select("key")
    candidates, clean = BatchKeyFilter(leaked_keys).split(to_keyed_rows(docs), ["key"])
    return candidates.join(leaked_keys, "key", "anti").union(clean).select("row.*")


def _find_matches(texts: DataFrame, items: pa.Table, rules: LeakRules) -> DataFrame:
    words = split_words(items["text"].to_pylist())
    aligner_bc = broadcast_with_code(
        texts.sparkSession, _Aligner(items["item_id"].to_pylist(), words, rules)
    )

    def align_chunk(chunk: pa.RecordBatch) -> list:
        matches = list(aligner_bc.value.copies(chunk["text"].to_pylist()))
        row_indices, *columns = zip(*matches) if matches else [()] * 6
        return [
            chunk["key"].take(pa.array(row_indices, pa.int64())),
            *map(list, columns),
        ]

    return materialize(map_chunks(texts, align_chunk, _MATCH_SCHEMA), "leaks")


class _SeedIndex:
    """Index of each item's distinct seed n-grams, sorted by item.

    For each seed, `items` holds its item index, and `firsts` and `lasts` hold its first and last word positions.
    """

    def __init__(self, items: TokenizedTexts, seed_length: int) -> None:
        self._length = seed_length
        positions, hashes = items.grams(seed_length)
        item_indices = items.text_at(positions)
        order = np.lexsort((positions, hashes, item_indices))
        offsets = run_offsets(item_indices[order], hashes[order])
        first_idx = order[offsets[:-1]]
        last_idx = order[offsets[1:] - 1]
        self.items = item_indices[first_idx]
        self.firsts = positions[first_idx]
        self.lasts = positions[last_idx]
        self._grams = distinct(hashes)
        self._gram_index = HashIndex(self._grams)
        self._seed_index = HashIndex(hashes[first_idx])

    def hits(self, words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the word positions and seed ids of all hits, in batches that never split an item.

        Each item has at most one hit per word, so a phrase shared by many items and texts cannot exhaust memory.
        """
        positions, ngram_ids = words.find(self._gram_index, self._length)
        order = np.argsort(ngram_ids)
        positions = positions[order]
        offsets = run_offsets(ngram_ids[order])
        run_ids, seed_ids = self._seed_index.find(
            self._grams[ngram_ids[order[offsets[:-1]]]]
        )
        run_ids = run_ids[np.argsort(seed_ids)]
        seed_ids = np.sort(seed_ids)
        counts = np.diff(offsets)[run_ids]
        item_offsets = run_offsets(self.items[seed_ids])
        for batch in _batch_slices(np.diff(lengths_to_offsets(counts)[item_offsets])):
            rows = slice(item_offsets[batch.start], item_offsets[batch.stop])
            yield positions[
                concat_ranges(offsets[run_ids[rows]], counts[rows])
            ], np.repeat(seed_ids[rows], counts[rows])


class _Aligner:
    """Aligns texts against one block of test items. Each span is a half-open `[start, end)` row of word positions."""

    def __init__(
        self, item_ids: Sequence[int | None], items: TokenizedTexts, rules: LeakRules
    ) -> None:
        self._item_ids = item_ids
        self._items = items
        self._rules = rules
        self._seeds = _SeedIndex(items, rules.seed_words)
        self._least_scores = np.array(
            [rules.least_score(length) for length in np.diff(items.bounds)]
        )

    def copies(self, texts: Sequence[str | None]) -> Iterator[tuple]:
        """Yield (text index, item id, score, similarity, start, end) for each match."""
        words = split_words(texts)
        for item_span, text_span in self._candidates(words):
            item_idx = self._items.text_at(item_span[0])
            text_idx = words.text_at(text_span[0])
            pattern = self._items.hashes[slice(*item_span)]
            passage = words.hashes[slice(*text_span)]
            score, end = smith_waterman(pattern, passage)
            if score >= self._least_scores[item_idx]:
                _, length = smith_waterman(pattern[::-1], passage[:end][::-1])
                last = text_span[0] + end - 1
                similarity = score / (MATCH_SCORE * len(self._items.of(item_idx)))
                yield text_idx, self._item_ids[
                    item_idx
                ], score, similarity, words.starts[last - length + 1], words.ends[last]

    def _candidates(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (item span, text span) pairs that share seeds and could reach the item's minimum score."""
        for positions, seed_ids in self._seeds.hits(words):
            item_spans, text_spans = self._clusters(words, positions, seed_ids)
            min_scores = self._least_scores[self._items.text_at(item_spans[:, 0])]
            for batch in _batch_slices(np.diff(item_spans + text_spans).ravel()):
                mask = (
                    _score_upper_bounds(
                        self._items, item_spans[batch], words, text_spans[batch]
                    )
                    >= min_scores[batch]
                )
                yield from zip(item_spans[batch][mask], text_spans[batch][mask])

    def _clusters(
        self, words: TokenizedTexts, positions: np.ndarray, seed_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Cluster nearby seed hits per (item, text) pair and return the item and text spans around each cluster."""
        order = np.lexsort((positions, self._seeds.items[seed_ids]))
        positions = positions[order]
        seed_ids = seed_ids[order]
        gap_group_ids = np.cumsum(np.diff(positions, prepend=0) > self._rules.reach)
        offsets = run_offsets(
            words.text_at(positions), self._seeds.items[seed_ids], gap_group_ids
        )
        first_pos = np.minimum.reduceat(self._seeds.firsts[seed_ids], offsets[:-1])
        last_pos = np.maximum.reduceat(self._seeds.lasts[seed_ids], offsets[:-1])
        text_spans = self._around(
            words, positions[offsets[:-1]], positions[offsets[1:] - 1]
        )
        return self._around(self._items, first_pos, last_pos), text_spans

    def _around(
        self, words: TokenizedTexts, first_pos: np.ndarray, last_pos: np.ndarray
    ) -> np.ndarray:
        text_idx = words.text_at(first_pos)
        padding = self._rules.reach
        starts = np.maximum(words.bounds[text_idx], first_pos - padding)
        return np.column_stack(
            [
                starts,
                np.minimum(
                    words.bounds[text_idx + 1],
                    last_pos + self._rules.seed_words + padding,
                ),
            ]
        )


def _batch_slices(sizes: np.ndarray) -> Iterator[slice]:
    return (
        slice(*bounds)
        for bounds in pairwise(
            run_offsets(lengths_to_offsets(sizes)[:-1] // _BATCH_SIZE)
        )
    )


def _score_upper_bounds(
    items: TokenizedTexts,
    item_spans: np.ndarray,
    words: TokenizedTexts,
    text_spans: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on each span pair's alignment score, based on shared unigrams and bigrams.

    The bound holds because every matching word after the first either completes a shared bigram or follows an edit.
    """

    def salt_hashes(
        source: TokenizedTexts, spans: np.ndarray, salts: np.ndarray
    ) -> np.ndarray:
        lengths = np.diff(spans).ravel()
        return source.hashes[concat_ranges(spans[:, 0], lengths)] ^ np.repeat(
            salts, lengths
        )

    # Salt word hashes by their pair's text span, so one lookup covers all pairs and each text span is indexed once.
    salts = mix64(text_spans[:, 0] << 32 | text_spans[:, 1])
    _, unique_idx = np.unique(salts, return_index=True)
    item_hashes = salt_hashes(items, item_spans, salts)
    text_hashes = salt_hashes(words, text_spans[unique_idx], salts[unique_idx])
    pair_ids = offsets_to_segment_ids(lengths_to_offsets(np.diff(item_spans).ravel()))

    def count_shared_ngrams(n: int) -> np.ndarray:
        positions, _ = HashIndex(distinct(ngram_hashes(text_hashes, n))).find(
            ngram_hashes(item_hashes, n)
        )
        return np.bincount(pair_ids[positions], minlength=len(item_spans))

    return (MATCH_SCORE - 1) * count_shared_ngrams(1) + count_shared_ngrams(2) + 1
