"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share their size and hash functions and are stored
slot by slot, one bit per language, so three reads and two ANDs give all the languages that contain an n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimstrata.llm.arrays import ngram_hashes, offsets_to_segment_ids
from claimstrata.llm.documents import repartition_if_small, with_struct_fields
from claimstrata.llm.tasks import (
    BATCH_BYTES,
    Batches,
    chunks,
    map_batches,
    map_texts,
    broadcast_with_code,
)
from claimstrata.llm.words import to_code_points, fold
from claimstrata.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 256
_MIN_SLOT_BITS = 20
# Filters are sized for the language with the most distinct n-grams, keeping the false positive rate to about 3%.
_SLOTS_PER_NGRAM = 8
# An n-gram that is this many times more frequent in another language is treated as quoted text and excluded.
_QUOTATION_RATIO = 50
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class LanguageFilters:
    """Fitted per-language Bloom filters. Bit `n % 8` of `planes[n // 8]` holds the filter for language `n`."""

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    def coverage(self, texts: Sequence[str | None]) -> np.ndarray:
        """Estimate the fraction of each text's n-grams found in each language, corrected for false positives."""
        hits = np.zeros((len(texts), len(self.planes), 8))
        totals = np.zeros(len(texts))
        n_slots = self.planes.shape[1]
        for text_indices, hashes in _grams(texts, self.orders):
            slots = [
                (hashes >> shift & n_slots - 1).view(np.int64)
                for shift in _slot_shifts(n_slots)
            ]
            totals += np.diff(np.searchsorted(text_indices, np.arange(len(texts) + 1)))
            for plane_idx, plane in enumerate(self.planes):
                masks = np.bitwise_and.reduce([plane.take(slot) for slot in slots])
                # Build a histogram of the masks, then expand it by bit to count hits for eight languages at once.
                mask_counts = np.bincount(
                    text_indices << 8 | masks, minlength=len(texts) << 8
                ).reshape(-1, 256)
                hits[:, plane_idx] += mask_counts @ _BITS_OF_BYTE
        hit_rates = (
            hits.reshape(len(texts), -1)[:, : len(self.languages)]
            / np.maximum(totals, 1)[:, None]
        )
        fp_rates = self.false_positive_rates
        return np.clip((hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9), 0, 1)

    def predict(self, texts: Sequence[str | None]) -> list[tuple[str, float, float]]:
        """Return each text's highest-coverage language, its coverage and its margin over the runner-up."""
        undetermined = (UNDETERMINED, 0.0, 0.0)
        if not self.languages:
            return [undetermined] * len(texts)
        coverage = self.coverage(texts)
        runner_up, best = np.sort(np.pad(coverage, ((0, 0), (1, 0))), axis=1)[:, -2:].T
        return [
            (
                (self.languages[lang_idx], score, margin)
                if any(map(str.isalpha, text or ""))
                else undetermined
            )
            for text, lang_idx, score, margin in zip(
                texts, coverage.argmax(axis=1), best, best - runner_up
            )
        ]


def fit_language_filters(
    docs: DataFrame, orders: Sequence[int] = (2, 4)
) -> LanguageFilters:
    """Count n-grams by `lang` across all documents and build a Bloom filter for each language.

    Rare n-grams are not pruned, since most n-grams in a large alphabet are rare; the filters are sized to hold them.
    Texts are normalized to lowercase letters with one separator between words. Rows with a null `lang` or no letters
    are ignored, duplicate rows are counted each time, and empty input produces a model with no languages.
    """

    def count_ngrams(batches: Batches) -> Iterator[list]:
        for batch in chunks(batches, BATCH_BYTES):
            languages = batch["lang"].dictionary_encode()
            for lang_idx, language in enumerate(languages.dictionary):
                for chunk in chunks(
                    [batch.filter(languages.indices.to_numpy() == lang_idx)]
                ):
                    for _, hashes in _grams(chunk["text"].to_pylist(), orders):
                        ngrams, counts = np.unique(hashes, return_counts=True)
                        yield [
                            pa.repeat(language, len(ngrams)),
                            ngrams.view(np.int64),
                            counts,
                        ]

    labelled = (
        repartition_if_small(docs)
        .filter(F.isnotnull("lang"))
        .select(F.col("lang").cast("string"), "text")
    )
    partial_counts = map_batches(
        labelled, count_ngrams, "lang string, gram long, times long"
    )
    with scratch_scope():
        counts = materialize(
            partial_counts.groupBy("lang", "gram").agg(F.sum("times").alias("times")),
            "language-grams",
        )
        lang_stats = (
            counts.groupBy("lang")
            .agg(F.sum("times"), F.count("*"))
            .orderBy("lang")
            .take(MAX_LANGUAGES + 1)
        )
        if len(lang_stats) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        totals = {language: total for language, total, _ in lang_stats}
        required_slots = _SLOTS_PER_NGRAM * max(
            (n_distinct for _, _, n_distinct in lang_stats), default=1
        )
        n_slots = 1 << max(_MIN_SLOT_BITS, (required_slots - 1).bit_length())
        planes = (
            _build_bit_planes(counts, totals, n_slots)
            if totals
            else np.zeros((0, n_slots), np.uint8)
        )
    fill_ratios = np.array(
        [
            np.mean(planes[lang_idx // 8] >> lang_idx % 8 & 1)
            for lang_idx in range(len(totals))
        ]
    )
    return LanguageFilters(
        tuple(totals), tuple(orders), planes, fill_ratios ** len(_slot_shifts(n_slots))
    )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add `lang_pred`, its `score` from 0 to 1, and its `margin` over the runner-up, based only on the full text.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model has no languages.
    Ties go to the first language by name. All rows are kept, and existing columns with these names are replaced.
    """
    return with_struct_fields(
        repartition_if_small(docs), _predict_language(docs, filters)
    )


def filter_by_language(
    docs: DataFrame,
    filters: LanguageFilters,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows whose predicted language is in `languages` and scores at least `min_score`.

    By default, any language other than `und` is accepted. Rows are returned unchanged.
    """
    accepted = (
        [lang for lang in filters.languages if lang != UNDETERMINED]
        if languages is None
        else languages
    )
    prediction = _predict_language(docs, filters)
    return repartition_if_small(docs).filter(
        prediction["lang_pred"].isin(list(accepted))
        & (prediction["score"] >= min_score)
    )


def _predict_language(docs: DataFrame, filters: LanguageFilters) -> Column:
    filters_bc = broadcast_with_code(docs.sparkSession, filters)
    return map_texts(
        docs,
        lambda texts: filters_bc.value.predict(texts),
        "lang_pred string, score double, margin double",
    )


def _grams(
    texts: Sequence[str | None], orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and hashes of all character n-grams, one n-gram order at a time."""
    code_points, offsets = to_code_points(texts)
    code_points = fold(code_points, "LM")
    keep_mask = code_points != 0
    keep_mask[1:] |= code_points[:-1] != 0
    keep_mask[offsets[:-1]] = True
    code_points = code_points[keep_mask]
    text_indices = offsets_to_segment_ids(offsets)[keep_mask]
    for order in orders:
        hashes = ngram_hashes(code_points, order)
        within_text = text_indices[: len(hashes)] == text_indices[order - 1 :]
        yield text_indices[: len(hashes)][within_text], hashes[within_text]


def _slot_shifts(n_slots: int) -> tuple[int, int, int]:
    """Return the shifts that extract three slot indices from a hash, spaced as widely as the filter size allows."""
    spare_bits = 64 - (n_slots - 1).bit_length()
    return 0, spare_bits // 2, spare_bits


def _build_bit_planes(
    counts: DataFrame, totals: dict[str, int], n_slots: int
) -> np.ndarray:
    lang_idx = F.array_position(F.lit(list(totals)), F.col("lang")).cast("int") - 1
    relative_frequency = (
        F.col("times") / F.lit([float(total) for total in totals.values()])[lang_idx]
    )
    native_ngrams = (
        counts.select(
            "gram", lang_idx.alias("number"), relative_frequency.alias("share")
        )
        .withColumn("greatest", F.max("share").over(Window.partitionBy("gram")))
        .filter(F.col("share") * _QUOTATION_RATIO >= F.col("greatest"))
    )
    slots = F.array(
        *(
            F.shiftrightunsigned("gram", shift).bitwiseAND(n_slots - 1)
            for shift in _slot_shifts(n_slots)
        )
    )
    # Pack eight slots of a plane into each 64-bit word, so the collected rows are at most twice the filters' size.
    packed_slots = (
        native_ngrams.select(F.explode(slots).alias("slot"), "number")
        .groupBy(F.expr(f"(number div 8 * {n_slots}L + slot) div 8"))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot % 8) * 8 + number % 8))"))
    )
    buffer = np.zeros(-(-len(totals) // 8) * n_slots // 8, "<i8")
    for batch in packed_slots.toArrow().to_batches():
        buffer[batch[0].to_numpy()] = batch[1].to_numpy()
    return buffer.view(np.uint8).reshape(-1, n_slots)
