"""Softmax classifier that predicts the probability of each labelled domain for a text.

The features are letter and character-category frequencies, text length, type-token ratio, and binary indicators for
the most discriminative words.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimstrata.llm.arrays import HashIndex, distinct
from claimstrata.llm.documents import repartition_if_small
from claimstrata.llm.tasks import map_texts
from claimstrata.llm.words import to_code_points, split_words
from claimstrata.sources.scratch import materialize, scratch_scope

MAX_DOMAINS = 64
# Unicode category prefixes: uppercase, numbers, punctuation, symbols, separators and controls (e.g. line breaks).
_CHARACTER_CATEGORIES = ("Lu", "N", "P", "S", "Z", "Cc")
# All other characters are binned by code point modulo this value.
_LETTER_BINS = 32
_CHARACTER_BINS = _LETTER_BINS + len(_CHARACTER_CATEGORIES)
_SHAPE_FEATURES = _CHARACTER_BINS + 2
_MIN_FEATURE_SCALE = 0.01
# Precision of the Gaussian prior on the weights (L2 regularization), and Adam's step count and learning rate.
_PRIOR_PRECISION = 0.3
_STEPS, _STEP_SIZE = 300, 0.1


@dataclass(frozen=True)
class DomainClassifier:
    """A fitted softmax classifier. `weights` has one column per entry in `domains`."""

    domains: tuple[str, ...]
    telling_words: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray

    def predict(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's word count and its posterior probability for each domain."""
        n_words, features = _extract_features(texts, self.telling_words)
        return n_words, _softmax(features @ self.weights + self.intercepts)


def fit_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    vocab_size: int = 256,
) -> DomainClassifier:
    """Fit the classifier on the documents labelled in `labels` (`doc_id`, `domain`).

    Training uses the full text for at most `max_examples` labels, sampled by a hash of `doc_id`. Labels are
    deduplicated, and those with nulls or no matching document are ignored. A document with two labels is an example
    of both. If several texts share an id, the lexicographically largest is used. With no examples, the model has no
    domains.
    """
    with scratch_scope():
        examples = repartition_if_small(
            materialize(
                _sample_training_examples(docs, labels, max_examples), "examples"
            )
        )
        domain_counts = dict(
            examples.groupBy("domain").count().orderBy("domain").take(MAX_DOMAINS + 1)
        )
        if len(domain_counts) > MAX_DOMAINS:
            raise ValueError(f"the labels name more than {MAX_DOMAINS} domains")
        if not domain_counts:
            return DomainClassifier(
                (), np.empty(0, np.uint64), np.zeros((_SHAPE_FEATURES, 0)), np.zeros(0)
            )
        vocab = _select_words_by_chi_squared(examples, domain_counts, vocab_size)
        features_col = map_texts(
            examples,
            lambda texts: list(_extract_features(texts, vocab)[1]),
            "array<float>",
        )
        table = examples.select(
            "doc_id", "domain", features_col.alias("features")
        ).toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("domain", "ascending")])
    features = (
        table["features"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    targets = table["domain"].to_numpy()[:, None] == np.array(
        list(domain_counts), object
    )
    return DomainClassifier(
        tuple(domain_counts), vocab, *_fit_softmax(features, targets)
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    valid_labels = (
        labels.select("doc_id", F.col("domain").cast("string")).dropna().distinct()
    )
    valid_labels = valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = valid_labels.orderBy(
        F.xxhash64("doc_id"), "doc_id", "domain"
    ).limit(limit)
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    return texts.groupBy("doc_id", "domain").agg(F.max("text").alias("text"))


def _select_words_by_chi_squared(
    examples: DataFrame, domain_counts: dict[str, int], top_k: int
) -> np.ndarray:
    """Return the hashes of the `top_k` words whose presence depends most on the domain, by Pearson's chi-squared."""

    def hash_distinct_words(texts: list[str | None]) -> list[np.ndarray]:
        words = split_words(texts)
        return [distinct(words.of(i)).view(np.int64) for i in range(len(texts))]

    total = sum(domain_counts.values())
    prior = F.create_map(
        *(
            F.lit(value)
            for domain, count in domain_counts.items()
            for value in (domain, count / total)
        )
    )
    doc_words = examples.select(
        "domain",
        F.explode(map_texts(examples, hash_distinct_words, "array<long>")).alias(
            "word"
        ),
    )
    chi_squared = F.sum(F.col("count") ** 2 / prior[F.col("domain")]) / F.sum(
        "count"
    ) - F.sum("count")
    scores = (
        doc_words.groupBy("word", "domain")
        .count()
        .groupBy("word")
        .agg(F.round(chi_squared, 6).alias("score"))
    )
    return np.array(
        [row.word for row in scores.orderBy(F.desc("score"), "word").take(top_k)],
        np.int64,
    ).view(np.uint64)


def _extract_features(
    texts: Sequence[str | None], vocab: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    n_words = np.diff(words.bounds)
    n_distinct = np.array([len(distinct(words.of(i))) for i in range(len(texts))])
    shape_features = np.column_stack(
        [
            np.sqrt(_character_frequencies(texts)),
            np.log1p(n_words),
            (n_distinct + 1) / (n_words + 1),
        ]
    )
    word_features = np.zeros((len(texts), len(vocab)))
    positions, vocab_indices = HashIndex(vocab).find(words.hashes)
    word_features[words.text_at(positions), vocab_indices] = 1
    return n_words, np.hstack([shape_features, word_features], dtype=np.float32)


def _character_frequencies(texts: Sequence[str | None]) -> np.ndarray:
    code_points, offsets = to_code_points(texts)
    alphabet = [*range(128), *np.unique(code_points[code_points > 127]).tolist()]
    categories = np.array(
        [unicodedata.category(chr(code_point)) for code_point in alphabet]
    )
    bins = (np.arange(alphabet[-1] + 1) % _LETTER_BINS).astype(np.uint8)
    for bin_id, prefix in enumerate(_CHARACTER_CATEGORIES, _LETTER_BINS):
        bins[np.compress(np.strings.startswith(categories, prefix), alphabet)] = bin_id
    binned = np.split(bins.take(code_points), offsets[1:-1])
    return np.array(
        [
            np.bincount(text_bins, minlength=_CHARACTER_BINS) / len(text_bins)
            for text_bins in binned
        ]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit_softmax(
    features: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit softmax regression with Adam and return the MAP weights and intercepts on the original feature scale."""
    mean = features.mean(axis=0)
    scale = np.ones(features.shape[1], np.float32)
    scale[:_SHAPE_FEATURES] = np.maximum(
        features[:, :_SHAPE_FEATURES].std(axis=0), _MIN_FEATURE_SCALE
    )
    inputs = np.pad((features - mean) / scale, ((0, 0), (0, 1)), constant_values=1)
    weights, first_moment, second_moment = np.zeros(
        (3, inputs.shape[1], targets.shape[1]), np.float32
    )
    for step in range(1, _STEPS + 1):
        gradient = (
            inputs.T @ (_softmax(inputs @ weights) - targets)
            + _PRIOR_PRECISION * weights
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
        )
        weights -= _STEP_SIZE * min(1, 3 * (1 - step / _STEPS)) * direction
    unscaled_weights = weights[:-1].astype(float) / scale[:, None]
    return unscaled_weights, weights[-1] - mean @ unscaled_weights
