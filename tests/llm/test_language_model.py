"""Test the log-bilinear language model and text scoring on synthetic data."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from claimstrata.llm.language_model import fit_language_model, score_texts
from claimstrata.llm.log_bilinear import Architecture, LogBilinear, Trainer
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_text,
    with_clashing_columns,
)

SMALL_ARCHITECTURE = Architecture(classes=6, class_size=8)


def tokens(text):
    return [*re.findall(rb"[^ \t-\r]+", (text or "").encode().lower()), "end"]


def test_probabilities_sum_to_one_for_any_context():
    model = LogBilinear(np.arange(45, 0, -1), SMALL_ARCHITECTURE)
    model.parameters += np.random.default_rng(0).normal(0, 0.5, model.parameters.shape)
    for context in model.contexts(np.array([3, 44, 0, 17]), np.array([4])):
        log_probs = model.log_probabilities(np.tile(context, (45, 1)), np.arange(45))
        assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_noise_contrastive_estimation_learns_true_distribution():
    rng = np.random.default_rng(0)
    # Each symbol is followed by one of the next two, so no model can do better than one bit per token.
    symbols = np.cumsum(rng.integers(1, 3, 400_000)) % 20
    model = LogBilinear(np.bincount(symbols), SMALL_ARCHITECTURE)
    contexts = model.contexts(symbols, np.array([len(symbols)]))
    trainer = Trainer(model, 0.2, rng)
    for _ in range(4):
        trainer.learn(contexts, symbols)
    model.parameters = trainer.parameters
    assert (
        0.99 < -model.log_probabilities(contexts, symbols).mean() / math.log(2) < 1.04
    )


def test_unseen_text_scores_above_unigram_baseline_and_shuffled_text(spark):
    rng = random.Random(0)

    def make_cyclic_sequence(length):
        start = rng.randrange(30)
        return [f"w{i % 30}" for i in range(start, start + length)]

    model = fit_language_model(
        make_documents_df(
            spark, [(n, " ".join(make_cyclic_sequence(2000))) for n in range(150)]
        ),
        SMALL_ARCHITECTURE,
    )
    ordered_words = make_cyclic_sequence(200)
    test_docs = make_documents_df(
        spark,
        [(1, " ".join(ordered_words)), (2, " ".join(rng.sample(ordered_words, 200)))],
    )
    scores = collect_by_id(score_texts(test_docs, model))
    assert scores[1].base_score == pytest.approx(scores[2].base_score)
    assert scores[2].score < scores[1].base_score < 3 * scores[1].score < 0


def test_token_counts_are_exact_for_edge_case_long_and_duplicate_rows(spark):
    rng = random.Random(1)
    rare_word = "Y" * 40
    train_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, random_text(rng, 400_000)),
        *[(3, f" Ka\x0bÉ {rare_word}\x1c {rare_word}\n")] * 2,
    ]
    eval_rows = [*train_rows, (3, f"unknown KA é {rare_word.lower()} {rare_word}z")]
    counts = Counter(token for _, text in train_rows for token in tokens(text))
    smoothed_total = counts.total() + len(counts) + 1
    expected = []
    for doc_id, text in eval_rows:
        token_counts = [counts[token] for token in tokens(text)]
        base_score = math.fsum(
            math.log10((count + 1) / smoothed_total) for count in token_counts
        )
        expected.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), base_score, True)
        )

    model = fit_language_model(
        with_clashing_columns(make_documents_df(spark, train_rows)),
        SMALL_ARCHITECTURE,
        slices=1,
    )
    scores = score_texts(
        with_clashing_columns(make_documents_df(spark, eval_rows)), model
    )
    assert model.train_tokens == counts.total()
    assert (
        model.symbol_counts.sum()
        == counts.total() + len(counts) + model.lexicon.buckets
    )
    assert_same_rows(
        scores.selectExpr(*scores.columns[:4], "score between -20 * n_tokens and 0"),
        expected,
    )


def test_empty_tables(spark):
    empty_df = make_documents_df(spark, [])
    model = fit_language_model(empty_df, SMALL_ARCHITECTURE)
    assert score_texts(empty_df, model).count() == 0
    row = score_texts(make_documents_df(spark, [(1, "ka")]), model).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        2,
        0,
        0,
    ) and row.perplexity == pytest.approx(8)
