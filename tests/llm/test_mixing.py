"""Tests for domain classification and mixture sampling on synthetic documents."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimstrata.llm.domains import fit_domain_classifier
from claimstrata.llm.mixing import (
    MixtureTargets,
    sample_mixture,
    fit_mixture,
    with_sampling_rates,
)
from claimstrata.sources.scratch import materialize
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_clashing_columns,
)
from tests.measuring import LARGE_SCALE_CONF


@pytest.fixture(scope="module")
def docs(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(1500):
        (domain,) = rng.choices(["north", "south", "east"], [6, 3, 1])
        source = rng.choice(["hot"] * 4 + ["a", None])
        rows.append(
            (doc_id, random_text(rng, rng.randrange(1, 30), domain), domain, source)
        )
    return materialize(make_documents_df(spark, rows), "docs")


@pytest.fixture(scope="module")
def classifier(spark, docs):
    labels_df = docs.where("doc_id < 700").selectExpr("doc_id", "lang as domain")
    invalid_labels_df = spark.sql("values (null, 'north'), (1, null), (-1, 'absent')")
    return fit_domain_classifier(
        docs, labels_df.union(labels_df).union(invalid_labels_df), max_examples=500
    )


def test_predicts_domain_posteriors_for_unlabeled_documents(docs, classifier):
    held_out_rows = docs.where("doc_id >= 700").collect()
    _, posteriors = classifier.predict([row.text for row in held_out_rows])
    assert classifier.domains == ("east", "north", "south") and np.allclose(
        posteriors.sum(axis=1), 1
    )
    assert (
        np.mean(
            [
                classifier.domains[domain_index] == row.lang
                for domain_index, row in zip(posteriors.argmax(1), held_out_rows)
            ]
        )
        > 0.95
    )


def test_expected_token_counts_meet_targets_within_rate_bounds(docs, classifier):
    # Derive the targets from known rates near both bounds, so they are only just feasible.
    docs_pdf = docs.toPandas()
    n_tokens, posteriors = classifier.predict(docs_pdf.text.tolist())
    target_tokens = n_tokens * docs_pdf.lang.map(
        {"east": 3, "south": 1.5, "north": 0}
    ).mask(docs_pdf.source == "a", 0.6)
    source_targets = {
        source: target_tokens[
            [source == doc_source for doc_source in docs_pdf.source]
        ].sum()
        for source in ("a", "hot", None)
    }
    domain_targets = dict(zip(classifier.domains, target_tokens @ posteriors))
    targets = MixtureTargets(
        domain_targets | {"absent": 500},
        source_targets,
        size=target_tokens.sum() / n_tokens.sum(),
        max_rate=3,
    )

    rates_pdf = with_sampling_rates(
        docs, fit_mixture(docs, classifier, targets)
    ).toPandas()
    weighted_tokens = rates_pdf.rate * rates_pdf.n_tokens
    tolerance = 5e-4 * target_tokens.sum()
    assert (rates_pdf.rate.min(), rates_pdf.rate.max() <= 3) == (0, True)
    assert weighted_tokens @ np.stack(rates_pdf.posteriors) == pytest.approx(
        list(domain_targets.values()), abs=tolerance
    )
    assert list(
        weighted_tokens.groupby(rates_pdf.source, dropna=False).sum()
    ) == pytest.approx(list(source_targets.values()), abs=tolerance)
    assert (abs(rates_pdf.copies - rates_pdf.rate) < 1).all()
    assert rates_pdf.copies @ rates_pdf.n_tokens == pytest.approx(
        rates_pdf.rate @ rates_pdf.n_tokens, rel=0.04
    )


def test_sources_use_temperature_sampling_by_default(docs, classifier):
    mixture = fit_mixture(docs, classifier, MixtureTargets({}))
    ratios_df = (
        with_sampling_rates(docs, mixture)
        .groupBy("source")
        .agg(F.expr("sum(rate * n_tokens) / sqrt(sum(n_tokens))"))
    )
    first_ratio, *other_ratios = (ratio for _, ratio in ratios_df.collect())
    assert other_ratios == pytest.approx([first_ratio] * 2, rel=0.01)


@pytest.mark.parametrize(
    "sizes", [[1000] + [10] * 200, [4, 16] * 2000], ids=["one hot", "all small"]
)
def test_each_source_meets_its_target_regardless_of_size(spark, classifier, sizes):
    rng = random.Random(2)
    rows = [
        (doc_id, random_text(rng, size), None, f"s{doc_id}")
        for doc_id, size in enumerate(sizes)
    ]
    docs = materialize(make_documents_df(spark, rows), "docs")
    rates_pdf = with_sampling_rates(
        docs, fit_mixture(docs, classifier, MixtureTargets({}))
    ).toPandas()
    target_tokens = sum(sizes) * np.sqrt(rates_pdf.n_tokens) / np.sqrt(sizes).sum()
    assert len(rates_pdf) == len(sizes)
    np.testing.assert_allclose(
        rates_pdf.rate * rates_pdf.n_tokens, target_tokens, rtol=1e-3
    )


def test_assigns_rates_to_known_and_unseen_sources_without_broadcast(
    spark, classifier, configure
):
    configure(LARGE_SCALE_CONF)
    sources = ["hot"] * 64 + [None] * 16 + ["a"] * 4 + ["unseen"]
    docs = make_documents_df(
        spark,
        [(doc_id, "ka ri", None, source) for doc_id, source in enumerate(sources)],
    )
    rates_df = with_sampling_rates(
        docs, fit_mixture(docs.where("doc_id < 84"), classifier, MixtureTargets({}))
    ).orderBy("doc_id")
    assert [row.rate for row in rates_df.collect()] == pytest.approx(
        [0.75] * 64 + [1.5] * 16 + [3] * 4 + [1]
    )


def test_infeasible_target_logs_warning_and_caps_rates(docs, classifier, caplog):
    mixture = fit_mixture(
        docs, classifier, MixtureTargets({"east": 1}, max_rate=2), max_steps=4
    )
    assert "misses a target" in caplog.text
    assert (
        with_sampling_rates(docs, mixture)
        .where("lang = 'east'")
        .agg(F.median("rate"))
        .first()[0]
        == 2
    )


def test_samples_edge_case_long_and_duplicate_rows_unchanged(spark, classifier):
    rows = [
        *((None, text, None, None) for text in EDGE_CASE_TEXTS * 2),
        (1, random_text(random.Random(1), 150_000)),
    ]
    edge_case_df = with_clashing_columns(make_documents_df(spark, rows))
    doubled_mixture = fit_mixture(
        edge_case_df, classifier, MixtureTargets({}, source_exponent=1, size=2)
    )
    with_words_df = edge_case_df.where(F.col("text").rlike(r"[\p{L}\d]"))
    assert_same_rows(
        sample_mixture(edge_case_df, doubled_mixture),
        with_words_df.union(with_words_df),
    )
    assert {
        row.rate
        for row in with_sampling_rates(edge_case_df, doubled_mixture)
        .select("rate")
        .collect()
    } == {0, 2}


def test_mixes_by_source_only_without_labels_and_handles_empty_input(docs):
    untrained_classifier = fit_domain_classifier(
        docs, docs.limit(0).selectExpr("doc_id", "lang as domain")
    )
    targets = MixtureTargets({"east": 1}, {"a": 1}, size=0.1)
    assert_same_rows(
        sample_mixture(docs, fit_mixture(docs, untrained_classifier, targets))
        .select("source")
        .distinct(),
        [("a",)],
    )
    assert (
        sample_mixture(
            docs.limit(0), fit_mixture(docs.limit(0), untrained_classifier, targets)
        ).count()
        == 0
    )
