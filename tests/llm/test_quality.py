"""Tests for text statistics, robust estimates and quality filtering. Texts are synthetic, some deliberately low quality."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from claimstrata.llm.outliers import fit_robust_estimates, squared_distance
from claimstrata.llm.quality import STATISTICS, evaluate_quality, text_statistics
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    get_executed_plan,
    random_text,
    with_clashing_columns,
)
from tests.measuring import LARGE_SCALE_CONF


def compute_expected_stats(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = list(zip(*(words[offset:] for offset in range(8))))
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols, n_uppercase = len(re.findall("[#*$%&|<>]", text)), sum(
        map(str.isupper, text)
    )
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
        n_uppercase,
    )


def test_statistics_match_reference_for_edge_case_repetitive_and_long_texts(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "É\U0001f600\t", "a\n", "\n", "\r\n", "<#> "]
    long_text = random_text(rng, 100_000)
    texts = [*EDGE_CASE_TEXTS, "a " * 8, "a " * 9, f"{long_text} {long_text[:5000]}"]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(200)]
    stats_df = text_statistics(
        with_clashing_columns(make_documents_df(spark, enumerate(texts)))
    )
    expected = [
        (doc_id, *compute_expected_stats(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(stats_df.select("doc_id", *STATISTICS), expected)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(stats_df))


def test_estimates_are_robust_to_20_percent_multivariate_outliers(spark, configure):
    configure(LARGE_SCALE_CONF | {"spark.sql.shuffle.partitions": "3"})
    rng = np.random.default_rng(0)
    mean = np.array([1, -2, 5])
    covariance = np.array([[1, 0.95, 0], [0.95, 1, 0], [0, 0, 4]])
    inliers = rng.multivariate_normal(mean, covariance, 4000)
    outliers = rng.normal(mean + [1.5, -1.5, 0], 0.3, (1000, 3))
    strata = {
        "sound": inliers,
        "mixed": np.vstack([inliers, outliers]),
        "tied": np.ones((50, 3)),
        "few": inliers[:29],
    }
    rows = [
        {"stratum": stratum, "vector": vector}
        for stratum, vectors in strata.items()
        for vector in vectors.tolist()
    ]
    points_df = spark.createDataFrame(pa.Table.from_pylist(rows))
    estimates_df = fit_robust_estimates(points_df, [0.01] * 3)

    estimates = {row.stratum: row for row in estimates_df.collect()}
    assert estimates.keys() == {"sound", "mixed", "tied"} and estimates[
        "tied"
    ].centre == pytest.approx([1, 1, 1])
    assert estimates["mixed"].centre == pytest.approx(mean, abs=0.1)
    assert estimates["sound"].log_det == pytest.approx(
        np.linalg.slogdet(covariance)[1], abs=0.15
    )
    assert estimates["sound"].precision == pytest.approx(
        np.linalg.inv(covariance)[np.triu_indices(3)], rel=0.15, abs=0.1
    )
    outlier_counts_df = (
        points_df.join(estimates_df, "stratum")
        .where(squared_distance(3) > 16)
        .groupBy("stratum")
        .count()
    )
    assert dict(outlier_counts_df.collect()) == pytest.approx(
        {"sound": 5, "mixed": 1000}, abs=10
    )


def test_evaluates_quality_per_source_with_language_fallback(spark):
    rng = random.Random(1)

    def make_table_text(n_words):
        return random_text(rng, n_words).replace(" ", " | ")

    inliers = [
        (random_text(rng, rng.randrange(20, 300)), "north", source)
        for source in ["web"] * 200 + [None] * 40
    ]
    inliers += [(make_table_text(100), "north", "tables") for _ in range(40)] + inliers[
        :1
    ] * 100
    inliers += [
        (random_text(rng, 100), "north", "small"),
        (make_table_text(100), None, "small"),
    ]
    outliers = [
        make_table_text(100),
        random_text(rng, 100).upper(),
        random_text(rng, 400).replace(" ", "", 350),
    ]
    outliers = [
        (text, "north", source)
        for text in outliers
        for source in ("web", None, "small")
    ]
    outliers.append((random_text(rng, 100), "north", "tables"))
    base_failures = [
        (text, "north", "web")
        for text in (
            *EDGE_CASE_TEXTS,
            random_text(rng, 19),
            f"{random_text(rng, 10)} " * 3,
        )
    ]
    docs = with_clashing_columns(
        make_documents_df(
            spark,
            [
                (doc_id, *row)
                for doc_id, row in enumerate(inliers + outliers + base_failures)
            ],
        )
    )

    quality_df = evaluate_quality(docs)
    expected_flags = (
        [(False, True)] * len(inliers)
        + [(False, False)] * len(outliers)
        + [(True, False)] * len(base_failures)
    )
    assert_same_rows(
        quality_df.select("doc_id", "base_failed", "kept"),
        [(doc_id, *flags) for doc_id, flags in enumerate(expected_flags)],
    )
    assert collect_by_id(quality_df)[len(inliers) - 1].distance is None


def test_handles_duplicate_rows_with_null_ids_and_empty_input(spark):
    docs = make_documents_df(
        spark, [(None, random_text(random.Random(2), 30), None, None)] * 40
    )
    assert_same_rows(
        evaluate_quality(docs).select("doc_id", "kept"), [(None, True)] * 40
    )
    assert evaluate_quality(docs.limit(0)).count() == 0
