"""Test language identification on synthetic languages."""

import random
from dataclasses import replace

import numpy as np
import pytest

from claimstrata.llm.language import (
    fit_language_filters,
    identify_languages,
    filter_by_language,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    make_documents_df,
    random_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def filters(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, random_text(rng, 300, lang), lang)
        for doc_id in range(10)
        for lang in SYLLABLES
    ]
    unusable = [(None, None, "north"), (1, "", "silent"), (2, "qqq www", None)]
    return fit_language_filters(make_documents_df(spark, rows + rows[:2] + unusable))


def test_identifies_language_of_unseen_documents_from_text_only(spark, filters):
    rng = random.Random(1)
    labels = rng.choices(list(SYLLABLES), k=200)
    docs = make_documents_df(
        spark,
        [
            (doc_id, random_text(rng, 4, lang).upper(), "wrong")
            for doc_id, lang in enumerate(labels)
        ],
    )
    predictions = collect_by_id(identify_languages(docs, filters))
    assert filters.languages == ("east", "north", "south")
    assert [predictions[doc_id].lang_pred for doc_id in range(200)] == labels
    assert all(
        0.8 < row.score <= 1 and 0 < row.margin <= row.score
        for row in predictions.values()
    )


def test_scores_long_text_without_truncation(filters):
    rng = random.Random(2)
    ((lang, score, _),) = filters.predict(
        [f"{random_text(rng, 80_000)} {random_text(rng, 200_000, 'east')}"]
    )
    assert lang == "east" and 0.6 < score < 0.8


def test_coverage_corrects_for_false_positives(filters):
    noise = (np.random.default_rng(0).random(filters.planes.shape) < 0.8).astype(
        np.uint8
    )
    saturated_filters = replace(
        filters,
        planes=filters.planes | noise,
        false_positive_rates=np.array([0.8**3, 0, 0]),
    )
    unknown_text = "".join(
        map(chr, np.random.default_rng(1).integers(0x4E00, 0x9000, 5000))
    )
    assert saturated_filters.coverage([unknown_text]).max() < 0.03


def test_marks_texts_without_letters_undetermined_and_preserves_all_rows(
    spark, filters
):
    docs = with_clashing_columns(
        make_documents_df(
            spark, [(None, text, None, None) for text in EDGE_CASE_TEXTS * 2]
        )
    )
    predictions = identify_languages(docs, filters).collect()
    assert len(predictions) == 2 * len(EDGE_CASE_TEXTS)
    for row in predictions:
        assert (
            (row.lang_pred == "und") == (row.text in EDGE_CASE_TEXTS[:6])
            and 0 <= row.score < 0.5
            and row.key == "theirs"
        )


def test_handles_ties_and_more_languages_than_fit_in_one_bitmask(spark):
    rows = [
        (doc_id, chr(0x4E00 + doc_id // 2) * 3, f"l{doc_id:03}")
        for doc_id in range(140)
    ]
    docs = make_documents_df(spark, rows)
    predictions = identify_languages(docs, fit_language_filters(docs)).select(
        "doc_id", "lang_pred", "margin"
    )
    assert_same_rows(
        predictions,
        [(doc_id, f"l{doc_id - doc_id % 2:03}", 0.0) for doc_id in range(140)],
    )


def test_filtering_keeps_rows_unchanged(spark, filters):
    rows = [
        (1, "kari stoven"),
        (1, "kari stoven"),
        (2, "дако лижу"),
        (3, "qqq www"),
        (4, None),
    ]
    docs = with_clashing_columns(make_documents_df(spark, rows))
    assert_same_rows(filter_by_language(docs, filters), docs.filter("doc_id < 3"))
    assert_same_rows(
        filter_by_language(docs, filters, ["east"]), docs.filter("doc_id = 2")
    )


@pytest.mark.parametrize("n_texts", [100, 3000])
def test_keeps_large_alphabet_language_regardless_of_corpus_size(spark, n_texts):
    # Synthetic data: ideographs sampled from a Zipf distribution, with Hangul as an unknown script.
    rng = np.random.default_rng(0)
    weights = 1 / np.arange(20, 3020)
    code_points = 0x4E00 + rng.choice(
        len(weights), (n_texts, 500), p=weights / weights.sum()
    )
    rows = [
        (doc_id, "".join(map(chr, text)), "wide")
        for doc_id, text in enumerate(code_points)
    ]
    unknown_text = "".join(map(chr, rng.integers(0xAC00, 0xD000, 500)))
    docs = make_documents_df(
        spark,
        [*rows, (-1, random_text(random.Random(0), 300)), (-2, unknown_text, None)],
    )
    model = fit_language_filters(docs)
    assert_same_rows(
        filter_by_language(docs, model).groupBy("lang").count(),
        [("wide", n_texts), ("north", 1)],
    )
    assert (
        model.predict([rows[0][1]])[0][:2] == ("wide", 1)
        and model.false_positive_rates.max() < 0.04
    )


def test_empty_tables(spark, filters):
    empty_df = make_documents_df(spark, [])
    assert identify_languages(empty_df, filters).count() == 0
    empty_filters = fit_language_filters(empty_df)
    assert (
        identify_languages(make_documents_df(spark, [(1, "kari")]), empty_filters)
        .first()
        .lang_pred
        == "und"
    )
