"""Tests for repeated-passage removal on synthetic texts, checked against a brute-force sliding-window reference."""

import random
import re

import pytest

from claimstrata.llm.repeats import remove_repeats
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    random_text,
    with_clashing_columns,
)
from tests.measuring import LARGE_SCALE_CONF, measure_shuffle_rows_per_task


def remove_repeats_reference(texts, window):
    seen = set()
    for text_bytes in ((text or "").encode() for text in texts):
        removal_mask = bytearray(len(text_bytes))
        for start in range(len(text_bytes) - window + 1):
            if text_bytes[start : start + window] in seen:
                removal_mask[start : start + window] = b"x" * window
            seen.add(text_bytes[start : start + window])
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        yield len(text_bytes), spans, bytes(
            byte for byte, is_removed in zip(text_bytes, removal_mask) if not is_removed
        )


def assert_matches_reference(spark, texts, window, **options):
    rows = remove_repeats(
        make_documents_df(spark, enumerate(texts)), window, **options
    ).collect()
    assert [tuple(row)[1:] for row in sorted(rows)] == list(
        remove_repeats_reference(texts, window)
    )


@pytest.mark.parametrize("group_bytes", [1 << 20, 6000])
def test_removes_repeats_from_duplicates_shared_lines_and_periodic_text(
    spark, configure, group_bytes
):
    configure(LARGE_SCALE_CONF | {"spark.sql.shuffle.partitions": "3"})
    rng = random.Random(0)
    original = random_text(rng, 80, "east")
    shared_line = random_text(rng, 14)
    texts = [apply_random_edits(rng, original, rng.randrange(3)) for _ in range(150)]
    texts += [
        f"{random_text(rng, 9)} {shared_line} {random_text(rng, 9)}" for _ in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "ab" * 50,
        "ab" * 51,
        "q" * 101,
        "word " * 30,
        "损" * 34,
        original[:30],
        original[30:],
    ]
    rng.shuffle(texts)
    assert_matches_reference(spark, texts, 100, group_bytes=group_bytes)


@pytest.mark.parametrize("window", [1, 12])
def test_handles_short_windows_over_two_letter_alphabet(spark, window):
    rng = random.Random(window)
    assert_matches_reference(
        spark,
        ["".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(80)],
        window,
    )


def test_removes_repeats_within_a_long_document(spark):
    text = random_text(random.Random(1), 90_000)
    assert_matches_reference(
        spark,
        [f"{text}|{text[2500:9000]}|{text[:99]}|{text[-100:]}", text[300_000:300_100]],
        100,
    )


def test_handles_null_and_duplicate_ids_column_collisions_and_empty_input(spark):
    rows = [
        (2, "abcd"),
        (2, "abcd"),
        (None, "abcd-"),
        (-1, "wxyz"),
        (3, "=wxyz"),
        (7, "1klmn"),
        (7, "klmn2"),
    ]
    docs = with_clashing_columns(make_documents_df(spark, rows))
    result_df = remove_repeats(docs, 4).selectExpr("doc_id", "length(kept)")
    assert_same_rows(
        result_df, [(2, 4), (2, 4), (None, 1), (-1, 4), (3, 1), (7, 5), (7, 1)]
    )
    assert remove_repeats(docs.limit(0)).count() == 0


def test_shared_line_is_sorted_across_tasks_even_if_it_fits_in_one(spark, configure):
    configure(LARGE_SCALE_CONF)
    texts = [random_text(random.Random(2), 40)[:150]] * 4000
    stages = measure_shuffle_rows_per_task(
        spark, lambda: assert_matches_reference(spark, texts, 100)
    )
    assert all(
        max(task_rows) < 0.6 * sum(task_rows)
        for task_rows in stages
        if sum(task_rows) >= len(texts)
    )
