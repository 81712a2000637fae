"""Tests for near-duplicate clustering on synthetic texts, checked against brute-force pairwise alignment."""

import random
from itertools import combinations

import numpy as np
import pytest

from claimstrata.llm.near_duplicates import (
    drop_near_duplicates,
    cluster_near_duplicates,
)
from claimstrata.llm.order_minhash import OrderMinHash
from claimstrata.sources.scratch import materialize
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    edit_distance,
    apply_random_edits,
    plain_words,
    random_text,
    with_clashing_columns,
)
from tests.measuring import LARGE_SCALE_CONF, measure_shuffle_rows_per_task


def brute_force_clusters(texts):
    shingles = [
        list(zip(*(words[offset:] for offset in range(5))))
        for words in map(plain_words, texts)
    ]
    labels = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        left, right, pair_labels = shingles[i], shingles[j], {labels[i], labels[j]}
        max_length = max(len(left), len(right))
        if (
            len(pair_labels) > 1
            and 5 * len(set(left) - set(right)) <= max_length
            and 5 * edit_distance(left, right) <= max_length
        ):
            labels = [
                min(pair_labels) if label in pair_labels else label for label in labels
            ]
    return labels


@pytest.fixture(scope="module")
def families():
    """Return groups of edited copies, a chain of cumulative edits, texts with a long shared prefix, and exact duplicates."""
    rng, texts = random.Random(0), []
    for size in (2, 3, 10, 70):
        original = random_text(rng, 100)
        texts += [
            apply_random_edits(rng, original, rng.randrange(1, 5)) for _ in range(size)
        ]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 3))
    shared_prefix = random_text(rng, 70)
    texts += [f"{shared_prefix} {random_text(rng, 30)}" for _ in range(40)] + texts[:20]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("block_words", [1 << 19, 400])
def test_clusters_match_brute_force_regardless_of_block_size(
    spark, configure, families, block_words
):
    configure(LARGE_SCALE_CONF | {"spark.sql.shuffle.partitions": "3"})
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, enumerate(families)), block_words=block_words
    )
    labels = brute_force_clusters(families)
    assert 50 < len(set(labels)) < 120
    expected = [
        (doc_id, label, labels.count(label), doc_id == label)
        for doc_id, label in enumerate(labels)
    ]
    assert_same_rows(clusters_df.drop("text_hash"), expected)


def test_sketches_are_sensitive_to_order_and_frequency():
    minhash = OrderMinHash(sketches=63)
    sequence = np.arange(2000, dtype=np.uint32)

    def estimate_similarity(other):
        return np.mean(minhash.sketch(sequence) == minhash.sketch(other))

    assert estimate_similarity(np.delete(sequence, 1000)) > 0.9
    assert estimate_similarity(sequence.reshape(4, -1)[::-1].ravel()) < 0.3
    assert estimate_similarity(np.tile(sequence, 3)) < 0.3


def test_handles_edge_case_short_long_and_reordered_texts(spark):
    rng = random.Random(1)
    long_text = random_text(rng, 120_000)
    first = random_text(rng, 200)
    second = random_text(rng, 200)
    texts = [
        *EDGE_CASE_TEXTS,
        "?!",
        "Ka, ri!",
        "ka ri",
        "ri ka",
        long_text,
        apply_random_edits(rng, long_text, 300),
    ]
    texts += [f"{first} {second}", f"{second} {first}"]
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, enumerate(texts))
    ).select("doc_id", "class_id")
    assert_same_rows(
        clusters_df,
        enumerate([0, 0, 2, 3, 4, 5, 6, 7, 8, 3, 10, 10, 12, 13, 13, 15, 16]),
    )


@pytest.mark.parametrize("block_words", [1 << 19, 3000])
def test_shared_boilerplate_does_not_cluster_distinct_texts(spark, block_words):
    rng = random.Random(2)
    originals = [random_text(rng, 60) for _ in range(20)]
    texts = [
        text + " read more" * 400
        for text in (
            *originals,
            *(apply_random_edits(rng, text, 1) for text in originals),
        )
    ]
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, enumerate(texts)), block_words=block_words
    )
    assert_same_rows(
        clusters_df.select("doc_id", "class_id"),
        [(doc_id, doc_id % 20) for doc_id in range(40)],
    )


def test_boilerplate_does_not_push_partial_overlap_above_threshold(spark):
    rng = random.Random(3)
    shared_passage = random_text(rng, 60)
    texts = [
        f"{random_text(rng, 30)} {shared_passage}" + " read more" * 400
        for _ in range(20)
    ]
    clusters_df = cluster_near_duplicates(make_documents_df(spark, enumerate(texts)))
    assert_same_rows(
        clusters_df.select("doc_id", "class_id"),
        [(doc_id, doc_id) for doc_id in range(20)],
    )


def test_unique_documents_are_retained_without_a_shuffle(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.claimstrata.filter.minTableBytes": "0",
        }
    )
    rng = random.Random(4)
    unique_rows = [(doc_id or None, random_text(rng, 400)) for doc_id in range(1000)]
    duplicate_rows = [
        (1000 + doc_id, apply_random_edits(rng, text, doc_id % 2))
        for doc_id, text in unique_rows[10:20]
    ]
    deduplicated_df = drop_near_duplicates(
        materialize(
            with_clashing_columns(
                make_documents_df(spark, unique_rows + unique_rows[:3] + duplicate_rows)
            ),
            "docs",
        )
    )
    assert (
        sum(map(sum, measure_shuffle_rows_per_task(spark, lambda: deduplicated_df)))
        < 100
    )
    assert_same_rows(
        deduplicated_df, with_clashing_columns(make_documents_df(spark, unique_rows))
    )


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    unique_rows = [(1, "ka"), (1, "ri"), (None, "sto"), (-5, "ven")]
    docs = with_clashing_columns(
        make_documents_df(
            spark, [*unique_rows, *unique_rows, (None, "ka"), (2, "ri"), (1, "ven")]
        )
    )
    assert_same_rows(
        drop_near_duplicates(docs),
        with_clashing_columns(make_documents_df(spark, unique_rows)),
    )
    assert cluster_near_duplicates(docs.limit(0)).count() == 0


def test_large_cluster_is_verified_across_tasks_even_if_it_fits_in_one(
    spark, configure
):
    configure(LARGE_SCALE_CONF)
    original = random_text(random.Random(5), 120)
    cluster_sizes = []
    docs = make_documents_df(
        spark, ((doc_id, f"{original} {doc_id}") for doc_id in range(4000))
    )
    stages = measure_shuffle_rows_per_task(
        spark,
        lambda: cluster_sizes.append(cluster_near_duplicates(docs).first().class_size),
    )
    assert cluster_sizes == [4000] and all(
        max(task_rows) < 0.6 * sum(task_rows)
        for task_rows in stages
        if sum(task_rows) >= 4000
    )
