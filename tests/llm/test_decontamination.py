"""Test contamination detection on synthetic benchmark items and documents."""

import random
import tracemalloc

import pytest

from claimstrata.llm.alignment import smith_waterman
from claimstrata.llm.decontamination import (
    LeakRules,
    _Aligner,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from claimstrata.llm.words import split_words
from claimstrata.sources.scratch import materialize
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    random_text,
    with_clashing_columns,
)
from tests.measuring import LARGE_SCALE_CONF, measure_shuffle_rows_per_task

BENCHMARK_ITEMS = [
    random_text(random.Random(size), size) for size in (15, 25, 40, 60, 300)
]


@pytest.fixture
def items(spark):
    unusable = [(5, None), (6, ""), (7, "ka ri sto")]
    return make_documents_df(
        spark, [*enumerate(BENCHMARK_ITEMS), (0, BENCHMARK_ITEMS[0]), *unusable]
    ).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("block_bytes", [1 << 23, 1000])
def test_seeded_search_matches_all_pairs_alignment(spark, items, block_bytes):
    rng, texts = random.Random(0), []
    for i in range(90):
        item = BENCHMARK_ITEMS[i % 5]
        leaked_text = (
            apply_random_edits(rng, item, len(item.split()) * (i % 3) // 10)
            if i < 60
            else ""
        )
        texts.append(f"{random_text(rng, 80)} {leaked_text} {random_text(rng, 80)}")
    doc_words = split_words(texts)
    item_words = split_words(BENCHMARK_ITEMS)
    expected = []
    for doc_id in range(len(texts)):
        for item in range(len(BENCHMARK_ITEMS)):
            score, _ = smith_waterman(item_words.of(item), doc_words.of(doc_id))
            expected += [(doc_id, item, score)] * (
                score >= LeakRules().least_score(len(item_words.of(item)))
            )
    leaks = find_leaks(
        make_documents_df(spark, enumerate(texts)), items, block_bytes=block_bytes
    )
    assert len(expected) == 60
    assert_same_rows(leaks.select("key.doc_id", "item_id", "score"), expected)


def test_locates_leak_at_end_of_long_text_ignoring_case(spark, items):
    leaked_text = BENCHMARK_ITEMS[1].upper().replace(" ", ",\n")
    text = f"{random_text(random.Random(1), 150_000, 'east')} {leaked_text}."
    row = flag_contaminated(make_documents_df(spark, [(1, text)]), items).first()
    assert (row.item_id, row.similarity, text[row.start : row.end]) == (
        1,
        1.0,
        leaked_text,
    )


def test_detects_reworded_partial_and_heavily_duplicated_leaks(spark, items):
    reworded = " ".join(
        word if i % 4 else "other" for i, word in enumerate(BENCHMARK_ITEMS[2].split())
    )
    texts = [
        reworded,
        " ".join(BENCHMARK_ITEMS[4].split()[100:114]),
        *[apply_random_edits(random.Random(2), BENCHMARK_ITEMS[3], 3)] * 300,
    ]
    flagged = flag_contaminated(make_documents_df(spark, enumerate(texts)), items)
    assert_same_rows(flagged.groupBy("item_id").count(), [(2, 1), (4, 1), (3, 300)])


@pytest.mark.parametrize(("n_reworded", "n_verbatim"), [(1000, 0), (1, 1000)])
def test_detects_reworded_item_regardless_of_leak_frequency(
    spark, items, n_reworded, n_verbatim
):
    # Synthetic paraphrase: replacing every fourth word leaves no shared n-gram longer than three words.
    reworded = " ".join(
        word if i % 4 else "other" for i, word in enumerate(BENCHMARK_ITEMS[2].split())
    )
    docs = make_documents_df(
        spark,
        enumerate(
            ["clean", *[reworded] * n_reworded, *[BENCHMARK_ITEMS[2]] * n_verbatim]
        ),
    )
    assert (
        flag_contaminated(docs, items).filter("item_id = 2").count()
        == n_reworded + n_verbatim
    )
    assert_same_rows(drop_contaminated(docs, items), docs.filter("doc_id = 0"))


def test_handles_edge_cases_duplicates_and_column_name_collisions(spark, items):
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "ka ri sto"),
        (20, "ka ri sto"),
        (21, "clean"),
        (None, "clean"),
    ]
    contaminated = [
        (21, BENCHMARK_ITEMS[0]),
        (None, BENCHMARK_ITEMS[0]),
        (None, BENCHMARK_ITEMS[0]),
    ]
    docs = with_clashing_columns(make_documents_df(spark, clean + contaminated))
    expected = [(doc_id, False, 0) for doc_id, _ in clean] + [
        (doc_id, True, 1) for doc_id, _ in contaminated
    ]
    flagged = flag_contaminated(docs, with_clashing_columns(items))
    assert_same_rows(flagged.select("doc_id", "contaminated", "n_items"), expected)
    assert_same_rows(
        drop_contaminated(docs, items),
        with_clashing_columns(make_documents_df(spark, clean)),
    )


def test_breaks_ties_by_lowest_item_id_and_handles_empty_inputs(spark):
    docs = make_documents_df(spark, [(9, BENCHMARK_ITEMS[0]), (8, BENCHMARK_ITEMS[0])])
    duplicate_items = docs.withColumnRenamed("doc_id", "item_id")
    assert collect_by_id(flag_contaminated(docs, duplicate_items))[9][2:4] == (2, 8)
    assert_same_rows(drop_contaminated(docs, duplicate_items.limit(0)), docs)
    assert flag_contaminated(docs.limit(0), duplicate_items).count() == 0


def test_clean_documents_are_kept_without_a_shuffle(spark, configure):
    configure(LARGE_SCALE_CONF | {"spark.claimstrata.filter.minTableBytes": "0"})
    rng = random.Random(9)
    item = random_text(rng, 40)
    clean = [(doc_id or None, random_text(rng, 200)) for doc_id in range(1000)] * 2
    contaminated = [(doc_id, f"{text} {item}") for doc_id, text in clean[:10]]
    docs = materialize(
        with_clashing_columns(make_documents_df(spark, clean + contaminated)), "docs"
    )
    result = drop_contaminated(
        docs,
        make_documents_df(spark, [(1, item)]).withColumnRenamed("doc_id", "item_id"),
    )
    assert sum(map(sum, measure_shuffle_rows_per_task(spark, lambda: result))) < 100
    assert_same_rows(result, with_clashing_columns(make_documents_df(spark, clean)))


def test_detects_leak_with_bounded_memory_when_all_inputs_share_a_phrase():
    rng = random.Random(3)
    phrase = "which of the following is"
    questions = [f"{phrase} {random_text(rng, 20)}" for _ in range(2000)]
    item_words = split_words(questions)
    aligner = _Aligner(range(2000), item_words, LeakRules())
    texts = [
        f"{phrase} " * 5000,
        *(f"{random_text(rng, 60, 'east')} {phrase}" for _ in range(100)),
        questions[1234],
    ]
    tracemalloc.start()
    leaks = [leak[:2] for leak in aligner.copies(texts)]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert leaks == [(101, 1234)] and peak_bytes < 40 << 20
