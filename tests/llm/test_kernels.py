"""The algorithms that run inside tasks, against plain versions."""

import unicodedata
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from claimstrata.llm.addressable_codes import (
    decode_at,
    compute_optimal_widths,
    decode,
    encode,
)
from claimstrata.llm.alignment import banded_distance, smith_waterman
from claimstrata.llm.arrays import HashIndex, mix64
from claimstrata.llm.suffix_sorting import adjacent_common_prefixes, sort_suffixes
from claimstrata.llm.tasks import chunk_by_key
from claimstrata.llm.words import split_words
from tests.llm.corpus import edit_distance

thorough_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)
sequences = st.lists(st.integers(0, 3), max_size=25)


@thorough_settings
@given(st.lists(st.none() | st.text("aAbÉé1́ _.\n\x00損\U0001f600"), min_size=1))
def test_words_are_runs_of_letters_marks_and_digits(texts):
    words, hashes = split_words(texts), {}
    for number, text in enumerate(texts):
        runs = groupby(
            text or "", lambda character: unicodedata.category(character)[0] in "LMN"
        )
        expected, own = ["".join(run) for is_word, run in runs if is_word], slice(
            *words.bounds[number : number + 2]
        )
        assert [
            text[start:end] for start, end in zip(words.starts[own], words.ends[own])
        ] == expected
        assert all(
            hashes.setdefault(word.lower(), value) == value
            for word, value in zip(expected, words.of(number))
        )
    assert len(set(hashes.values())) == len(hashes)


@thorough_settings
@given(sequences, sequences)
def test_an_index_finds_every_equal_pair(keys, wanted):
    found = HashIndex(mix64(np.array(keys, int))).find(mix64(np.array(wanted, int)))
    assert list(zip(*found)) == [
        (i, j)
        for i, one in enumerate(wanted)
        for j, key in enumerate(keys)
        if one == key
    ]


@thorough_settings
@given(sequences, st.integers(1, 5), st.integers(1, 9))
def test_chunks_of_whole_groups_lose_and_split_none(keys, batch_rows, size):
    table = pa.table(
        {
            "key": pa.array(sorted(keys), pa.int64()),
            "load": pa.array(["ab"] * len(keys), pa.string()),
        }
    )
    chunks = [
        chunk["key"].to_pylist()
        for chunk in chunk_by_key(table.to_batches(batch_rows), "key", "load", size)
    ]
    assert sum(chunks, []) == sorted(keys) and all(
        one[-1] < other[0] for one, other in pairwise(chunks)
    )


@thorough_settings
@given(sequences, sequences, st.integers(0, 30))
def test_the_banded_distance_is_exact_within_its_band(one, other, band):
    distance = edit_distance(one, other)
    assert banded_distance(np.array(one), np.array(other), band) == (
        distance if distance <= band else None
    )


@thorough_settings
@given(sequences, sequences)
def test_the_local_alignment_is_the_best(pattern, passage):
    scores = np.zeros((len(pattern) + 1, len(passage) + 1), int)
    for i, word in enumerate(pattern):
        for j, other in enumerate(passage):
            diagonal = scores[i, j] + (2 if word == other else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
    assert smith_waterman(np.array(pattern), np.array(passage)) == (
        scores.max(),
        scores.max(axis=0).argmax(),
    )


@thorough_settings
@given(
    st.lists(st.sampled_from([0, 1, 2, 2, 200, 255]), max_size=80).map(bytes),
    st.integers(1, 90),
)
def test_two_stage_sorting_orders_all_suffixes(text, depth):
    array = np.frombuffer(text, np.uint8)
    order = sort_suffixes(array, depth)
    prefixes = [(text + bytes(depth))[start : start + depth] for start in order]
    assert sorted(order) == list(range(len(text))) and prefixes == sorted(prefixes)
    expected = [len(commonprefix(pair)) for pair in pairwise([b"", *prefixes])]
    assert adjacent_common_prefixes(array, order, depth).tolist() == expected


@thorough_settings
@given(st.integers(1, 1500), st.integers(0, 32), st.integers(0, 1000))
def test_codes_give_back_every_id_in_order_and_at_random(count, bits, seed):
    random = np.random.default_rng(seed)
    ids = (
        random.integers(0, 1 << bits, count) >> random.integers(0, bits + 1, count)
    ).astype(np.uint32)
    levels = encode(ids)
    places = random.permutation(count)
    assert np.array_equal(decode(levels, count), ids) and np.array_equal(
        decode_at(levels, places), ids[places]
    )


def test_small_ids_take_few_bits_even_among_large_ones():
    ids = np.array([7] * 9900 + [2**32 - 1] * 100, np.uint32)
    assert compute_optimal_widths(ids)[0] == 3
    assert sum(len(part) for level in encode(ids) for part in level[1:]) < 0.6 * len(
        ids
    )
