"""Round-trip tests for the token store on synthetic texts."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimstrata.llm import tokenizing
from claimstrata.llm.token_store import read_documents, read_tokens, write_tokens
from claimstrata.llm.tokenizing import TextEncoder
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_clashing_columns,
)
from tests.measuring import LARGE_SCALE_CONF, measure_shuffle_rows_per_task

TEXT_FRAGMENTS = [
    "It",
    "'s",
    "'",
    "Σ",
    "İ",
    "́",
    "12",
    *"!.,",
    "<|endoftext|>",
    "損",
    *" \t\n\x0b\x0c\r\x00\x1c\x85 ",
]


def tokenizer_file(filename="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_reference_tokenizer_on_full_texts(monkeypatch, name, by_word):
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED_BYTES", 2000)
    encoder = TextEncoder(tokenizer_file(name))
    reference_tokenizer = Tokenizer.from_file(tokenizer_file(name))

    @settings(max_examples=300, deadline=None, derandomize=True, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
            min_size=1,
        )
    )
    def assert_matches_reference(texts):
        token_ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
        ] == expected

    assert encoder.by_word == by_word
    assert_matches_reference()


def test_documents_and_tokens_round_trip_in_doc_id_order(spark, configure, tmp_path):
    configure(LARGE_SCALE_CONF)
    rng = random.Random(0)
    reference_tokenizer = Tokenizer.from_file(tokenizer_file())
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 80_000, "south"),
        *(random_text(rng, 30) for _ in range(200)),
    ]
    rows = [*enumerate(texts, -3), (1000, "twice"), (1000, "twice"), (None, "last")]
    docs = with_clashing_columns(make_documents_df(spark, rng.sample(rows, len(rows))))
    write_tokens(
        docs, str(tmp_path), tokenizer_file(), end_id=2**32 - 1, block_tokens=500
    )

    token_stream, expected = [], []
    for doc_id, text in rows:
        token_ids = [
            *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
            2**32 - 1,
        ]
        expected.append(
            (
                doc_id,
                len(token_stream),
                len(token_ids),
                np.array(token_ids, "<u4").tobytes(),
            )
        )
        token_stream += [(token_id, doc_id) for token_id in token_ids]
    assert len(list(tmp_path.glob("blocks/*.parquet"))) == 8
    assert_same_rows(read_documents(spark, str(tmp_path)), expected)

    valid_positions = {
        0,
        len(token_stream) - 1,
        *rng.sample(range(len(token_stream)), 2000),
    }
    positions_df = spark.createDataFrame(
        pa.table({"position": [*valid_positions, 0, -1, len(token_stream), None]})
    )
    assert_same_rows(
        read_tokens(positions_df, str(tmp_path)),
        [(position, *token_stream[position]) for position in valid_positions],
    )


def test_duplicate_rows_are_split_across_shards(spark, configure, tmp_path):
    configure(LARGE_SCALE_CONF)
    duplicates_df = spark.range(4000, numPartitions=16).selectExpr(
        "7 as doc_id", "'ka' as text"
    )
    stages = measure_shuffle_rows_per_task(
        spark, lambda: write_tokens(duplicates_df, str(tmp_path), tokenizer_file(), 2)
    )
    assert max(map(max, stages)) <= 1000
    assert_same_rows(
        read_documents(spark, str(tmp_path)).select("start"),
        [(2 * i,) for i in range(4000)],
    )


def test_empty_store_is_readable_and_not_overwritten(spark, tmp_path):
    write_tokens(make_documents_df(spark, []), str(tmp_path), tokenizer_file(), 2)
    assert read_documents(spark, str(tmp_path)).count() == 0
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_tokens(
            make_documents_df(spark, [(1, "ka")]), str(tmp_path), tokenizer_file(), 2
        )
