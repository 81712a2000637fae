"""Integration tests for the queries and the corpus pipeline, run on the tables in a data directory."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from importlib import resources

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from claimstrata.llm import queries
from claimstrata.llm.token_store import read_documents
from claimstrata.sources.scratch import materialize
from claimstrata.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    plain_words,
    random_text,
    with_clashing_columns,
)
from tests.llm.test_repeats import remove_repeats_reference


def read_texts(data_dir, table_name="documents"):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(sorted(zip(table[0].to_pylist(), table["text"].to_pylist())))


def grams(text, n):
    words = plain_words(text)
    return set(zip(*(words[offset:] for offset in range(n))))


def find_contaminated_ids(data_dir):
    benchmark_ngrams = set().union(
        *(grams(text, 10) for text in read_texts(data_dir, "benchmark").values())
    )
    return {
        doc_id
        for doc_id, text in read_texts(data_dir).items()
        if grams(text, 10) & benchmark_ngrams
    }


def build_expected_token_index(rows):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    )
    start = 0
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        yield doc_id, start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4"))
        start += len(token_ids)


@pytest.mark.parametrize(
    ("query", "statement", "expectation"),
    [
        (
            queries.language_model_scores,
            "unigram_scores",
            "avg(if(held_out, int(score > base_score), null)) > 0.95",
        ),
        (
            queries.quality_verdicts,
            "text_statistics",
            "avg(if(n_words > 99, int(int(kept) = quality), null)) > 0.97",
        ),
    ],
)
def test_counts_match_reference_sql_and_model_meets_threshold(
    spark, medium_dir, query, statement, expectation
):
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(f"{medium_dir}/documents.parquet")
        )
        expected = connection.sql(
            queries.load_reference_sql(statement)
        ).to_arrow_table()
    result_df = query(spark, medium_dir)
    assert_same_rows(result_df.select(expected.schema.names), expected)
    assert (
        result_df.join(read_table(spark, medium_dir, "labels"), "doc_id")
        .selectExpr(expectation)
        .first()[0]
    )


def test_detects_license_notices(spark, small_dir):
    texts = read_texts(small_dir).items()
    expected = [
        (doc_id,)
        for doc_id, text in texts
        if "icense" in text or "All rights reserved" in text
    ]
    assert_same_rows(
        queries.document_licenses(spark, small_dir)
        .filter("n_matches > 0")
        .select("doc_id"),
        expected,
    )


def test_predicts_languages_of_held_out_documents(spark, medium_dir):
    predictions = queries.document_languages(spark, medium_dir).join(
        read_table(spark, medium_dir, "documents"), "doc_id"
    )
    predictions = predictions.drop("text").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    assert (
        np.mean([row.lang == row.lang_pred for row in predictions if row.held_out])
        > 0.99
    )


def test_flags_documents_with_benchmark_overlap_as_contaminated(spark, medium_dir):
    contaminated_df = queries.benchmark_contamination(spark, medium_dir).filter(
        "contaminated"
    )
    assert {row.doc_id for row in contaminated_df.collect()} == find_contaminated_ids(
        medium_dir
    )


def test_clusters_documents_with_high_jaccard_similarity(spark, small_dir):
    shingles = {
        doc_id: grams(text, 5) or {text}
        for doc_id, text in read_texts(small_dir).items()
    }
    cluster_ids = dict(
        queries.near_duplicates(spark, small_dir).select("doc_id", "class_id").collect()
    )
    for left_id, left_shingles in shingles.items():
        for right_id, right_shingles in shingles.items():
            jaccard = len(left_shingles & right_shingles) / len(
                left_shingles | right_shingles
            )
            assert 0.3 < jaccard < 0.8 or (
                cluster_ids[left_id] == cluster_ids[right_id]
            ) == (jaccard >= 0.8)


def test_mixture_matches_target_domain_shares(spark, medium_dir):
    share_exprs = (
        f"sum(rate * n_tokens * p_{domain}) / sum(n_tokens)"
        for domain in queries.TRAINING_MIX.domains
    )
    actual_shares = (
        queries.mixture_rates(spark, medium_dir).selectExpr(*share_exprs).first()
    )
    assert list(actual_shares) == pytest.approx(
        list(queries.TRAINING_MIX.domains.values()), abs=1e-3
    )


def test_stored_tokens_match_reference(spark, small_dir):
    assert_same_rows(
        queries.stored_tokens(spark, small_dir),
        build_expected_token_index(read_texts(small_dir).items()),
    )


def test_repeated_passages_match_reference(spark, small_dir):
    texts = read_texts(small_dir)
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (n_bytes, spans, retained_bytes) in zip(
            texts, remove_repeats_reference(texts.values(), 100)
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, small_dir), expected)


def test_pipeline_writes_deduplicated_and_decontaminated_documents(
    spark, medium_dir, tmp_path
):
    index_df = corpus_pipeline.run(spark, medium_dir, str(tmp_path))
    texts = read_texts(medium_dir)
    id_counts = Counter(
        row.doc_id for row in read_documents(spark, str(tmp_path)).collect()
    )
    assert_same_rows(
        index_df,
        build_expected_token_index(
            (doc_id, texts[doc_id]) for doc_id in sorted(id_counts.elements())
        ),
    )
    assert (
        len({texts[doc_id] for doc_id in id_counts})
        == len(id_counts)
        > 0.6 * len(texts)
    )
    assert (
        not id_counts.keys() & find_contaminated_ids(medium_dir)
        and max(id_counts.values()) > 1
    )


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, small_dir):
    rng = random.Random(0)
    long_text = random_text(rng, 100_000)
    benchmark_text = max(read_texts(small_dir, "benchmark").values(), key=len)
    rows = [
        (1, long_text),
        (2, apply_random_edits(rng, long_text, 9)),
        (3, benchmark_text, "of the benchmark"),
        (4, "ka ri"),
        (4, "ka ri"),
    ]
    rows += [(None, text, None, None) for text in EDGE_CASE_TEXTS]
    docs = materialize(with_clashing_columns(make_documents_df(spark, rows)), "docs")
    stage_outputs = {
        name: materialize(stage(spark, docs, small_dir), name)
        for name, stage in corpus_pipeline.STAGES
    }
    id_counts = {
        name: Counter(row.doc_id for row in df.select("doc_id").collect())
        for name, df in stage_outputs.items()
    }
    assert id_counts["language_id"] == {1: 1, 2: 1, 3: 1, 4: 2}
    assert id_counts["near_dedup"] == {1: 1, 3: 1, 4: 1, None: len(EDGE_CASE_TEXTS) - 1}
    assert id_counts["decontamination"] == {
        1: 1,
        2: 1,
        4: 2,
        None: len(EDGE_CASE_TEXTS),
    }
    assert id_counts["token_output"].total() == len(rows)
    del stage_outputs["token_output"]
    assert all(
        df.dtypes == docs.dtypes and df.subtract(docs).isEmpty()
        for df in stage_outputs.values()
    )


def test_cli_handles_empty_tables(spark, small_dir, tmp_path, monkeypatch, capsys):
    for table_name in ("documents", "benchmark", "labels"):
        pq.write_table(
            pq.read_table(f"{small_dir}/{table_name}.parquet")[:0],
            tmp_path / f"{table_name}.parquet",
        )
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda name: spark)
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", str(tmp_path), str(tmp_path / "tokens")]
    )
    corpus_pipeline.main()
    assert (
        " 0|" in capsys.readouterr().out
        and read_documents(spark, str(tmp_path / "tokens")).count() == 0
    )


def test_readme_example_runs(spark, small_dir, capsys):
    readme = (
        resources.files("claimstrata.llm")
        .joinpath("README.md")
        .read_text(encoding="utf-8")
    )
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    exec(example, {"docs": read_table(spark, small_dir, "documents")})
    assert "en|" in capsys.readouterr().out
