"""Queries that run each operator on the full `documents`, `benchmark` and `labels` tables of a data directory."""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstrata.llm.decontamination import flag_contaminated
from claimstrata.llm.documents import in_fold
from claimstrata.llm.domains import fit_domain_classifier
from claimstrata.llm.language import fit_language_filters, identify_languages
from claimstrata.llm.language_model import fit_language_model, score_texts
from claimstrata.llm.licenses import scan_licenses
from claimstrata.llm.mixing import (
    Mixture,
    MixtureTargets,
    fit_mixture,
    with_sampling_rates,
)
from claimstrata.llm.near_duplicates import cluster_near_duplicates
from claimstrata.llm.quality import evaluate_quality
from claimstrata.llm.repeats import remove_repeats
from claimstrata.llm.token_store import read_documents, write_tokens
from claimstrata.sources.scratch import new_scratch_path
from claimstrata.sources.tables import read_table, read_tables

# Mostly clean text, with a little low-quality and toxic text so that a model learns to recognise it.
TRAINING_MIX = MixtureTargets({"clean": 0.93, "low_quality": 0.05, "toxic": 0.02})
TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence texts and notices in each document."""
    licenses = scan_licenses(read_table(spark, data_dir, "documents"))
    match_cols = F.size("license_matches").alias("n_matches"), F.to_json(
        "license_matches"
    ).alias("matches")
    return licenses.select("doc_id", "license", "license_kind", "dice", *match_cols)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the corpus and flagging the rest as `held_out`."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    predictions = identify_languages(docs, fit_language_filters(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a copy of a benchmark item, and report each document's closest match."""
    return flag_contaminated(*read_tables(spark, data_dir, "documents", "benchmark"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def fit_training_mixture(
    docs: DataFrame, labels: DataFrame, targets: MixtureTargets = TRAINING_MIX
) -> Mixture:
    """Fit a mixture of the `toxic`, `low_quality` and `clean` domains from the `toxic` and `quality` labels."""
    toxic, quality = F.col("toxic"), F.col("quality")
    domain = (
        F.when(toxic == 1, "toxic")
        .when(quality == 0, "low_quality")
        .when((toxic == 0) & (quality == 1), "clean")
    )
    return fit_mixture(
        docs,
        fit_domain_classifier(docs, labels.select("doc_id", domain.alias("domain"))),
        targets,
    )


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and number of copies in the training mixture."""
    docs, labels = read_tables(spark, data_dir, "documents", "labels")
    mixture = fit_training_mixture(docs, labels)
    posterior_by_domain = {
        domain: F.col("posteriors")[i]
        for i, domain in enumerate(mixture.classifier.domains)
    }
    posteriors = (
        posterior_by_domain.get(domain, F.lit(0.0)).alias(f"p_{domain}")
        for domain in TRAINING_MIX.domains
    )
    return with_sampling_rates(docs, mixture).select(
        "doc_id", "source", "n_tokens", *posteriors, "rate", "copies"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log probability, training on 6/7 of the corpus and flagging the rest as `held_out`."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(7, 2)
    model = fit_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        *("doc_id", held_out.alias("held_out"), "n_tokens", "n_known"),
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        *("base_score", "score", "perplexity"),
    )


def write_and_list_tokens(
    docs: DataFrame, output: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store, by default to the shared scratch directory, then read it back and list its documents."""
    output = output or new_scratch_path(docs.sparkSession, "tokens")
    write_tokens(
        docs,
        output,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER),
        END_ID,
    )
    stored_docs = read_documents(docs.sparkSession, output)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents to a token store and return each one's offset, token count and checksum."""
    return write_and_list_tokens(read_table(spark, data_dir, "documents"), output)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 100+ bytes and return each document's removal counts and remaining-text hash."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        *("doc_id", "n_bytes"),
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filter."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "distance"),
    )


def load_reference_sql(name: str) -> str:
    """Load a DuckDB reference query from this package. These queries reproduce the model-independent columns."""
    return (
        resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
