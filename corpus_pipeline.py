"""Five-stage pipeline that turns raw documents into a training token store.

Each stage takes the Spark session, the previous stage's output, and the data directory containing the auxiliary
tables `benchmark` and `labels`. Every stage except the last returns unmodified document rows.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from claimstrata.llm.decontamination import drop_contaminated
from claimstrata.llm.language import fit_language_filters, filter_by_language
from claimstrata.llm.mixing import sample_mixture
from claimstrata.llm.near_duplicates import drop_near_duplicates
from claimstrata.llm.queries import write_and_list_tokens, fit_training_mixture
from claimstrata.session import build_session
from claimstrata.sources.parquet import write_table
from claimstrata.sources.scratch import new_scratch_path, scratch_scope
from claimstrata.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit language filters using the `lang` column as labels, and drop documents that match no language."""
    return filter_by_language(docs, fit_language_filters(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a copy of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the target token shares per domain and source, preserving the total token count."""
    return sample_mixture(
        docs, fit_training_mixture(docs, read_table(spark, sf_dir, "labels"))
    )


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token store and return its document index: `doc_id`, `start`, `n_tokens` and `ids_crc32`."""
    return write_and_list_tokens(docs, output)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, writing the token store to `output` or a shared scratch path.

    Each stage's result is written to Parquet and read back, so executor loss never recomputes an earlier stage.
    Only the token store and its document index are retained after the run.
    """
    output = output or new_scratch_path(spark, "tokens")
    index_path = new_scratch_path(spark, "token-list")
    *selection_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with scratch_scope():
        for name, stage in selection_stages:
            stage_path = new_scratch_path(spark, name)
            with scratch_scope():
                docs = write_table(stage(spark, docs, sf_dir), stage_path)
        return write_table(final_stage(spark, docs, sf_dir, output), index_path)


def main() -> None:
    """Run the pipeline from the command line and print the number of documents and tokens written."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, benchmark.parquet and labels.parquet",
    )
    parser.add_argument("output", help="a new folder for the token store")
    args = parser.parse_args()
    with scratch_scope():
        doc_index = run(build_session("corpus-pipeline"), args.data_dir, args.output)
        doc_index.selectExpr("count(*) as documents", "sum(n_tokens) as tokens").show()


if __name__ == "__main__":
    main()
