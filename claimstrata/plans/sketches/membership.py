"""Detect new claim ids with a Bloom filter instead of a digest table lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstrata.operators.bloom import (
    estimate_block_count,
    build_bloom_filter,
    probe_bloom_filter,
)
from claimstrata.sources.parquet import write_table
from claimstrata.sources.scratch import new_scratch_path
from claimstrata.sources.tables import read_tables


def approx_digest_membership(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag each claim id with `maybe_stored`, which is false only if the id is definitely not in the digest table.

    Writes a Bloom filter of the stored ids to `output` and tests membership against that filter only.
    """
    claims, digests = read_tables(spark, data_dir, "bronze_claim", "bronze_nse_id")
    blocks = build_bloom_filter(
        digests, ["claim_id"], estimate_block_count(digests.count())
    )
    bloom_filter = write_table(blocks, output or new_scratch_path(spark, "id-filter"))
    claim_ids = (
        claims.select("claim_id").filter(F.col("claim_id").isNotNull()).distinct()
    )
    return probe_bloom_filter(claim_ids, ["claim_id"], bloom_filter, "maybe_stored")
