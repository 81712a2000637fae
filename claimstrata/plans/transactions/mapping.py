"""Dry runs of the silver and gold jobs, in full and per mapping rule. No table is modified."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstrata.functions.claims import claim_number, direction, type_label
from claimstrata.functions.dates import (
    timestamp_or_now,
    source_date_as_iso,
    source_time_as_iso,
    utc_day,
)
from claimstrata.jobs.gold import with_day_partition_columns
from claimstrata.operators.conform import (
    conform,
    with_declared_types,
    with_digest,
    with_silver_key,
)
from claimstrata.operators.contracts import (
    CONTRACT_KEY,
    explode_contract_matches,
    with_contract_row_count,
)
from claimstrata.sources.tables import read_table, read_tables


def silver_transactions(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Join all claims to their contracts and digests and conform them to the ten-column silver schema."""
    claims, contracts, digests = read_tables(
        spark, data_dir, "bronze_claim", "bronze_contract", "bronze_nse_id"
    )
    return conform(claims, contracts, digests, timestamp_or_now(run_time))


def gold_transactions(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Return the gold output: silver rows with year, month and day partition columns for the run date."""
    return with_day_partition_columns(
        read_table(spark, data_dir, "silver_transaction"),
        utc_day(timestamp_or_now(run_time)),
    )


def silver_declared_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the stored silver table to its declared types. Failed casts become null; no rows are dropped."""
    return with_declared_types(read_table(spark, data_dir, "silver_transaction"))


def claim_contract_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's contract key and matched contract: one row per match, or one with null if unmatched."""
    claims, contracts = read_tables(spark, data_dir, "bronze_claim", "bronze_contract")
    matched = with_silver_key(with_contract_row_count(claims, contracts))
    return explode_contract_matches(matched, contracts).select(
        "claim_id", *CONTRACT_KEY, "contract_source_system_id"
    )


def claim_digest_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim row with the stored digest of its id, or null if there is none."""
    claims, digests = read_tables(spark, data_dir, "bronze_claim", "bronze_nse_id")
    return with_digest(claims.select("claim_id", "delivered_on"), digests)


def claim_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim id with the claim number that silver stores as `source_system_id`."""
    claims = read_table(spark, data_dir, "bronze_claim")
    return claims.select(
        "claim_id", claim_number(F.col("claim_id")).alias("source_system_id")
    )


def claim_type_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's type code and its label."""
    claims = read_table(spark, data_dir, "bronze_claim")
    return claims.select(
        "claim_id",
        "claim_type",
        type_label(F.col("claim_type")).alias("transaction_type"),
    )


def claim_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim id with the transaction direction derived from it."""
    claims = read_table(spark, data_dir, "bronze_claim")
    return claims.select(
        "claim_id", direction(F.col("claim_id")).alias("transaction_direction")
    )


def claim_iso_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's raw dates with their ISO-formatted silver values, which are null for invalid dates."""
    return read_table(spark, data_dir, "bronze_claim").select(
        "claim_id",
        "date_of_loss",
        source_date_as_iso(F.col("date_of_loss")).alias("business_date"),
        F.col("creation_date").alias("source_creation_date"),
        source_time_as_iso(F.col("creation_date")).alias("creation_date"),
    )
