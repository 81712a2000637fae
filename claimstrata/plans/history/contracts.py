"""Contract version history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimstrata.operators.contracts import (
    CONTRACT_KEY,
    CONTRACT_TERMS,
    normalize_contract_keys,
    get_terms_per_delivery,
)
from claimstrata.operators.joins import as_of_join
from claimstrata.sources.declarations import CONTRACT
from claimstrata.sources.parquet import write_table
from claimstrata.sources.scratch import new_scratch_path
from claimstrata.sources.tables import read_table, read_tables


def build_contract_versions(contracts: DataFrame) -> DataFrame:
    """Build the SCD Type 2 contract history, with one row per version.

    A new version starts whenever the terms differ from the contract's previous delivery. It is valid from its
    delivery date (inclusive) to the next version's delivery date (exclusive).
    """
    delivery_window = Window.partitionBy(*CONTRACT.primary_key).orderBy("delivered_on")
    terms = F.struct(*CONTRACT_TERMS)
    return (
        get_terms_per_delivery(contracts)
        .withColumn("changed", ~terms.eqNullSafe(F.lag(terms).over(delivery_window)))
        .filter("changed")
        .select(
            *CONTRACT.primary_key,
            F.row_number().over(delivery_window).alias("version_no"),
            *CONTRACT_TERMS,
            F.col("delivered_on").alias("valid_from"),
            F.lead("delivered_on").over(delivery_window).alias("valid_to"),
        )
    )


def with_terms_at_delivery(claims: DataFrame, contracts: DataFrame) -> DataFrame:
    """Add the latest known contract terms, if any, as of each claim's delivery date."""
    version_date_col = "contract_delivered_on"
    versions = normalize_contract_keys(
        get_terms_per_delivery(contracts)
    ).withColumnRenamed("delivered_on", version_date_col)
    joined = as_of_join(
        claims, versions, CONTRACT_KEY, "delivered_on", version_date_col
    )
    return joined.select(*claims.columns, *CONTRACT_TERMS, version_date_col)


def contract_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the contract versions with their validity periods and write them to `output`."""
    history = build_contract_versions(read_table(spark, data_dir, "bronze_contract"))
    return write_table(history, output or new_scratch_path(spark, "contract-history"))


def claims_contract_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim row exactly once, joined to the contract version as of its delivery date."""
    return with_terms_at_delivery(
        *read_tables(spark, data_dir, "bronze_claim", "bronze_contract")
    )
