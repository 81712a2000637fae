"""Orphan contract keys: referenced by claims but missing from the contract table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstrata.functions.columns import all_not_null
from claimstrata.functions.numbers import total
from claimstrata.operators.contracts import CONTRACT_KEY, normalize_contract_keys
from claimstrata.operators.joins import equi_join
from claimstrata.sources.tables import read_tables


def _get_distinct_contract_keys(contracts: DataFrame) -> DataFrame:
    return normalize_contract_keys(contracts).select(CONTRACT_KEY).distinct()


def _filter_unmatched_keys(keys: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return the keys that have no matching contract.

    Avoids an anti join, which Spark may push down below the key aggregation and run on the raw claims.
    """
    known_keys = _get_distinct_contract_keys(contracts).withColumn(
        "is_known", F.lit(True)
    )
    return (
        keys.join(known_keys, CONTRACT_KEY, "left")
        .filter(F.isnull("is_known"))
        .drop("is_known")
    )


def find_orphan_keys(claims: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return each unmatched contract key with the likely reason and a summary of the claims that reference it."""
    claim_totals = claims.groupBy(CONTRACT_KEY).agg(
        F.count("*").alias("claim_rows"),
        total(F.col("amount")).alias("total_amount"),
        F.min("delivered_on").alias("first_delivered_on"),
    )
    orphans = _filter_unmatched_keys(claim_totals, contracts).withColumn(
        "plain_system", F.lower(F.trim("contract_source_system"))
    )
    normalized_keys = contracts.select(
        "contract_id",
        F.lower(F.trim("source_system")).alias("plain_system"),
        F.lit(True).alias("known_spelling"),
    )
    contract_ids = contracts.select("contract_id", F.lit(True).alias("known_id"))
    flagged = equi_join(
        orphans, normalized_keys.distinct(), ["contract_id", "plain_system"]
    )
    flagged = equi_join(flagged, contract_ids.distinct(), ["contract_id"])
    reason = (
        F.when(~all_not_null(CONTRACT_KEY), "incomplete_key")
        .when(F.col("known_spelling"), "system_spelling")
        .when(F.col("known_id"), "other_system")
        .otherwise("unknown_id")
    )
    return flagged.select(
        *CONTRACT_KEY,
        reason.alias("reason"),
        "claim_rows",
        "total_amount",
        "first_delivered_on",
    )


def _apply_digit_edit(
    digits: Column, position: Column, removed: int, inserted: str
) -> Column:
    return F.overlay(digits, F.lit(inserted), position, F.lit(removed))


def find_contract_typo_matches(claims: DataFrame, contracts: DataFrame) -> DataFrame:
    """For each unmatched contract key, find all contracts in the same source system with an id at edit distance 1.

    To avoid pairwise comparison, contracts are indexed by their id and by that id with each digit masked (`1?3`).
    Orphans are joined on the patterns produced by substituting, inserting or deleting one digit. A pattern
    matches at most eleven ids, so the cost is linear and an orphan gets at most a few hundred suggestions.
    """
    orphans = _filter_unmatched_keys(
        claims.select(CONTRACT_KEY).filter(all_not_null(CONTRACT_KEY)).distinct(),
        contracts,
    )
    digits = F.col("contract_id").cast("string")
    position = F.col("position")
    edit_positions = F.explode(F.sequence(F.lit(1), F.length(digits) + 1))
    substitution = _apply_digit_edit(digits, position, removed=1, inserted="?")
    contract_patterns = (
        _get_distinct_contract_keys(contracts)
        .withColumn("position", edit_positions)
        .select(
            "contract_source_system",
            F.col("contract_id").alias("suggested_contract_id"),
            F.when(position <= F.length(digits), substitution)
            .otherwise(digits)
            .alias("pattern"),
        )
    )
    insertion = _apply_digit_edit(digits, position, 0, "?")
    deletion = _apply_digit_edit(digits, position, 1, "")
    orphan_patterns = orphans.withColumn("position", edit_positions).withColumn(
        "pattern", F.explode(F.array(substitution, insertion, deletion))
    )
    return (
        # Force a sort-merge join: Spark's size estimate ignores exploded rows, so it could wrongly broadcast.
        contract_patterns.join(
            orphan_patterns.hint("merge"), ["pattern", "contract_source_system"]
        )
        .groupBy(CONTRACT_KEY)
        .agg(F.collect_set("suggested_contract_id").alias("found"))
        .select(
            *CONTRACT_KEY,
            F.explode("found").alias("suggested_contract_id"),
            F.size("found").cast("bigint").alias("suggestions"),
        )
    )


def orphan_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched contract keys, the likely reason, and totals for claims that reach silver without a contract."""
    return find_orphan_keys(
        *read_tables(spark, data_dir, "bronze_claim", "bronze_contract")
    )


def orphan_contract_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the contracts that each unmatched key may have been intended to reference."""
    return find_contract_typo_matches(
        *read_tables(spark, data_dir, "bronze_claim", "bronze_contract")
    )
