"""Repair incomplete and superseded silver rows left by insert-only merges. Only affected files are rewritten."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimstrata.functions.claims import claim_number
from claimstrata.operators.conform import SILVER_KEY
from claimstrata.operators.grouping import aggregate_by
from claimstrata.operators.joins import equi_join, lookup_join
from claimstrata.operators.merge import delete_rows, rewrite_affected_files
from claimstrata.sources.scratch import materialize, scratch_scope
from claimstrata.sources.stored import StoredTable

# In silver, a claim without a contract is identified by its non-empty claim number and its direction.
_CLAIM_KEY_COLUMNS = ["source_system_id", "transaction_direction"]


def find_late_digests(
    silver: DataFrame, claims: DataFrame, digests: DataFrame
) -> DataFrame:
    """Return the `late_digest` for each silver key that is missing a digest and maps to exactly one claim ID.

    Silver stores only the claim number, so the ID is resolved by joining to the claims on claim number and
    contract ID, or on claim number alone if the silver row has no contract. Ambiguous keys are excluded.
    """
    missing_digest_df = silver.filter(
        F.col("nse_id").isNull() & (F.col("source_system_id") != "")
    )
    # Materialize the keys so that Spark knows whether it can broadcast them before it shuffles the claims.
    missing_digest_keys = materialize(
        missing_digest_df.select(*SILVER_KEY.columns).distinct(), "digest-gaps"
    )
    contract_id_or_null = F.explode(
        F.array_distinct(F.array("contract_id", F.lit(None)))
    )
    candidates = claims.select(
        "claim_id",
        claim_number(F.col("claim_id")).alias("source_system_id"),
        contract_id_or_null.alias("contract_source_system_id"),
    )
    unique_matches = aggregate_by(
        SILVER_KEY.look_up(candidates, missing_digest_keys, "semi"),
        SILVER_KEY.columns,
        F.min("claim_id").alias("claim_id"),
        F.max("claim_id").alias("greatest_id"),
    ).filter(F.col("claim_id") == F.col("greatest_id"))
    late_digests = equi_join(
        unique_matches, digests.select("claim_id", "digest"), ["claim_id"], "inner"
    )
    return late_digests.select(
        *SILVER_KEY.columns, F.col("digest").alias("late_digest")
    )


def backfill_digests(silver: StoredTable, claims: DataFrame, digests: DataFrame) -> int:
    """Backfill late-arriving digests into silver and return the number of rows updated."""
    with scratch_scope():
        late_digests = materialize(
            find_late_digests(silver.read(), claims, digests), "late-digests"
        )

        def find_rows_to_backfill(df: DataFrame) -> DataFrame:
            return SILVER_KEY.look_up(
                df.filter(F.isnull("nse_id")), late_digests, "semi"
            )

        def fill_missing_digests(df: DataFrame) -> DataFrame:
            joined_df = SILVER_KEY.look_up(df, late_digests)
            return joined_df.withColumn(
                "nse_id", F.coalesce("nse_id", "late_digest")
            ).drop("late_digest")

        return rewrite_affected_files(
            silver, find_rows_to_backfill, fill_missing_digests
        )


def _find_reloaded_claims(silver: DataFrame) -> DataFrame:
    """Find claims loaded without a contract and later with one. `last_load` is the latest load time with a contract."""
    no_contract = F.isnull("contract_source_system_id")
    loaded_at = F.col("system_timestamp")
    return (
        silver.filter(F.col("source_system_id") != "")
        .groupBy(_CLAIM_KEY_COLUMNS)
        .agg(
            F.min(F.when(no_contract, loaded_at)).alias("first"),
            F.max(F.when(~no_contract, loaded_at)).alias("last_load"),
        )
        .filter(F.col("first") < F.col("last_load"))
        .drop("first")
    )


def remove_superseded(silver: StoredTable) -> int:
    """Delete rows without a contract whose claim was later reloaded with one, and return the number deleted."""
    is_superseded = F.isnull("contract_source_system_id") & (
        F.col("system_timestamp") < F.col("last_load")
    )
    with scratch_scope():
        reloaded_claims = materialize(
            _find_reloaded_claims(silver.read()), "reloaded-claims"
        )

        def find_superseded_rows(df: DataFrame) -> DataFrame:
            return lookup_join(
                df,
                reloaded_claims,
                _CLAIM_KEY_COLUMNS,
                "semi",
                ["transaction_direction"],
                is_superseded,
            )

        return delete_rows(silver, find_superseded_rows)
