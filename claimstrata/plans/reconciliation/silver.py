"""Bronze-to-silver reconciliation: claims that a silver load duplicates, drops or leaves stale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstrata.functions.columns import sum_if
from claimstrata.functions.numbers import total_or_zero
from claimstrata.operators.conform import SILVER_KEY, with_claim_number, with_silver_key
from claimstrata.operators.contracts import CONTRACT_KEY, with_contract_row_count
from claimstrata.operators.grouping import (
    aggregate_by,
    max_row_per_key,
    find_duplicate_candidates,
)
from claimstrata.operators.joins import HotKeys, lookup_join
from claimstrata.sources.scratch import materialize
from claimstrata.sources.tables import read_tables

# Half a unit in an amount's last decimal place. A stored double that differs by less is considered equal.
_AMOUNT_TOLERANCE = 0.000005


def find_key_collisions(claims: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return silver keys shared by multiple claim ids after their prefix is stripped.

    `shadowed_ids` counts the ids that arrived after the key's first delivery, which an insert-only merge drops.
    """
    key = SILVER_KEY.columns
    candidates = find_duplicate_candidates(
        with_claim_number(claims.filter(F.isnotnull("claim_id"))), ["source_system_id"]
    )
    first_arrivals = (
        with_silver_key(
            with_contract_row_count(
                candidates, contracts, HotKeys(claims, CONTRACT_KEY)
            )
        )
        .groupBy(*key, "claim_id")
        .agg(F.min("delivered_on").alias("arrived_on"))
    )
    arrivals_by_date = aggregate_by(
        first_arrivals,
        [*key, "arrived_on"],
        F.count("*").alias("ids"),
        F.min("claim_id").alias("least"),
        F.max("claim_id").alias("greatest"),
    )
    return aggregate_by(
        arrivals_by_date,
        key,
        F.sum("ids").alias("claim_ids"),
        F.min("least").alias("least_claim_id"),
        F.max("greatest").alias("greatest_claim_id"),
        F.min("arrived_on").alias("first_delivered_on"),
        (F.sum("ids") - F.min_by("ids", "arrived_on")).alias("shadowed_ids"),
    ).filter(F.col("claim_ids") > 1)


def compute_control_totals(
    claims: DataFrame, contracts: DataFrame, digests: DataFrame
) -> DataFrame:
    """Compute row counts and amounts for claims and their resulting transactions, per delivery and source system."""
    hot_keys = HotKeys(claims, CONTRACT_KEY, ["claim_id"])
    stored_ids = digests.select("claim_id", F.lit(True).alias("is_stored"))
    match_count = F.col("contract_rows")
    row_count = F.col("rows")
    transactions_per_claim = F.coalesce(match_count, F.lit(1))
    return (
        lookup_join(
            with_contract_row_count(claims, contracts, hot_keys),
            stored_ids,
            ["claim_id"],
            hot=hot_keys,
        )
        .groupBy("delivered_on", "source_system", "contract_rows", "is_stored")
        .agg(F.count("*").alias("rows"), total_or_zero(F.col("amount")).alias("amount"))
        .groupBy("delivered_on", "source_system")
        .agg(
            F.sum(row_count).alias("claim_rows"),
            F.sum("amount").alias("claim_amount"),
            F.sum(row_count * transactions_per_claim).alias("transaction_rows"),
            total_or_zero(F.col("amount") * transactions_per_claim).alias(
                "transaction_amount"
            ),
            sum_if(match_count > 1, row_count).alias("multiplied_rows"),
            sum_if(match_count.isNull(), row_count).alias("no_contract_rows"),
            sum_if(F.isnull("is_stored"), row_count).alias("no_digest_rows"),
        )
    )


def reconcile_silver_keys(
    claims: DataFrame, contracts: DataFrame, silver: DataFrame
) -> DataFrame:
    """Count the silver keys per contract that are new, only in silver, up to date, or stale.

    A key's current amount is the maximum in its latest delivery. Uses a left join and a union because a
    full outer join could not be split on a skewed key.
    """
    key = SILVER_KEY.columns
    keyed_claims = with_silver_key(
        with_contract_row_count(claims.filter(F.isnotnull("claim_id")), contracts)
    )
    current = materialize(
        max_row_per_key(keyed_claims, key, ["delivered_on", "amount"]),
        "current-amounts",
    )
    stored = silver.filter(F.isnotnull("source_system_id")).select(
        *key, "conformed_value"
    )

    stored_amount = F.col("conformed_value")
    amount = F.col("amount")
    amounts_match = (F.abs(stored_amount - amount) < _AMOUNT_TOLERANCE) | (
        stored_amount.isNull() & amount.isNull()
    )
    stored_keys = (
        lookup_join(stored, current, key, null_safe=SILVER_KEY.null_safe)
        .groupBy(*key, F.isnotnull("delivered_on").alias("is_delivered"))
        .agg((F.count_if(amounts_match) > 0).alias("agrees"))
    )
    # After the union, the delivered keys from `current` are the rows where `is_delivered` is null.
    is_delivered = F.col("is_delivered")
    return (
        stored_keys.unionByName(current.select(*key), allowMissingColumns=True)
        .groupBy("contract_source_system_id")
        .agg(
            (F.count_if(is_delivered.isNull()) - F.count_if(is_delivered)).alias(
                "new_keys"
            ),
            F.count_if(~is_delivered).alias("stored_only_keys"),
            F.count_if(is_delivered & F.col("agrees")).alias("agreeing_keys"),
            F.count_if(is_delivered & ~F.col("agrees")).alias("stale_keys"),
        )
    )


def merge_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report silver merge keys on which different claims would collide."""
    return find_key_collisions(
        *read_tables(spark, data_dir, "bronze_claim", "bronze_contract")
    )


def bronze_silver_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bronze-to-silver row count and amount control totals for each delivery."""
    return compute_control_totals(
        *read_tables(
            spark, data_dir, "bronze_claim", "bronze_contract", "bronze_nse_id"
        )
    )


def silver_merge_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many keys a merge would insert into the silver table and how many it would leave stale."""
    return reconcile_silver_keys(
        *read_tables(
            spark, data_dir, "bronze_claim", "bronze_contract", "silver_transaction"
        )
    )
