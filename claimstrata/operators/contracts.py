"""Prepare contracts and join them to claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimstrata.functions.columns import all_not_null, pushdown_barrier
from claimstrata.functions.dates import source_date
from claimstrata.operators.grouping import max_row_per_key
from claimstrata.operators.joins import HotKeys, as_of_join, lookup_join, repeat_rows
from claimstrata.sources.declarations import CONTRACT

# Join key from a claim to its contract.
CONTRACT_KEY = ["contract_source_system", "contract_id"]
# Columns an amendment can change, in tie-breaking order for rows from the same delivery.
CONTRACT_TERMS = ["contract_type", "insured_period_from", "insured_period_to"]


def normalize_contract_keys(contracts: DataFrame) -> DataFrame:
    """Align the contract key column names with those in claims and drop rows with a null key column."""
    return contracts.withColumnRenamed(
        "source_system", "contract_source_system"
    ).filter(all_not_null(CONTRACT_KEY))


def with_insured_period(contracts: DataFrame) -> DataFrame:
    """Normalize keys, add the insured period's inclusive `first_day` and `last_day`, and drop invalid periods."""
    return (
        normalize_contract_keys(contracts)
        .withColumn(
            "first_day", pushdown_barrier(source_date(F.col("insured_period_from")))
        )
        .withColumn(
            "last_day", pushdown_barrier(source_date(F.col("insured_period_to")))
        )
        .filter(F.col("first_day") <= F.col("last_day"))
    )


def with_contract_row_count(
    claims: DataFrame, contracts: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Add `contract_rows`, the number of contract rows exactly matching the claim's contract key, or null if none."""
    counts = (
        normalize_contract_keys(contracts)
        .groupBy(CONTRACT_KEY)
        .agg(F.count("*").alias("contract_rows"))
    )
    return lookup_join(claims, counts, CONTRACT_KEY, hot=hot)


def with_contract_row_count_at_delivery(
    claims: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Like `with_contract_row_count`, but count only contract rows delivered on or before the claim's delivery date."""
    cumulative_window = Window.partitionBy(CONTRACT_KEY).orderBy("known_from")
    counts = (
        normalize_contract_keys(contracts)
        .groupBy(*CONTRACT_KEY, F.col("delivered_on").alias("known_from"))
        .agg(F.count("*").alias("contract_rows"))
        .withColumn("contract_rows", F.sum("contract_rows").over(cumulative_window))
    )
    return as_of_join(claims, counts, CONTRACT_KEY, "delivered_on", "known_from").drop(
        "known_from"
    )


def explode_contract_matches(
    matched_claims: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Repeat each claim `contract_rows` times, or once if unmatched, to reproduce the rows of a left join.

    If a contract is heavily duplicated, the fan-out is spread across tasks to avoid skew.
    """
    hot_key_hashes = HotKeys(
        normalize_contract_keys(contracts).select(CONTRACT_KEY), CONTRACT_KEY
    ).hashes
    return repeat_rows(
        matched_claims,
        F.coalesce("contract_rows", F.lit(1)),
        spread=bool(hot_key_hashes),
    )


def current_contracts(contracts: DataFrame) -> DataFrame:
    """Return the latest delivered row per non-null key, breaking ties by greatest terms, then creation date."""
    keyed = contracts.filter(all_not_null(CONTRACT.primary_key))
    latest = max_row_per_key(
        keyed, CONTRACT.primary_key, ["delivered_on", *CONTRACT_TERMS, "creation_date"]
    )
    return latest.select(*CONTRACT.names, "delivered_on")


def get_terms_per_delivery(contracts: DataFrame) -> DataFrame:
    """Return the contract terms per non-null key and delivery, keeping the greatest if there are multiple rows."""
    keyed = contracts.filter(all_not_null(CONTRACT.primary_key))
    return max_row_per_key(
        keyed, [*CONTRACT.primary_key, "delivered_on"], CONTRACT_TERMS
    )
