"""Transform bronze claims into silver transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimstrata.functions import dates
from claimstrata.functions.claims import (
    SILVER_SOURCE_SYSTEM,
    claim_number,
    direction,
    type_label,
)
from claimstrata.functions.numbers import money
from claimstrata.operators.bloom import BatchKeyFilter
from claimstrata.operators.contracts import (
    CONTRACT_KEY,
    explode_contract_matches,
    with_contract_row_count,
)
from claimstrata.operators.grouping import min_row_per_key
from claimstrata.operators.joins import HotKeys, lookup_join
from claimstrata.operators.merge import MergeKey
from claimstrata.sources.declarations import SILVER

# A transaction is identified by claim number and contract id, with a null-safe comparison on the contract id.
SILVER_KEY = MergeKey(
    ("source_system_id", "contract_source_system_id"),
    null_safe=("contract_source_system_id",),
)


def with_claim_number(claims: DataFrame) -> DataFrame:
    """Add `source_system_id`, the claim number used in silver."""
    return claims.withColumn("source_system_id", claim_number(F.col("claim_id")))


def with_silver_key(matched_claims: DataFrame) -> DataFrame:
    """Add the silver key columns. Requires `contract_rows`; the contract id is null for unmatched claims."""
    matched_id = F.when(F.isnotnull("contract_rows"), F.col("contract_id"))
    return with_claim_number(matched_claims).withColumn(
        "contract_source_system_id", matched_id
    )


def with_digest(
    claims: DataFrame, digests: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Add `nse_id`, the stored digest of the claim id, or null if there is none."""
    return lookup_join(
        claims,
        digests.select("claim_id", F.col("digest").alias("nse_id")),
        ["claim_id"],
        hot=hot,
    )


def enrich_claims(
    claims: DataFrame,
    contracts: DataFrame,
    digests: DataFrame,
    existing_silver: DataFrame | None = None,
    claim_count: int | None = None,
) -> DataFrame:
    """Add `contract_rows`, the silver key and `nse_id`, dropping claims whose key is in `existing_silver`.

    Contracts are aggregated before the join to avoid shuffling duplicates, and existing keys are dropped before
    the digest lookup. For a small batch, the other tables are first prefiltered on its keys. Pass `claim_count`,
    if known, to avoid an extra scan of the claims.
    """
    claims = with_claim_number(claims)
    # Hashing skips nulls, so the silver key of an unmatched claim hashes the same as its claim number alone.
    hot_keys = HotKeys(
        claims,
        CONTRACT_KEY,
        ["claim_id"],
        ["source_system_id", "contract_id"],
        ["source_system_id"],
    )
    # Select only the key columns so that the others do not affect the size-based decision to prefilter.
    key_filter = BatchKeyFilter(
        claims.select("contract_id", "source_system_id", "claim_id"), claim_count
    )
    keyed = with_silver_key(
        with_contract_row_count(
            claims, key_filter.narrow(contracts, ["contract_id"]), hot_keys
        )
    )
    if existing_silver is not None:
        keyed = SILVER_KEY.unmatched(
            keyed, key_filter.narrow(existing_silver, ["source_system_id"]), hot_keys
        )
    return with_digest(keyed, key_filter.narrow(digests, ["claim_id"]), hot_keys)


def _claim_derived_columns() -> dict[str, Column]:
    return {
        "transaction_type": type_label(F.col("claim_type")),
        "transaction_direction": direction(F.col("claim_id")),
        "conformed_value": F.col("amount").cast("double"),
        "business_date": dates.source_date_as_iso(F.col("date_of_loss")),
        "creation_date": dates.source_time_as_iso(F.col("creation_date")),
    }


def _load_metadata_columns(loaded_at: Column) -> dict[str, Column]:
    return {
        "contract_source_system": F.lit(SILVER_SOURCE_SYSTEM),
        "system_timestamp": loaded_at,
    }


def to_transactions(enriched: DataFrame, loaded_at: Column) -> DataFrame:
    """Map enriched claims to the ten-column silver schema, using `loaded_at` as the load timestamp."""
    return enriched.withColumns(
        _claim_derived_columns() | _load_metadata_columns(loaded_at)
    ).select(SILVER.names)


def deduplicate_transactions(
    enriched: DataFrame, loaded_at: Column, *, latest: bool
) -> DataFrame:
    """Return one transaction per silver key, from its earliest delivery or, if `latest` is set, its latest.

    Ties are broken by the transaction columns from left to right, ascending with nulls last. Claims with a null
    id have no key and are dropped.
    """
    sort_cols = {
        "delivery_order": F.unix_date("delivered_on") * (-1 if latest else 1)
    } | _claim_derived_columns()
    candidates = enriched.filter(F.isnotnull("claim_id")).withColumns(sort_cols)
    deduplicated = min_row_per_key(
        candidates, SILVER_KEY.columns, [*sort_cols, "nse_id"]
    )
    return deduplicated.withColumns(_load_metadata_columns(loaded_at)).select(
        SILVER.names
    )


def conform(
    claims: DataFrame,
    contracts: DataFrame,
    digests: DataFrame,
    loaded_at: Column,
    existing_silver: DataFrame | None = None,
    claim_count: int | None = None,
) -> DataFrame:
    """Return one transaction per row of claims left-joined to contracts, skipping keys in `existing_silver`."""
    enriched = enrich_claims(claims, contracts, digests, existing_silver, claim_count)
    return to_transactions(explode_contract_matches(enriched, contracts), loaded_at)


def with_declared_types(silver: DataFrame) -> DataFrame:
    """Convert silver's stored double and string columns to their declared decimal, date and timestamp types."""
    return silver.withColumns(
        {
            "conformed_value": money(F.col("conformed_value")),
            "business_date": dates.iso_date(F.col("business_date")),
            "creation_date": dates.iso_time(F.col("creation_date")),
        }
    )
