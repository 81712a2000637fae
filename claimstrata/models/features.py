"""Feature engineering for claims and contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimstrata.functions.claims import direction, type_label
from claimstrata.functions.dates import source_date, source_time_day
from claimstrata.operators.contracts import (
    CONTRACT_KEY,
    current_contracts,
    normalize_contract_keys,
)

# A longer reporting lag indicates a placeholder date rather than a late report.
_MAX_PLAUSIBLE_LAG_DAYS = 30 * 365


def with_claim_features(claims: DataFrame) -> DataFrame:
    """Add features derived from the claim's own columns. A feature that cannot be computed is null."""
    lag = F.col("lag_days")
    return (
        claims.withColumn("loss_day", source_date(F.col("date_of_loss")))
        .withColumn(
            "lag_days", F.datediff(source_time_day(F.col("creation_date")), "loss_day")
        )
        .withColumns(
            {
                "log_lag": F.when(
                    lag.between(0, _MAX_PLAUSIBLE_LAG_DAYS), F.log1p(lag)
                ),
                "log_amount": F.ln(F.abs("amount")),
                "transaction_type": type_label(F.col("claim_type")),
                "transaction_direction": direction(F.col("claim_id")),
            }
        )
    )


def with_rating_features(claims: DataFrame) -> DataFrame:
    """Like `with_claim_features`, but add missing-value flags and bin the log features to reduce cardinality."""
    return with_claim_features(claims).withColumns(
        {
            "log_amount": F.rint(F.col("log_amount") * 4) / 4,
            "log_lag": F.rint("log_lag"),
            "no_amount": F.isnull("log_amount"),
            "no_lag": F.isnull("log_lag"),
        }
    )


def build_contract_features(contracts: DataFrame) -> DataFrame:
    """Return one row per contract key with its latest `contract_type`, trimmed and lowercased."""
    latest = normalize_contract_keys(current_contracts(contracts))
    return latest.select(
        *CONTRACT_KEY, F.lower(F.trim("contract_type")).alias("contract_type")
    )
