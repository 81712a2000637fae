"""Loss ratios, used to identify contracts whose losses exceed their premiums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstrata.functions.columns import all_not_null
from claimstrata.functions.numbers import total_or_zero
from claimstrata.operators.grouping import max_row_per_key
from claimstrata.plans.losses.contracts import CONTRACT_ID, get_current_claims
from claimstrata.sources.tables import read_tables

_CONTRACT_YEAR_KEY = [CONTRACT_ID, "cover_year"]


def compute_loss_ratios(silver: DataFrame, terms: DataFrame) -> DataFrame:
    """Compute the premium, claim count, gross loss and loss ratio for each contract and year with claims or terms.

    Claims are deduplicated by `get_current_claims` and assigned to their loss year. An amendment restates all terms,
    so the most recently agreed row applies even if its premium is null; ties are broken by the highest `terms_id`.
    The ratio is null unless the premium is positive.
    """
    terms = terms.withColumnRenamed("contract_id", CONTRACT_ID).filter(
        all_not_null(_CONTRACT_YEAR_KEY)
    )
    premiums = max_row_per_key(
        terms, _CONTRACT_YEAR_KEY, ["agreed_on", "terms_id", "premium"]
    )
    claims = get_current_claims(silver).withColumn("cover_year", F.year("loss_day"))
    premium = F.col("premium").cast("double")
    return (
        claims.unionByName(premiums, allowMissingColumns=True)
        .groupBy(_CONTRACT_YEAR_KEY)
        .agg(
            F.max("premium").alias("premium"),
            F.count("claim_value").alias("claims"),
            total_or_zero(F.col("claim_value")).alias("gross_loss"),
        )
        .withColumn(
            "loss_ratio",
            F.when(premium > 0, F.col("gross_loss").cast("double") / premium),
        )
    )


def contract_loss_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loss ratio per contract and year."""
    return compute_loss_ratios(
        *read_tables(spark, data_dir, "silver_transaction", "contract_terms")
    )
